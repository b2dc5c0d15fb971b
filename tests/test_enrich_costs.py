from factorloom.operators.enrich import with_master, with_master_as_of
from factorloom.operators.histories import TASK_BYTES_SETTING, repartition_by_symbol
from factorloom.session import configured
from tests.costs import NO_AUTOMATIC_BROADCASTS, count_shuffles, make_parquet_bars


def test_joining_master_with_more_partitions_does_not_reshuffle_bars(spark, tmp_path):
    bars = make_parquet_bars(spark, tmp_path / "bars", 100, 5)
    master = spark.range(100).selectExpr(
        "string(id) AS symbol", "DATE'2024-01-01' AS run_date", "1D * id AS per"
    )
    settings = NO_AUTOMATIC_BROADCASTS | {
        TASK_BYTES_SETTING: "2000",
        "spark.sql.shuffle.partitions": "99",
    }
    with configured(spark, settings):
        for enrich in (with_master, with_master_as_of):
            assert (
                count_shuffles(
                    enrich(repartition_by_symbol(bars), master.repartition("symbol")),
                    "close",
                )
                == 1
            )
