import re

from factorloom.operators.factors import with_factors
from factorloom.operators.histories import TASK_BYTES_SETTING
from factorloom.session import configured
from tests.costs import get_plan, make_parquet_bars


def test_partition_size_stays_bounded_as_symbol_count_grows(spark, tmp_path):
    def get_max_partition_size(num_symbols):
        factors = with_factors(
            make_parquet_bars(
                spark, tmp_path / f"{num_symbols} symbols", num_symbols, 5
            )
        )
        partition_ids = factors.selectExpr(
            "spark_partition_id() AS task", "ret_1d"
        ).filter("ret_1d IS NOT NULL")
        return max(size for _, size in partition_ids.groupBy("task").count().collect())

    with configured(spark, {TASK_BYTES_SETTING: "30000"}):
        assert get_max_partition_size(8000) < 2 * get_max_partition_size(2000)


def test_sort_inputs_exclude_rolling_window_block_columns(spark, tmp_path):
    sorts = re.findall(
        r"\) Sort\nInput .*",
        get_plan(with_factors(make_parquet_bars(spark, tmp_path / "bars", 1, 1))),
    )
    assert sorts and not any(
        "_spread_ret" in columns or "_sum_value" in columns for columns in sorts
    )
