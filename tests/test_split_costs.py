from factorloom.operators.factors import with_daily_return
from factorloom.operators.splits import adjust_for_splits
from factorloom.session import configured
from tests.costs import NO_AUTOMATIC_BROADCASTS, count_shuffles, make_parquet_bars
from tests.landing import make_timestamp
from tests.tables import day, table


def test_split_adjustment_preserves_bar_partitioning(spark, tmp_path):
    bars = make_parquet_bars(spark, tmp_path / "bars", 3, 5).repartition("symbol")
    history = bars.selectExpr(
        "*",
        "timestamp(NULL) AS fetched_at",
        "if(bar_id < 0, bar_id, NULL) AS response_id",
    )
    schema = (
        "symbol string, fetched_at timestamp, response_id bigint, price_ratio double"
    )
    ratios_df = table(
        spark,
        schema,
        ("0", make_timestamp(day(9)), 1, 0.5),
        ("1", make_timestamp(day(9)), 2, 1.0),
    )
    with configured(spark, NO_AUTOMATIC_BROADCASTS):
        adjusted_df = with_daily_return(adjust_for_splits(history, ratios_df))
        assert count_shuffles(adjusted_df, "close") == 1
    assert dict(adjusted_df.select("symbol", "price_factor").distinct().collect()) == {
        "0": 0.5,
        "1": 1,
        "2": 1,
    }
