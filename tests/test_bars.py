import pandas as pd
import pytest

from factorloom.operators import quality
from factorloom.operators.bars import clean_bars, count_raw_bars
from factorloom.operators.columns import MissingColumnsError
from factorloom.operators.enrich import with_master, with_master_as_of
from factorloom.schema import BAR_NUMERIC_COLUMNS
from factorloom.sources.landing import RAW_BAR_SCHEMA, LandingReader
from tests.landing import make_timestamp, make_raw_bar
from tests.tables import column, day, table


def raw(spark, *rows):
    return table(spark, RAW_BAR_SCHEMA, *rows)


def with_date_string(bar, date_string):
    return (*bar[:2], date_string, *bar[3:])


def test_deduplication_keeps_entire_row_by_latest_fetch_then_highest_id(spark):
    latest_fetch = make_timestamp(day(9))
    raw_df = raw(
        spark,
        make_raw_bar(9, "A", day(0), 1),
        make_raw_bar(2, "A", day(0), 2, latest_fetch),
        *[
            with_date_string(
                make_raw_bar(3, "A", day(0), None, latest_fetch), " 2024-01-01"
            )
        ]
        * 2,
        with_date_string(make_raw_bar(4, "A", day(0), 4), "soon"),
        with_date_string(make_raw_bar(5, "A", day(0), 5), None),
    )
    assert [
        tuple(row)
        for row in clean_bars(raw_df).select("date", "close", "bar_id").collect()
    ] == [(day(0), None, 3)]
    assert tuple(count_raw_bars(raw_df)) == (6, 2)


def test_cleans_typed_bars_written_by_pandas(spark, tmp_path):
    numeric_columns = dict.fromkeys(BAR_NUMERIC_COLUMNS, [1.5, float("inf")])
    pdf = pd.DataFrame(
        {"symbol": "A", "date": pd.to_datetime([day(0), day(1)]), **numeric_columns}
    )
    pdf.to_parquet(tmp_path / "daily_bars.parquet")
    bars = clean_bars(LandingReader(spark, str(tmp_path)).raw_bars())
    assert dict(bars.select("date", "close").collect()) == {day(0): 1.5, day(1): None}


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="high, value"):
        clean_bars(raw(spark).drop("high", "value"))


def test_gaps_count_trading_days_only(spark):
    trading_days = {"A": (0, 1, 4, 5, 8), "B": (1, 8), "C": (4,)}
    raw_df = raw(
        spark,
        *(
            make_raw_bar(0, symbol, day(n), 1)
            for symbol, days in trading_days.items()
            for n in days
        ),
    )
    assert [tuple(row) for row in quality.find_bar_gaps(raw_df).collect()] == [
        ("B", day(4), day(5), 2)
    ]


def test_stock_split_is_detected_as_restated_history(spark):
    def make_bars(price_fn):
        return clean_bars(
            raw(
                spark,
                *(
                    make_raw_bar(0, s, day(n), price_fn(s, n))
                    for s in "AB"
                    for n in range(30)
                ),
            )
        )

    stored_df = make_bars(lambda s, n: 1000)
    restated_df = quality.find_restated_histories(
        make_bars(lambda s, n: 200 if s == "A" or n < 3 else 1000), stored_df
    )
    assert [tuple(row) for row in restated_df.collect()] == [
        ("A", 30, day(0), day(29), 0.2)
    ]
    assert quality.find_restated_histories(
        make_bars(lambda s, n: 1001 if n < 25 else 1000), stored_df
    ).isEmpty()


def test_as_of_join_uses_latest_master_snapshot_including_nulls(spark):
    bars = table(
        spark,
        "symbol string, date date, value double",
        *(("A", day(n), 50.0) for n in range(5)),
    )
    snapshots = table(
        spark,
        "run_date date, symbol string, market_cap double",
        (day(1), "A", 100),
        (day(3), "A", None),
    )
    enriched_df = with_master_as_of(bars, snapshots)
    assert column(enriched_df, "master_date", "date") == [
        None,
        day(1),
        day(1),
        day(3),
        day(3),
    ]
    assert column(enriched_df, "turnover", "date") == [None, 0.5, 0.5, None, None]


def test_size_factors_are_null_when_undefined(spark):
    bars = table(spark, "symbol string, value double", ("A", 1), ("B", 1), ("C", 1))
    enriched_df = with_master(
        bars, table(spark, "symbol string, market_cap double", ("A", 0), ("B", -1))
    )
    assert column(enriched_df, "log_mcap") == [0, None, None]
    assert column(enriched_df, "turnover") == [None, -1, None]
    assert column(with_master(bars, None), "log_mcap") == [None] * 3
