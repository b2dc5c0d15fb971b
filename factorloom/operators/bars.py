"""Clean and deduplicate raw, versioned bars into one typed bar per symbol and day."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr

from factorloom.functions.dates import date_literal, in_trailing_window
from factorloom.operators.columns import (
    existing_columns,
    coerce_day,
    coerce_numbers,
    require_columns,
)
from factorloom.operators.groups import broadcast_if_small, max_group_rows
from factorloom.operators.histories import repartition_by_symbol
from factorloom.operators.ranking import first_per_key
from factorloom.schema import BAR_COLUMNS, BAR_KEY, BAR_NUMERIC_COLUMNS
from factorloom.settings import LOOKBACK_DAYS

# The latest version of a bar sorts highest on these columns. NULL sorts lowest, so when fetch times
# tie, a candle from a broker response takes precedence over a bar that was ingested directly.
VERSION_COLUMNS = {
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "position": "bigint",
    "bar_id": "bigint",
}
_MAX_PUSHDOWN_SYMBOLS = 1000


def clean_bars(raw_df: DataFrame) -> DataFrame:
    """Cast the columns and keep the entire latest version of each bar, even if its numeric values are missing.

    Rows without a parseable date are dropped. Versions are partially deduplicated before the shuffle and
    numbers are parsed after it, so a heavily polled symbol stays cheap. The output has at most one row per
    symbol and calendar day, which makes windows partitioned by symbol safe from skew.
    """
    require_columns(raw_df, BAR_COLUMNS, "the bars")
    version_columns = existing_columns(raw_df, VERSION_COLUMNS)
    valid_df = coerce_day(raw_df.select(*BAR_COLUMNS, *version_columns)).filter(
        "symbol IS NOT NULL AND date IS NOT NULL"
    )
    latest_df = first_per_key(
        valid_df,
        BAR_KEY,
        [desc(name) for name in version_columns or BAR_NUMERIC_COLUMNS],
    )
    return coerce_numbers(latest_df, BAR_NUMERIC_COLUMNS)


def clean_histories(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as ``clean_bars``, using one shuffle by symbol that downstream windows can reuse.

    A scan of the symbol column finds hot symbols that would skew that shuffle. These are deduplicated first.
    """
    require_columns(raw_df, BAR_COLUMNS, "the bars")
    version_columns = existing_columns(raw_df, VERSION_COLUMNS)
    bars = raw_df.select(*BAR_COLUMNS, *version_columns).filter("symbol IS NOT NULL")
    hot_symbols_df = (
        bars.groupBy("symbol")
        .count()
        .filter(f"count > {max_group_rows(raw_df.sparkSession)}")
    )
    # Without version columns, deduplication orders by the unparsed numeric values.
    if (
        not version_columns
        or (hot_symbols := collect_pushdown_symbols(hot_symbols_df)) is None
    ):
        return clean_bars(raw_df)
    is_hot = col("symbol").isin(hot_symbols)
    typed_df = coerce_numbers(coerce_day(bars.filter(~is_hot)), BAR_NUMERIC_COLUMNS)
    return clean_bars(
        repartition_by_symbol(
            typed_df.unionByName(clean_bars(bars.filter(is_hot)))
            if hot_symbols
            else typed_df
        )
    )


def count_rows_per_day(raw_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows per raw date value, then parse the date once per group. Unparseable dates become NULL."""
    return coerce_day(
        raw_df.groupBy(*group_columns, "date").agg(expr("count(*) AS n_rows"))
    )


def count_raw_bars(raw_df: DataFrame) -> Row:
    """Count all rows (``n_rows``) and those ``clean_bars`` drops for a missing or invalid date (``n_undated``)."""
    totals = [
        "nvl(sum(n_rows), 0) AS n_rows",
        "nvl(sum(if(date IS NULL, n_rows, 0)), 0) AS n_undated",
    ]
    return count_rows_per_day(raw_df).selectExpr(*totals).first()


def filter_trailing_window(
    bars: DataFrame, end: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the bars from ``days`` before ``end`` through ``end``."""
    return bars.filter(in_trailing_window("date", date_literal(end), days))


def collect_pushdown_symbols(symbols_df: DataFrame) -> list[str] | None:
    """Collect already distinct symbols into a list, or return None if there are too many for predicate pushdown."""
    symbols = [row.symbol for row in symbols_df.take(_MAX_PUSHDOWN_SYMBOLS + 1)]
    return symbols if len(symbols) <= _MAX_PUSHDOWN_SYMBOLS else None


def filter_by_symbols(bars: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Filter bars to the given symbols. A short list is pushed down, skipping most files if sorted by symbol."""
    symbols = collect_pushdown_symbols(symbols_df)
    if symbols is None:
        return bars.join(
            broadcast_if_small(symbols_df, symbols_df.count()), "symbol", "left_semi"
        )
    return bars.filter(col("symbol").isin(symbols))
