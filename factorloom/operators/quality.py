"""Data quality reports for missing, unparseable, invalid and restated values in ingested data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.text import is_blank, pad_code, parse_day, parse_number
from factorloom.operators.bars import count_rows_per_day
from factorloom.operators.calendar import build_calendar
from factorloom.operators.columns import (
    existing_columns,
    coerce_day,
    summarize_columns,
    union_labelled,
)
from factorloom.operators.splits import estimate_price_ratios
from factorloom.schema import (
    AMOUNT_COLUMNS,
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    MASTER_ATTRIBUTES,
    PRICE_COLUMNS,
)

# SQL predicates that identify invalid bars. Comparisons with NULL are treated as false.
BAR_PROBLEMS = {
    "missing_number": " OR ".join(f"{name} IS NULL" for name in BAR_NUMERIC_COLUMNS),
    "nonpositive_price": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "negative_amount": f"least({', '.join(AMOUNT_COLUMNS)}) < 0",
    "range_broken": "high < low OR greatest(open, close) > high OR least(open, close) < low",
}


def bar_counts(
    raw_bars: DataFrame, day_thresholds: Iterable[int] = (120, 252)
) -> DataFrame:
    """Count rows, rows with a valid date and distinct days per symbol, and flag each day threshold that is met."""
    daily_counts = (
        coerce_day(raw_bars.select(*BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(expr("count(*) AS versions"))
    )
    agg_exprs = [
        "sum(versions) AS n_rows",
        "sum(if(date IS NULL, 0, versions)) AS n_dated",
        "count(date) AS n_days",
        "min(date) AS first_date",
        "max(date) AS last_date",
        *(
            f"count(date) >= {threshold} AS has_{threshold}"
            for threshold in day_thresholds
        ),
    ]
    return daily_counts.groupBy("symbol").agg(*map(expr, agg_exprs))


def coercion_report(
    df: DataFrame, numeric_columns: Sequence[str], days: Sequence[str] = ()
) -> DataFrame:
    """Count null, blank, parseable and unparseable values per string column in a single scan."""
    parsers = dict.fromkeys(days, parse_day) | dict.fromkeys(
        numeric_columns, parse_number
    )
    status_exprs = {
        name: f"CASE WHEN {name} IS NULL THEN 'null' "
        f"WHEN {parsers[name](f'string({name})')} IS NOT NULL THEN 'readable' "
        f"WHEN {is_blank(name)} THEN 'blank' ELSE 'unreadable' END"
        for name in existing_columns(df, parsers)
    }
    metrics = {
        name: {"n_rows": "count(*)"}
        | {
            f"n_{status}": f"count_if({name} = '{status}')"
            for status in ("null", "blank", "readable", "unreadable")
        }
        for name in status_exprs
    }
    classified = df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in status_exprs.items())
    )
    return summarize_columns(classified, "column_name", metrics)


def find_implausible_bars(bars: DataFrame) -> DataFrame:
    """Return one row per cleaned bar and failed check, with the check name in ``problem``."""
    check_exprs = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in BAR_PROBLEMS.items()
    )
    return bars.selectExpr("*", f"explode(array({check_exprs})) AS problem").filter(
        "problem IS NOT NULL"
    )


def find_bar_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing trading days within each symbol's history.

    A trading day is one on which any symbol has a bar. Only the symbol and date columns are read.
    """
    bar_dates = (
        coerce_day(raw_bars.select(*BAR_KEY))
        .distinct()
        .join(build_calendar(count_rows_per_day(raw_bars)), "date")
    )
    window = "OVER (PARTITION BY symbol ORDER BY date)"
    return bar_dates.selectExpr(
        "symbol",
        f"lag(next_day) {window} AS gap_start",
        "previous_day AS gap_end",
        f"day_no - lag(day_no) {window} - 1 AS n_missing",
    ).filter("n_missing > 0")


def find_bar_revisions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find incoming bars that are ``new`` or ``revised`` relative to stored bars. Both inputs must be cleaned."""
    previous = stored.selectExpr(
        *BAR_KEY,
        "true AS was_stored",
        *(f"{name} AS old_{name}" for name in BAR_NUMERIC_COLUMNS),
    )
    diff_exprs = ", ".join(
        f"if({name} <=> old_{name}, NULL, '{name}')" for name in BAR_NUMERIC_COLUMNS
    )
    compared = incoming.join(previous, list(BAR_KEY), "left").selectExpr(
        *BAR_KEY,
        "if(was_stored, 'revised', 'new') AS change",
        f"if(was_stored, concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
        "old_close",
        "close AS new_close",
    )
    return compared.filter("changed_columns IS DISTINCT FROM ''")


def find_restated_histories(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find symbols whose incoming closes differ from stored closes by a consistent ratio, as after a split.

    Both inputs must be cleaned. Stored bars before ``first_date`` are off by ``price_ratio``, so returns
    spanning that date are incorrect until those bars are adjusted.
    """
    return estimate_price_ratios(incoming, stored, ["symbol"]).filter(
        "price_ratio != 1"
    )


def repeated_listings(listing: DataFrame) -> DataFrame:
    """Find duplicate symbols per run date in a normalized listing.

    ``kept_seq`` identifies the row the master keeps; ``conflicting_columns`` lists where the duplicates differ.
    """
    conflicts = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
        for name in existing_columns(listing, MASTER_ATTRIBUTES)
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "min(seq) AS kept_seq",
        f"concat_ws(',', {conflicts}) AS conflicting_columns",
    )
    valid_rows = listing.filter("symbol IS NOT NULL")
    return (
        valid_rows.groupBy("run_date", "symbol")
        .agg(*map(expr, agg_exprs))
        .filter("n_rows > 1")
    )


def find_unmatched_index_members(
    listing: DataFrame, index_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Find index members with no matching symbol on the same run date, which the master silently ignores."""
    listed_codes = listing.selectExpr(
        "run_date", f"{pad_code('symbol')} AS code"
    ).distinct()
    members = union_labelled("flag", index_lists or {"": listed_codes.limit(0)})
    padded = (
        members.selectExpr("run_date", "flag", f"{pad_code('code')} AS code")
        .dropna()
        .distinct()
    )
    return padded.join(listed_codes, ["run_date", "code"], "left_anti").select(
        *padded.columns
    )


def symbol_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return symbols present in some but not all tables, with an ``in_<name>`` flag per table."""
    flags = {f"in_{name}": f"bool_or(source = '{name}')" for name in tables}
    symbols = union_labelled(
        "source", {name: df.select("symbol") for name, df in tables.items()}
    )
    coverage = symbols.groupBy("symbol").agg(
        *(expr(f"{sql} AS {flag}") for flag, sql in flags.items())
    )
    return coverage.filter(f"NOT ({' AND '.join(flags)})")
