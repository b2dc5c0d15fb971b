"""Build symbol master snapshots (one row per symbol and run date) and their history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from factorloom.functions.text import pad_code
from factorloom.operators.calendar import build_calendar
from factorloom.operators.columns import (
    existing_columns,
    coerce_numbers,
    require_columns,
    select_existing,
    union_labelled,
    with_sql,
)
from factorloom.operators.ranking import first_per_key
from factorloom.schema import (
    INDEX_FLAGS,
    MASTER_ATTRIBUTES,
    MASTER_NUMERIC_COLUMNS,
    MASTER_STRING_COLUMNS,
)

# Maps vendor listing column names to their names in the master.
VENDOR_COLUMN_MAP = {"code": "symbol", "marcap": "market_cap", "stocks": "shares"}


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Normalize a vendor listing's column names and types, keeping all rows. Only ``code`` is required."""
    require_columns(listing, ["code"], "the listing")
    renamed = listing.withColumnsRenamed(VENDOR_COLUMN_MAP)
    selected = select_existing(
        renamed,
        ["seq", "run_date", "symbol", *MASTER_STRING_COLUMNS, *MASTER_NUMERIC_COLUMNS],
    )
    string_casts = {
        name: f"string({name})"
        for name in existing_columns(selected, ["symbol", *MASTER_STRING_COLUMNS])
    }
    return coerce_numbers(with_sql(selected, string_casts), MASTER_NUMERIC_COLUMNS)


def deduplicate_listing(listing: DataFrame) -> DataFrame:
    """Drop rows with a NULL symbol and keep the first row per symbol and run date.

    Rows are ordered by ``seq``, or by input order if that column is absent.
    """
    if "seq" not in listing.columns:
        listing = listing.withColumn("seq", monotonically_increasing_id())
    return first_per_key(
        listing.filter("symbol IS NOT NULL"), ["symbol", "run_date"], ["seq"]
    )


def with_index_flags(
    master: DataFrame, index_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Add index membership flags for each run date. A flag is false if its index has no constituent list.

    Index lists often lose their leading zeros, so the join key is zero-padded on both sides.
    """
    if not index_lists:
        return with_sql(master, dict.fromkeys(INDEX_FLAGS, "false"))
    members = (
        union_labelled("flag", index_lists)
        .groupBy("run_date", expr(f"{pad_code('code')} AS _padded"))
        .agg(*(expr(f"bool_or(flag = '{flag}') AS {flag}") for flag in INDEX_FLAGS))
    )
    flagged = with_sql(master, {"_padded": pad_code("symbol")}).join(
        members, ["run_date", "_padded"], "left"
    )
    return with_sql(flagged, {flag: f"{flag} IS TRUE" for flag in INDEX_FLAGS}).drop(
        "_padded"
    )


def master_snapshots(
    listing: DataFrame, index_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a master snapshot for each run date in ``listing``. Missing optional columns are not added."""
    master = with_index_flags(
        deduplicate_listing(normalize_listing(listing)), index_lists
    )
    return select_existing(master, ["run_date", "symbol", *MASTER_ATTRIBUTES])


def conform_master(master: DataFrame) -> DataFrame:
    """Prepare a master from any source for joins: select known columns, deduplicate by symbol and cast numbers."""
    require_columns(master, ["symbol"], "the master")
    selected = select_existing(master, ["symbol", *MASTER_ATTRIBUTES]).withColumn(
        "seq", monotonically_increasing_id()
    )
    return coerce_numbers(
        first_per_key(selected, ["symbol"], ["seq"]).drop("seq"), MASTER_NUMERIC_COLUMNS
    )


def build_validity_periods(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Collapse snapshots into SCD Type 2 validity periods, tracking string attributes and index flags.

    ``runs`` must contain every run date, so that a period closes when a symbol is missing from a snapshot.
    ``valid_to`` is exclusive, and NULL while the period is still open.
    """
    tracked_columns = existing_columns(
        snapshots, [*MASTER_STRING_COLUMNS, *INDEX_FLAGS]
    )
    state = f"struct({', '.join(tracked_columns)})"
    window = "OVER (PARTITION BY symbol ORDER BY run_date)"
    is_same_period = (
        f"lag(run_date) {window} = previous_day AND lag({state}) {window} <=> {state}"
    )
    joined = snapshots.join(build_calendar(runs, "run_date"), "run_date")
    flagged = with_sql(joined, {"_opens": f"({is_same_period}) IS NOT TRUE"})
    return (
        with_sql(flagged, {"_period": f"count_if(_opens) {window}"})
        .groupBy("symbol", "_period", *tracked_columns)
        .agg(
            expr("min(run_date) AS valid_from"),
            expr("max_by(next_day, run_date) AS valid_to"),
        )
        .select("symbol", "valid_from", "valid_to", *tracked_columns)
    )
