import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from factorloom.operators.columns import MissingColumnsError
from factorloom.operators.master import (
    conform_master,
    master_snapshots,
    build_validity_periods,
)
from tests.tables import day, table


def test_snapshots_keep_first_duplicate_and_match_members_on_padded_code(spark):
    listing = table(
        spark,
        "seq bigint, run_date date, code string, marcap string",
        (2, day(0), "000123", "2"),
        (1, day(0), "000123", "1,000"),
        (3, day(0), None, "3"),
        (4, day(0), " ", "junk"),
        (5, day(0), "456", "5"),
        (6, day(1), "000123", "6"),
    )
    members = table(
        spark,
        "run_date date, code string",
        *((day(0), code) for code in ("123", "0123", "000456", None))
    )
    master = master_snapshots(listing, {"is_kospi200": members})
    assert master.columns == [
        "run_date",
        "symbol",
        "market_cap",
        "is_kospi200",
        "is_kosdaq150",
    ]
    assert sorted(map(tuple, master.collect())) == [
        (day(0), " ", None, False, False),
        (day(0), "000123", 1000.0, True, False),
        (day(0), "456", 5.0, True, False),
        (day(1), "000123", 6.0, False, False),
    ]


def test_external_master_is_cast_and_deduplicated(spark):
    external_master = table(
        spark,
        "symbol string, per string, note string",
        ("A", "1,5", "x"),
        ("A", "2", "y"),
    )
    assert [tuple(row) for row in conform_master(external_master).collect()] == [
        ("A", 15.0)
    ]


def test_code_column_is_required(spark):
    with pytest.raises(MissingColumnsError, match="code"):
        master_snapshots(table(spark, "run_date date, name string"), {})


def test_validity_period_ends_when_record_changes_or_is_missing(spark):
    names = {0: None, 1: None, 2: "new", 4: "new"}
    snapshots = table(
        spark,
        "run_date date, symbol string, name string",
        *((day(n), "A", x) for n, x in names.items())
    )
    periods = build_validity_periods(
        snapshots, table(spark, "run_date date", *((day(n),) for n in range(5)))
    )
    assert [tuple(row) for row in periods.orderBy("valid_from").collect()] == [
        ("A", day(0), day(2), None),
        ("A", day(2), day(3), "new"),
        ("A", day(4), None, "new"),
    ]
