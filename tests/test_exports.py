import csv
import unicodedata

import pyarrow.parquet as pq

from factorloom.session import configured
from factorloom.sources import exports
from tests.tables import day, table

SCHEMA = "date date, symbol string, name string, rank bigint, close double"
EDGE_CASE_NAMES = [
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#1",
    '"',
    "\t",
    "null",
    "한글",
]
EDGE_CASE_NAMES.append(unicodedata.normalize("NFD", "한글"))


def test_csv_is_spreadsheet_compatible_and_round_trips(spark, tmp_path):
    rows = [
        (day(0), f"{n:04d}E2", name, n + 1, 257000 if n else 0.1 + 0.2)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    portfolio = table(spark, SCHEMA, *reversed(rows))
    path = tmp_path / "top.csv"
    path.write_text("an earlier export")
    exports.write_portfolio_csv(portfolio.repartition(3), str(path))

    assert path.read_bytes().startswith(
        b"\xef\xbb\xbfdate,symbol,name,rank,close\n2024-01-01,0000E2,"
    )
    with path.open(encoding="utf-8-sig", newline="") as file:
        records = list(csv.DictReader(file))
    assert [record["name"] for record in records] == EDGE_CASE_NAMES
    assert [record["close"] for record in records[:2]] == [
        "0.30000000000000004",
        "257000",
    ]
    loaded_rows = exports.read_portfolio_csv(
        spark, str(path), portfolio.schema
    ).collect()
    assert [tuple(row) for row in loaded_rows] == [
        (n + 1, *row) for n, row in enumerate(rows)
    ]
    assert [file.name for file in tmp_path.iterdir() if file.suffix != ".crc"] == [
        "top.csv"
    ]


def test_empty_portfolio_writes_header_only_csv_and_empty_symbol_list(spark, tmp_path):
    exports.write_portfolio_csv(table(spark, SCHEMA), str(tmp_path / "top.csv"))
    exports.write_symbol_list(table(spark, SCHEMA), str(tmp_path / "top.txt"))
    assert (tmp_path / "top.csv").read_text(
        "utf-8-sig"
    ) == "date,symbol,name,rank,close\n"
    assert (tmp_path / "top.txt").read_bytes() == b""
    assert exports.read_symbol_list(spark, str(tmp_path / "top.txt")).isEmpty()


def test_symbol_list_is_in_rank_order(spark, tmp_path):
    portfolio = table(spark, "symbol string, rank bigint", ("000001", 2), ("000002", 1))
    exports.write_symbol_list(portfolio, str(tmp_path / "top.txt"))
    assert (tmp_path / "top.txt").read_bytes() == b"000002\n000001\n"


def test_sorted_history_keeps_each_symbol_in_one_ordered_file(
    spark, tmp_path, large_groups
):
    bars = table(
        spark, "symbol string, date date", *((f"{n % 7}", day(-n)) for n in range(70))
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "4"}):
        exports.write_sorted_history(bars, str(tmp_path), day(0))
        exports.write_sorted_history(bars, str(tmp_path), day(0))
    file_pdfs = [
        pq.read_table(file).to_pandas()
        for file in tmp_path.glob("20240101_history/*.parquet")
    ]
    assert len(file_pdfs) > 1
    assert sum(pdf.symbol.nunique() for pdf in file_pdfs) == 7
    assert all(pdf.equals(pdf.sort_values(["symbol", "date"])) for pdf in file_pdfs)
