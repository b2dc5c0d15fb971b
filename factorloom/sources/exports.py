"""Readers and writers for published files: the portfolio CSV, its symbol list and sorted bar histories."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.operators.columns import with_sql
from factorloom.schema import BAR_KEY
from factorloom.sources.files import Location, TemporaryFolder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spreadsheet-compatible CSV: quotes are escaped by doubling, whitespace is preserved and empty fields are NULL.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def with_byte_order_mark(df: DataFrame) -> DataFrame:
    """Prefix the first column name with a byte order mark (BOM), so spreadsheets detect the CSV as UTF-8.

    The BOM goes in the header because Spark has no UTF-8 encoding option that writes one.
    """
    return df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])


def write_portfolio_csv(portfolio: DataFrame, path: str) -> None:
    """Write the holdings to a single CSV file in rank order, formatting whole numbers without decimals."""
    format_exprs = {
        name: f"if({name} = rint({name}) AND abs({name}) < 1e15, string(bigint({name})), string({name}))"
        for name, dtype in portfolio.dtypes
        if dtype == "double"
    }
    output_df = with_byte_order_mark(with_sql(_sort_by_rank(portfolio), format_exprs))
    with _atomic_single_file(portfolio.sparkSession, path) as staging_dir:
        output_df.write.mode("append").options(**CSV_DIALECT, maxRecordsPerFile=0).csv(
            staging_dir
        )


def read_portfolio_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published portfolio, numbering its records in file order as ``record_no``."""
    records = spark.read.schema(schema).options(**CSV_DIALECT, multiLine=True).csv(path)
    return _with_row_number(records, "record_no")


def write_symbol_list(portfolio: DataFrame, path: str) -> None:
    """Write the portfolio's symbols in rank order, one per line."""
    with _atomic_single_file(portfolio.sparkSession, path) as staging_dir:
        _sort_by_rank(portfolio).select("symbol").write.mode("append").option(
            "maxRecordsPerFile", 0
        ).text(staging_dir)


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a published symbol list as ``(line_no, symbol)``."""
    return _with_row_number(
        spark.read.text(path, lineSep="\n").toDF("symbol"), "line_no"
    )


def write_sorted_history(bars: DataFrame, output_dir: str, run_date: date) -> str:
    """Export bars as Parquet files sorted by symbol and date, with no symbol split across files.

    Returns the path of the run date's subdirectory. A rerun for the same date overwrites it.
    """
    path = f"{output_dir}/{run_date:%Y%m%d}_history"
    sorted_bars = bars.repartition("symbol").sortWithinPartitions(*BAR_KEY)
    sorted_bars.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    return path


def read_sorted_history(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported history, numbering each symbol's bars in file order as ``position``."""
    window_spec = "PARTITION BY symbol ORDER BY _metadata.row_index"
    return spark.read.parquet(path).selectExpr(
        "symbol",
        f"bigint(row_number() OVER ({window_spec})) AS position",
        "* EXCEPT (symbol)",
    )


def _sort_by_rank(portfolio: DataFrame) -> DataFrame:
    """Sort by rank in a single partition. This is safe because a portfolio is bounded by its configured size."""
    return portfolio.coalesce(1).sortWithinPartitions("rank")


def _with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    return df.coalesce(1).selectExpr(
        f"monotonically_increasing_id() + 1 AS {output_col}", "*"
    )


@contextmanager
def _atomic_single_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory for a single part file, then atomically rename that file to ``path``."""
    target = Location(spark, path)
    staging = TemporaryFolder(target.draft())
    try:
        yield staging.path
        (part_file,) = staging.names("part-*")
        (staging / part_file).move_to(target)
    finally:
        staging.discard()
