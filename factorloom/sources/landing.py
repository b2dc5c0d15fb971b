"""Landing zone reader for listings, index constituent lists, broker responses and raw bars."""

import logging
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from factorloom.functions.dates import date_literal
from factorloom.operators.columns import select_existing
from factorloom.schema import BAR_COLUMNS, string_fields
from factorloom.scratch import pin
from factorloom.sources.files import Location
from factorloom.sources.listing_csv import read_listing_csv

log = logging.getLogger(__name__)

_RUN_DATE = StructField("run_date", DateType())
_FETCHED_AT = StructField("fetched_at", TimestampType())

# Codes and numbers arrive as strings: leading zeros matter, and numbers may contain commas or be malformed.
VENDOR_LISTING_COLUMNS = (
    "code",
    "name",
    "market",
    "sector",
    "industry",
    "marcap",
    "stocks",
    "per",
    "pbr",
    "eps",
    "bps",
)
LISTING_SCHEMA = StructType(
    [StructField("seq", LongType()), _RUN_DATE, *string_fields(VENDOR_LISTING_COLUMNS)]
)
INDEX_LIST_SCHEMA = StructType([_RUN_DATE, *string_fields(["code", "symbol"])])
RAW_BAR_SCHEMA = StructType(
    [StructField("bar_id", LongType()), *string_fields(BAR_COLUMNS), _FETCHED_AT]
)
RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("symbol", StringType()),
        _RUN_DATE,
        _FETCHED_AT,
        StructField("http_status", IntegerType()),
        StructField("payload", StringType()),
    ]
)

RESPONSE_TABLE = "candle_responses"
RAW_BAR_TABLE = "daily_bars"
INDEX_TABLES = {"is_kospi200": "kospi200_members", "is_kosdaq150": "kosdaq150_members"}

# Sentinel run date used when the listings table is empty.
NO_RUN_DATE = date(1970, 1, 1)

# Spark error classes for files that exist but can't be read as Parquet.
_READ_ERROR_CLASSES = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
)


class LandingReader:
    """Reads landing tables from ``<folder>/<table>.parquet``, either a single file or a directory.

    Listings may instead be vendor CSV files under ``<folder>/listings/run_date=yyyyMMdd/``.
    Read methods return all run dates unless one is given, with only the columns present in the files they read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._tables: dict[tuple[str, date | None], DataFrame] = {}

    def listings(self, run_date: date | None = None) -> DataFrame:
        return self._read("listings", LISTING_SCHEMA, run_date)

    def responses(self, run_date: date | None = None) -> DataFrame:
        return self._read(RESPONSE_TABLE, RESPONSE_SCHEMA, run_date)

    def raw_bars(self) -> DataFrame:
        return self._read(RAW_BAR_TABLE, RAW_BAR_SCHEMA)

    def has(self, table: str) -> bool:
        return (self.folder / f"{table}.parquet").exists()

    def place(self, table: str) -> Location:
        location = self.folder / f"{table}.parquet"
        if not location.exists():
            raise FileNotFoundError(
                f"The input table {table} is missing: {location.path}"
            )
        return location

    def file_stamps(self, table: str) -> DataFrame:
        """List each file's ``path`` and ``stamp`` (size and mtime) for change detection, without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.place(table).path)
        return files_df.selectExpr(
            "path", "concat(length, '@', unix_millis(modificationTime)) AS stamp"
        )

    def read_files(
        self, table: str, expected_schema: StructType, files: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given files of a table (all by default), selecting the expected columns present in any of them.

        Missing columns are not added, because downstream stages distinguish a missing column from an
        all-NULL one. Columns declared as strings keep their source type.
        """
        location = self.place(table)
        options = {"basePath": location.path} if location.is_folder() else {}
        paths = files or [location.path]
        merged_schema = (
            self.spark.read.options(**options, mergeSchema=True).parquet(*paths).schema
        )
        source_fields = {field.name.lower(): field for field in merged_schema}
        schema = StructType()
        for field in expected_schema:
            if source_field := source_fields.get(field.name):
                schema.add(
                    source_field.name,
                    (
                        source_field.dataType
                        if field.dataType == StringType()
                        else field.dataType
                    ),
                )
        return (
            self.spark.read.options(**options)
            .schema(schema)
            .parquet(*paths)
            .toDF(*map(str.lower, schema.names))
        )

    def index_lists(
        self, run_date: date | None = None, verify: bool = False
    ) -> dict[str, DataFrame]:
        """Return the readable index constituent lists as ``(run_date, code)``, keyed by membership flag.

        Index lists are optional, so a missing or unreadable one is skipped with a warning. With
        ``verify``, rows are read eagerly, which also detects corruption not visible in the file footers.
        """
        members_by_flag = {}
        for flag, table in INDEX_TABLES.items():
            try:
                members = self._index_list(table, run_date)
                members_by_flag[flag] = pin(members) if verify else members
            except (FileNotFoundError, LookupError) as error:
                log.warning("%s will be false for every symbol: %s", flag, error)
            except (PySparkException, Py4JJavaError) as error:
                if not any(
                    error_class in str(error) for error_class in _READ_ERROR_CLASSES
                ):
                    raise
                log.warning(
                    "%s will be false for every symbol: %s is unreadable", flag, table
                )
        return members_by_flag

    def latest_run_date(self) -> date:
        """Return the latest run date in the listings table, or ``NO_RUN_DATE`` if there is none."""
        return self.listings().agg(F.max("run_date")).first()[0] or NO_RUN_DATE

    def _index_list(self, table: str, run_date: date | None) -> DataFrame:
        members = self._read(table, INDEX_LIST_SCHEMA, run_date)
        for name in ("code", "symbol"):
            if name in members.columns:
                return members.selectExpr("run_date", f"string({name}) AS code")
        raise LookupError(f"{table} has neither a code nor a symbol column")

    def _read(
        self, table: str, expected_schema: StructType, run_date: date | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by ``run_date``. A table without that column applies to every run."""
        if (table, run_date) not in self._tables:
            self._tables[table, run_date] = self._open(table, expected_schema, run_date)
        df = self._tables[table, run_date]
        if run_date is None:
            return df
        if "run_date" not in df.columns:
            return df.withColumn("run_date", lit(run_date))
        return df.filter(f"run_date = {date_literal(run_date)}")

    def _open(
        self, table: str, expected_schema: StructType, run_date: date | None
    ) -> DataFrame:
        """Read the files that contain rows for ``run_date``, falling back to all files if none match."""
        if (
            table == "listings"
            and not self.has(table)
            and (self.folder / table).exists()
        ):
            return select_existing(
                read_listing_csv(self.folder / table, run_date), expected_schema.names
            )
        location, files = self.place(table), []
        if run_date is not None and location.is_folder():
            run_dates_df = self.spark.read.schema(StructType([_RUN_DATE])).parquet(
                location.path
            )
            matching_df = run_dates_df.filter(col("run_date") == run_date)
            files = [
                unquote(row.file_path)
                for row in matching_df.select("_metadata.file_path")
                .distinct()
                .collect()
            ]
        return self.read_files(table, expected_schema, files)
