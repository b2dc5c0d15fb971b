"""Reader for vendor listing CSV files, partitioned into ``run_date=yyyyMMdd`` directories."""

import csv
from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factorloom.functions.text import parse_day
from factorloom.operators.columns import union_batches, with_sql
from factorloom.schema import string_fields
from factorloom.sources.exports import BYTE_ORDER_MARK, CSV_DIALECT
from factorloom.sources.files import Location

_MAX_HEADER_LENGTH = 65_536


def read_listing_csv(root: Location, run_date: date | None = None) -> DataFrame:
    """Read listing CSV files, lowercasing column names and keeping vendor fields as raw strings.

    If a partition exists for ``run_date``, only that partition is read, so the result has only its columns.

    The vendor's schema drifts between runs, so partitions are grouped by header and each group
    is read in one scan. The read fails if a file's header doesn't match its partition's header.
    """
    paths_by_header = defaultdict(list)
    matching_partitions = root.names(f"run_date={run_date:%Y%m%d}") if run_date else []
    for partition in matching_partitions or root.names("run_date=*"):
        if files := (root / partition).names("*.csv"):
            header = (
                (root / partition / files[0])
                .read_head(_MAX_HEADER_LENGTH)
                .partition(b"\n")[0]
            )
            paths_by_header[header.decode()].append((root / partition).path)
    if not paths_by_header:
        raise FileNotFoundError(f"No listing files have landed in {root.path}")
    return union_batches(
        *(_read_files(root, header, paths) for header, paths in paths_by_header.items())
    )


def _read_files(root: Location, header: str, paths: list[str]) -> DataFrame:
    (columns,) = csv.reader([header.removeprefix(BYTE_ORDER_MARK)])
    reader = root.spark.read.schema(
        StructType(string_fields([*columns, "run_date"]))
    ).options(**CSV_DIALECT)
    df = reader.options(
        multiLine=True,
        enforceSchema=False,
        lineSep="\r\n" if header.endswith("\r") else "\n",
        basePath=root.path,
        pathGlobFilter="*.csv",
    ).csv(paths)
    df = df.toDF(*(name.lower() for name in df.columns))
    cast_exprs = {"run_date": parse_day("run_date"), "seq": "try_cast(seq AS BIGINT)"}
    return with_sql(
        df, {name: sql for name, sql in cast_exprs.items() if name in df.columns}
    )
