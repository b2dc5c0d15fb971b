"""Helpers for testing the shuffle cost of query plans."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factorloom.schema import BAR_NUMERIC_COLUMNS

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose input includes ``column``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", get_plan(df)))


def make_parquet_bars(
    spark: SparkSession, path: Path, n_symbols: int, n_days: int
) -> DataFrame:
    """Write synthetic clean bars with random values to Parquet and read them back."""
    bars = spark.range(0, n_symbols * n_days, 1, 2).selectExpr(
        f"string(id DIV {n_days}) AS symbol",
        f"date_add(DATE'2024-01-01', int(id % {n_days})) AS date",
        *(
            f"100 + 10 * rand({seed}) AS {name}"
            for seed, name in enumerate(BAR_NUMERIC_COLUMNS)
        ),
        "id AS bar_id",
    )
    bars.write.parquet(str(path))
    return spark.read.parquet(str(path))
