"""Helpers for building small tables and comparing results."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.scratch import create_small_df

LANDED_TABLES = (
    "listings",
    "kospi200_members",
    "kosdaq150_members",
    "candle_responses",
    "daily_bars",
)


def table(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, schema)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to NULL."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def make_points_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Build a ``(symbol, point)`` DataFrame from a pandas DataFrame of coordinates indexed by symbol."""
    return from_pandas(
        spark, pd.DataFrame({"symbol": pdf.index, "point": pdf.values.tolist()})
    )


def to_pandas(data: DataFrame | pa.Table, *order_by: str) -> pd.DataFrame:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return data.to_pandas().sort_values(list(order_by), ignore_index=True)


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number)


def column(df: DataFrame, name: str, order_by: str = "symbol") -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [
        row[1]
        for row in sorted(df.select(order_by, name).collect(), key=lambda row: row[0])
    ]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a landing directory."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats must be finite and equal within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert np.isfinite(actual[name].drop_null().to_numpy()).all(), name
            values = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            raise AssertionError(
                f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def _sort_rows(data: pa.Table | DataFrame) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_type = pa.timestamp("us")
    fields = [
        (f.name, timestamp_type if pa.types.is_timestamp(f.type) else f.type)
        for f in data.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return data.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
