"""Reader for externally produced feature panels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.columns import (
    existing_columns,
    coerce_day,
    coerce_numbers,
    require_columns,
    with_sql,
)
from factorloom.schema import (
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    CLIPPED_COLUMNS,
    INDEX_FLAGS,
    MASTER_NUMERIC_COLUMNS,
    MASTER_STRING_COLUMNS,
)
from factorloom.sources.files import Location


def read_panel(
    spark: SparkSession, path: str, extra_factors: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet panel, casting dates to DATE and factors to DOUBLE. Unparseable values become NULL.

    Dates may be stored as dates, timestamps or strings, and factors as numbers or strings. A factor value that
    contains a comma becomes NULL, since the comma could be either a thousands or a decimal separator.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"The feature panel is missing: {path}")
    panel = spark.read.option("mergeSchema", True).parquet(path)
    require_columns(panel, BAR_KEY, "the feature panel")
    dtypes = dict(panel.dtypes)
    numeric_columns = existing_columns(
        panel,
        [
            *BAR_NUMERIC_COLUMNS,
            *MASTER_NUMERIC_COLUMNS,
            *CLIPPED_COLUMNS,
            *extra_factors,
        ],
    )
    column_exprs = {
        **{
            name: f"string({name})"
            for name in existing_columns(panel, ["symbol", *MASTER_STRING_COLUMNS])
        },
        **{
            name: f"try_cast({name} AS BOOLEAN)"
            for name in existing_columns(panel, INDEX_FLAGS)
        },
        **{
            name: f"if(contains({name}, ','), NULL, {name})"
            for name in numeric_columns
            if dtypes[name] == "string"
        },
    }
    return coerce_numbers(with_sql(coerce_day(panel), column_exprs), numeric_columns)
