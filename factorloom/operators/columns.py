"""Column helpers for DataFrames whose schema varies between runs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from factorloom.functions.dates import date_from_nanoseconds, utc_date
from factorloom.functions.numeric import finite_or_null
from factorloom.functions.text import parse_day, parse_number


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a stage requires."""


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that are columns of ``df``, deduplicated and in the order given."""
    return [name for name in dict.fromkeys(names) if name in df.columns]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*existing_columns(df, names))


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing all required columns missing from ``df``, if any."""
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnsError(
            f"Columns missing from {table_name}: {', '.join(missing)}"
        )


def coerce_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the named columns, where present, to finite doubles. Invalid values become NULL."""
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(f"double({name})")
        )
        for name in existing_columns(df, names)
    }
    return with_sql(df, cast_exprs)


def coerce_day(df: DataFrame, name: str = "date") -> DataFrame:
    """Cast a column to dates. Invalid dates become NULL.

    Integers are parsed as ``yyyyMMdd``, except that values above 1e15 are treated as the nanosecond
    timestamps that pandas writes.
    """
    dtype = dict(df.dtypes)[name]
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return with_sql(
            df, {name: utc_date(name) if dtype == "timestamp" else f"date({name})"}
        )
    date_expr = parse_day(f"string({name})")
    if dtype == "bigint":
        date_expr = f"if({name} > 1e15, {date_from_nanoseconds(name)}, {date_expr})"
    # The generator blocks predicate pushdown, which would otherwise parse the string again.
    return with_sql(df, {name: f"explode(array({date_expr}))"})


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_labelled(label_column: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches by column name, prepending a column that identifies each row's source batch."""
    return union_batches(
        *(
            batch.select(lit(name).alias(label_column), "*")
            for name, batch in batches.items()
        )
    )


def unpivot_records(
    df: DataFrame,
    label_column: str,
    records: Mapping[str, Mapping[str, str]],
    *ids: str,
) -> DataFrame:
    """Unpivot each row into one row per record, where a record maps output columns to SQL expressions.

    This reshapes a wide aggregate, computed in a single pass, into a long-format report.
    """
    structs = []
    for label, fields in records.items():
        fields_sql = ", ".join(f"{sql} AS `{name}`" for name, sql in fields.items())
        structs.append(f"struct('{label}' AS {label_column}, {fields_sql})")
    return df.selectExpr(*ids, f"inline(array({', '.join(structs)}))")


def summarize_columns(
    df: DataFrame,
    label_column: str,
    records: Mapping[str, Mapping[str, str]],
    *keys: str,
) -> DataFrame:
    """Compute every record's aggregates in one pass and return one row per record and group."""
    aliases = {
        label: {name: f"_{index}_{name}" for name in fields}
        for index, (label, fields) in enumerate(records.items())
    }
    aggregates = [
        expr(f"{sql} AS {aliases[label][name]}")
        for label, fields in records.items()
        for name, sql in fields.items()
    ]
    return unpivot_records(
        df.groupBy(*keys).agg(*aggregates), label_column, aliases, *keys
    )
