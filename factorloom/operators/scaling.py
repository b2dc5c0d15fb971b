"""Winsorization, standardization, min-max scaling and median imputation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from factorloom.functions.numeric import clip, double, safe_divide
from factorloom.operators.columns import existing_columns, with_sql
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.quantiles import (
    column_quantiles,
    quantile_column,
    with_quantile,
    with_quantiles,
)
from factorloom.scratch import create_small_df

# Lower and upper bounds per column. Both are None if the column has no values.
Bounds = dict[str, list[float | None]]


def winsor_bounds(df: DataFrame, columns: Iterable[str], tail: float) -> DataFrame:
    """Return each column's value count and exact ``tail`` and ``1 - tail`` quantiles over the whole table."""
    per_column = column_quantiles(df, existing_columns(df, columns), [tail, 1 - tail])
    rows = [
        (name, quantiles.n, *quantiles.values) for name, quantiles in per_column.items()
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "factor string, n bigint, lower_bound double, upper_bound double",
    )


def pooled_bounds(df: DataFrame, columns: Iterable[str], tail: float) -> Bounds:
    """Return the exact ``tail`` and ``1 - tail`` quantiles over all rows, skipping missing columns."""
    per_column = column_quantiles(df, existing_columns(df, columns), [tail, 1 - tail])
    return {name: quantiles.values for name, quantiles in per_column.items()}


def clip_to_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column to its lower and upper bounds."""
    return with_sql(
        df, {name: clip(name, *map(double, limits)) for name, limits in bounds.items()}
    )


def winsorize(df: DataFrame, columns: Iterable[str], tail: float) -> DataFrame:
    """Clip each column to its exact tail quantiles over all rows, skipping missing columns."""
    return clip_to_bounds(df, pooled_bounds(df, columns, tail))


def winsorize_within(
    df: DataFrame, groups: Groups, columns: Iterable[str], tail: float
) -> DataFrame:
    """Clip each column to its exact tail quantiles within each group, skipping missing columns."""
    bounds = {
        name: (quantile_column(name, 0), quantile_column(name, 1))
        for name in existing_columns(df, columns)
    }
    if not bounds:
        return df
    enriched = with_quantiles(df, groups, list(bounds), [tail, 1 - tail])
    return with_sql(
        enriched, {name: clip(name, *limits) for name, limits in bounds.items()}
    ).select(*df.columns)


def with_zscores(df: DataFrame, groups: Groups, columns: Iterable[str]) -> DataFrame:
    """Add per-group z-scores as ``z_<column>``, using the population standard deviation.

    In a group with fewer than two distinct values, every row gets 0, including NULL rows. This is detected by
    comparing min and max, because floating-point error can give constant values a nonzero standard deviation.
    """
    stats, zscore_exprs = {}, {}
    for name in columns:
        stats |= {
            f"_{agg_fn}_{name}": f"{agg_fn}({name})"
            for agg_fn in ("avg", "stddev_pop", "min", "max")
        }
        zscore = safe_divide(f"{name} - _avg_{name}", f"_stddev_pop_{name}")
        zscore_exprs[f"z_{name}"] = f"if(_min_{name} < _max_{name}, {zscore}, 0)"
    return with_sql(with_group_stats(df, groups, stats), zscore_exprs).drop(*stats)


def with_min_max_scale(
    df: DataFrame, groups: Groups, column: str, name: str
) -> DataFrame:
    """Scale a column to [0, 1] within each group. Groups with fewer than two distinct values get 0 in every row."""
    enriched = with_group_stats(
        df, groups, {"_least": f"min({column})", "_most": f"max({column})"}
    )
    scaled_expr = (
        f"if(_least < _most, {safe_divide(f'{column} - _least', '_most - _least')}, 0)"
    )
    return with_sql(enriched, {name: scaled_expr}).drop("_least", "_most")


def fill_with_median(df: DataFrame, groups: Groups, column: str) -> DataFrame:
    """Impute NULLs in a column with the exact group median."""
    enriched = with_quantile(df, groups, column, 0.5, "_median")
    return with_sql(enriched, {column: f"coalesce({column}, _median)"}).drop("_median")
