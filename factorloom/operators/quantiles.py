"""Compute exact quantiles without a global sort or moving all data to a single partition.

Quantiles ignore missing values and interpolate linearly at position ``(n - 1) * p`` of the sorted
values, so each needs only two values. These are found by iterative histogram refinement. The first
pass counts values in log-scale bins, and cumulative counts identify the bins containing the target
positions. Later passes subdivide only those bins, until each contains a single distinct value. Two
passes are enough for tens of millions of rows and three for trillions. Only counts are shuffled, all
columns share each pass, and skew (such as one value in a third of the rows) adds no cost.

The input is scanned once per pass, so it should be a stored or materialized table. If approximate
bounds on the quantiles are known in advance, ``bracketed_quantiles`` needs only one pass.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DoubleType, StructType

from factorloom.functions.numeric import (
    double,
    double_array_literal,
    finite_or_null,
    is_finite,
    quantile_of_sorted,
)
from factorloom.operators.columns import with_sql
from factorloom.operators.groups import (
    Groups,
    broadcast_if_small,
    join_null_safe,
    max_group_rows,
    with_group_stats,
)
from factorloom.scratch import pin, create_small_df

# Expected lower and upper bounds of a quantile.
Bracket = tuple[float, float]
UNBOUNDED_BRACKET: Bracket = (-sys.float_info.max, sys.float_info.max)

_BINS_PER_DOUBLING = 32
_BRACKETED_BINS_PER_DOUBLING = 2**14

_VALUES_PER_SORTING_TASK = 500_000
_MIN_SORTING_TASKS = 8


class Quantiles(NamedTuple):
    """A column's non-missing value count and its quantiles, which are None if the count is zero."""

    n: int
    values: list[float | None]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of each column over the whole table."""
    bins = _refine_bins(df, (), columns, probabilities) if columns else {}
    return {
        column: _interpolate(bins.get((col_idx,), []), probabilities)
        for col_idx, column in enumerate(columns)
    }


def bracketed_quantiles(
    df: DataFrame,
    brackets: Mapping[str, Sequence[Bracket]],
    probabilities: Sequence[float],
) -> DataFrame:
    """Build a single-pass plan that returns one row of exact global quantiles, named by ``quantile_column``.

    Each column needs one bracket per probability, both in ascending order. Values outside the brackets are only
    counted, so the result is empty if a quantile depends on one. A column with no values has NULL quantiles.
    """
    columns = list(brackets)
    cases = []
    bracket_conditions = []
    placeholders = [UNBOUNDED_BRACKET[0]] * len(columns)
    for bounds in zip(*brackets.values(), strict=True):
        low, high = (
            f"{double_array_literal(endpoints)}[slot]"
            for endpoints in zip(*bounds, strict=True)
        )
        # Collapse values outside the brackets to the lower bound of their gap, preserving sorted positions.
        cases.append(
            f"WHEN value < {low} THEN {double_array_literal(placeholders)}[slot] WHEN value <= {high} THEN value"
        )
        bracket_conditions.append(f"low BETWEEN {low} AND {high}")
        placeholders = [
            math.nextafter(upper, UNBOUNDED_BRACKET[1]) for _, upper in bounds
        ]
    value_expr = f"CASE {' '.join(cases)} ELSE {double_array_literal(placeholders)}[slot] END AS value"
    value_counts = (
        _unpivot_values(df, (), columns)
        .selectExpr("slot", value_expr)
        .groupBy("slot", "value")
        .count()
    )
    value_counts = value_counts.selectExpr(
        "*", f"{_magnitude_bin(_BRACKETED_BINS_PER_DOUBLING)} AS bin"
    )

    binned = value_counts.selectExpr("*", "0L AS start", "bigint(NULL) AS n")
    bins = _select_target_bins(binned, ["slot"], probabilities, "sum(count)").select(
        "slot", "bin", "start", "n"
    )
    candidates = with_sql(
        join_null_safe(value_counts, broadcast(bins), ["slot", "bin"]), {"bin": "value"}
    )
    quantile_exprs = [
        f"{_interpolate_sql(col_idx, probability)} AS {quantile_column(name, prob_idx)}"
        for col_idx, name in enumerate(columns)
        for prob_idx, probability in enumerate(probabilities)
    ]
    miss_count_expr = f"count_if(NOT ({' OR '.join(bracket_conditions)})) AS missed"
    target_bins = _select_target_bins(candidates, ["slot"], probabilities, "sum(count)")
    return (
        target_bins.selectExpr(*quantile_exprs, miss_count_expr)
        .filter("missed = 0")
        .drop("missed")
    )


def with_quantiles(
    df: DataFrame,
    groups: Groups,
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Add exact per-group quantiles of each column, named by ``quantile_column``.

    Groups may be of any size, but the grouping keys must have bounded cardinality (e.g. trading days).
    """
    quantile_fn = _quantiles_by_sorting if groups.small else _quantiles_by_histogram
    return join_null_safe(
        df, quantile_fn(df, groups.keys, columns, probabilities), groups.keys, "left"
    )


def with_quantile(
    df: DataFrame, groups: Groups, expr: str, probability: float, name: str
) -> DataFrame:
    """Add one exact per-group quantile of a SQL expression as column ``name``."""
    if groups.small:
        return with_group_stats(
            df,
            groups,
            {name: f"percentile({finite_or_null(expr)}, {double(probability)})"},
        )
    enriched = with_quantiles(with_sql(df, {name: expr}), groups, [name], [probability])
    return enriched.drop(name).withColumnRenamed(quantile_column(name, 0), name)


def quantile_column(column: str, prob_idx: int) -> str:
    """Return the output column name that ``with_quantiles`` uses for a column and probability index."""
    return f"_{column}_quantile_{prob_idx}"


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute quantiles in one sorting pass, for groups known to be small.

    Collected lists can't spill to disk, so repartition until each task holds only a few groups.
    """
    n_groups, n_rows = (
        df.groupBy(*keys).count().selectExpr("count(*)", "nvl(sum(count), 0)").first()
    )
    n_partitions = max(
        math.ceil(n_rows * len(columns) / _VALUES_PER_SORTING_TASK), _MIN_SORTING_TASKS
    )
    agg_exprs = [
        F.expr(
            f"sort_array(collect_list({finite_or_null(f'double({name})')})) AS {name}"
        )
        for name in columns
    ]
    quantile_exprs = [
        f"{quantile_of_sorted(name, probability)} AS {quantile_column(name, prob_idx)}"
        for name in columns
        for prob_idx, probability in enumerate(probabilities)
    ]
    per_group = (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, *quantile_exprs)
    )
    return broadcast_if_small(pin(per_group), n_groups)


def _quantiles_by_histogram(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    bins = _refine_bins(df, keys, columns, probabilities)
    rows = []
    for group_key in {series_key[:-1] for series_key in bins}:
        per_column = (
            _interpolate(bins.get((*group_key, col_idx), []), probabilities)
            for col_idx in range(len(columns))
        )
        rows.append(
            (
                *group_key,
                *(value for quantiles in per_column for value in quantiles.values),
            )
        )
    schema = StructType([df.schema[key] for key in keys])
    for name, prob_idx in product(columns, range(len(probabilities))):
        schema.add(quantile_column(name, prob_idx), DoubleType())
    return broadcast_if_small(create_small_df(df.sparkSession, rows, schema), len(rows))


def _refine_bins(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> dict[tuple, list[Row]]:
    """Return the single-valued bins containing the target positions, keyed by group and column index.

    Each pass collects at most two bins per group, column and probability.
    """
    spark = df.sparkSession
    series_keys = [*keys, "slot"]
    fan_out = max(max_group_rows(spark), 2)
    sub_bin = (
        f"if(size <= {fan_out}, value, floor((value - low) / (high - low) * {fan_out}))"
    )
    key_conditions = [f"cell.{key} <=> open.{key}" for key in keys]
    join_condition = " AND ".join(
        [*key_conditions, "cell.slot = open.slot", "value BETWEEN low AND high"]
    )

    resolved_bins = defaultdict(list)
    initial_bin = _magnitude_bin(_BINS_PER_DOUBLING)
    binned = _unpivot_values(df, keys, columns).selectExpr(
        "*", f"{initial_bin} AS bin", "0L AS start", "bigint(NULL) AS n"
    )
    while True:
        target_bins = _select_target_bins(binned, series_keys, probabilities).drop(
            "bin"
        )
        pending_bins = []
        for row in target_bins.collect():
            (
                pending_bins
                if row.low < row.high
                else resolved_bins[row[: len(series_keys)]]
            ).append(row)
        if not pending_bins:
            return resolved_bins
        ranges = broadcast_if_small(
            create_small_df(spark, pending_bins, target_bins.schema), len(pending_bins)
        )
        unpivoted = _unpivot_values(
            df, keys, columns if keys else _mask_outside_bins(columns, pending_bins)
        )
        candidates = unpivoted.alias("cell").join(
            ranges.alias("open"), F.expr(join_condition)
        )
        binned = candidates.selectExpr("cell.*", f"{sub_bin} AS bin", "start", "n")


def _unpivot_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with its column index in ``slot``."""
    values = ", ".join(f"double({column})" for column in columns)
    return df.selectExpr(*keys, f"posexplode(array({values})) AS (slot, value)").filter(
        is_finite("value")
    )


def _magnitude_bin(bins_per_doubling: int) -> str:
    """Return SQL for an order-preserving log-scale bin index.

    ``log2(abs(value))`` is at least -1074 for a nonzero double, so the offset separates negative and positive bins.
    """
    magnitude = (
        f"floor({bins_per_doubling} * log2(abs(value))) + {1250 * bins_per_doubling}"
    )
    return f"if(value = 0, 0, bigint(signum(value)) * ({magnitude}))"


def _mask_outside_bins(columns: Sequence[str], bins: Sequence[Row]) -> list[str]:
    """Return expressions that null out values outside the bins. For few bins, this is far cheaper than a join probe."""
    conditions = [["false"] for _ in columns]
    for row in bins:
        conditions[row.slot].append(
            f"{columns[row.slot]} BETWEEN {double(row.low)} AND {double(row.high)}"
        )
    return [
        f"if({' OR '.join(clauses)}, {column}, NULL)"
        for column, clauses in zip(columns, conditions, strict=True)
    ]


def _select_target_bins(
    binned: DataFrame,
    series_keys: Sequence[str],
    probabilities: Sequence[float],
    size_expr: str = "count(*)",
) -> DataFrame:
    """Aggregate bin sizes with ``size_expr`` and keep the bins that contain a target position.

    ``start`` is a bin's offset in sorted order: that of the parent bin on input and of the sub-bin
    on output. ``n`` is the value count of the whole series, or NULL if not yet computed.
    """
    histogram = binned.groupBy(*series_keys, "start", "n", "bin").agg(
        F.expr(f"{size_expr} AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    parent_window = f"PARTITION BY {', '.join(series_keys)}, start"
    bins_with_offsets = with_sql(
        histogram,
        {
            "n": f"coalesce(n, sum(size) OVER ({parent_window}))",
            "start": f"start + sum(size) OVER ({parent_window} ORDER BY bin) - size",
        },
    )
    contains_target = "start <= ceil((n - 1) * p) AND floor((n - 1) * p) < start + size"
    return bins_with_offsets.filter(
        f"exists({double_array_literal(probabilities)}, p -> {contains_target})"
    )


def _interpolate_sql(col_idx: int, probability: float) -> str:
    """Return a SQL aggregate that interpolates one column's quantile from single-valued bins."""
    position = f"((n - 1) * {double(probability)})"
    lower, upper = (
        f"max(if(slot = {col_idx} AND {round_fn}({position}) - start BETWEEN 0 AND size - 1, low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max(if(slot = {col_idx}, {position} - floor({position}), NULL))"


def _interpolate(bins: Sequence[Row], probabilities: Sequence[float]) -> Quantiles:
    if not bins:
        return Quantiles(0, [None] * len(probabilities))

    def value_at(position: int) -> float:
        return next(
            row.low for row in bins if row.start <= position < row.start + row.size
        )

    values = []
    for probability in probabilities:
        position = (bins[0].n - 1) * probability
        lower = value_at(math.floor(position))
        upper = value_at(math.ceil(position))
        values.append(lower + (upper - lower) * (position - math.floor(position)))
    return Quantiles(bins[0].n, values)
