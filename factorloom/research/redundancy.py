"""Pairwise correlations between factors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def factor_correlations(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair, using pairwise complete rows.

    The result is NULL if either column is constant on those rows. One aggregate per pair would be far too wide
    for codegen, so each batch is pre-aggregated with matrix products and Spark merges the partial results.
    Columns are centered first to avoid catastrophic cancellation.
    """
    names = sorted(columns)
    means = np.array(
        panel.selectExpr(*(f"nvl(avg({name}), 0)" for name in names)).first()
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            yield _compute_pair_statistics(names, values, means)

    # Statistics of an empty batch don't affect the totals, but guarantee a row per pair even if the panel is empty.
    empty_stats = panel.sparkSession.createDataFrame(
        pa.table(_compute_pair_statistics(names, np.empty((len(names), 0)), means))
    )
    partial_stats = panel.selectExpr(
        *(f"double({name}) AS {name}" for name in names)
    ).mapInArrow(aggregate_batches, empty_stats.schema)
    merge_exprs = [
        expr(f"{name.partition('_')[0]}({name}) AS {name}")
        for name in empty_stats.columns[2:]
    ]
    variance_product = (
        "(sum_n * sum_aa - sum_a * sum_a) * (sum_n * sum_bb - sum_b * sum_b)"
    )
    correlation = (
        f"try_divide(sum_n * sum_ab - sum_a * sum_b, sqrt({variance_product}))"
    )
    return (
        partial_stats.union(empty_stats)
        .groupBy("factor_a", "factor_b")
        .agg(*merge_exprs)
        .selectExpr(
            "factor_a",
            "factor_b",
            "bigint(sum_n) AS n",
            f"if(min_a < max_a AND min_b < max_b, {correlation}, NULL) AS correlation",
        )
    )


def _compute_pair_statistics(
    names: Sequence[str], values: np.ndarray, means: np.ndarray
) -> pa.RecordBatch:
    """Return one row of partial statistics per column pair, each prefixed with the aggregate that merges it."""
    a, b = np.triu_indices(len(names), 1)
    is_finite = np.isfinite(values)
    indicator = is_finite.astype(float)
    centered = np.where(is_finite, values - means[:, None], 0)
    # Entry [i, j] of each matrix aggregates column i over the rows where column j is finite.
    sums = centered @ indicator.T
    squares = (centered * centered) @ indicator.T
    minima = np.array(
        [np.fmin.reduce(values[:, mask], axis=1, initial=np.inf) for mask in is_finite]
    ).T
    maxima = np.array(
        [np.fmax.reduce(values[:, mask], axis=1, initial=-np.inf) for mask in is_finite]
    ).T
    return pa.record_batch(
        {
            "factor_a": np.take(names, a),
            "factor_b": np.take(names, b),
            "sum_n": (indicator @ indicator.T)[a, b],
            "sum_a": sums[a, b],
            "sum_b": sums[b, a],
            "sum_aa": squares[a, b],
            "sum_bb": squares[b, a],
            "sum_ab": (centered @ centered.T)[a, b],
            "min_a": minima[a, b],
            "min_b": minima[b, a],
            "max_a": maxima[a, b],
            "max_b": maxima[b, a],
        }
    )
