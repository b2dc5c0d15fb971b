"""Approximate nearest neighbor search in factor space that scales linearly with the number of symbols."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from factorloom.operators.groups import Groups, max_group_rows
from factorloom.operators.ranking import top_n_per_group, with_row_number

_KEY_BITS = 60
_MIN_CURVES = 5


def find_similar_symbols(
    points_df: DataFrame, n_neighbors: int = 5, block_symbols: int = 1024
) -> DataFrame:
    """Find each symbol's approximate nearest neighbors by Euclidean distance between ``point`` arrays.

    Points are sorted along a space-filling curve and partitioned into equal-sized blocks, each searched by
    brute force. Block boundaries can separate true neighbors, so the search runs on several randomly rotated
    curves (one more per fourfold increase in blocks) and keeps the closest candidates. Partitioning by row
    number keeps blocks balanced even when many points are identical. Reported distances are exact.
    """
    if block_symbols < 2 * (n_neighbors + 1):
        raise ValueError(
            f"Blocks of {block_symbols} are too small to find {n_neighbors} neighbors"
        )
    n_symbols = points_df.count()
    n_blocks = max(math.ceil(n_symbols / block_symbols), 1)
    n_curves = _MIN_CURVES + math.ceil(math.log2(n_blocks) / 2)
    replicated_df = points_df.selectExpr(
        "symbol", "point", f"explode(sequence(1, {n_curves})) AS curve"
    )
    keyed_df = replicated_df.withColumn(
        "key", pandas_udf(_z_order_key, "long")("curve", "point")
    )
    curve_groups = Groups(
        ("curve",), small=n_symbols <= max_group_rows(points_df.sparkSession)
    )
    bucketed_df = with_row_number(
        keyed_df, curve_groups, ["key", "point", "symbol"], "place"
    ).selectExpr(
        "symbol",
        "point",
        "curve",
        f"((place - 1) * {n_blocks}) DIV {max(n_symbols, 1)} AS block",
    )

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("symbol")
        symbols = block["symbol"].to_numpy()
        coordinates = np.stack(block["point"])
        distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in coordinates.T))
        np.fill_diagonal(distances, np.inf)
        nearest_idx = np.argsort(distances, axis=1, kind="stable")[
            :, : min(n_neighbors, len(symbols) - 1)
        ]
        row_idx = np.repeat(np.arange(len(symbols)), nearest_idx.shape[1])
        col_idx = nearest_idx.ravel()
        return pd.DataFrame(
            {
                "symbol": symbols[row_idx],
                "neighbor": symbols[col_idx],
                "distance": distances[row_idx, col_idx],
            }
        )

    block_neighbors_df = bucketed_df.groupBy("curve", "block").applyInPandas(
        search_block, "symbol string, neighbor string, distance double"
    )
    candidates_df = block_neighbors_df.repartition("symbol").distinct()
    nearest_df = top_n_per_group(
        candidates_df,
        Groups.bounded("symbol"),
        ["distance", "neighbor"],
        n_neighbors,
        "neighbor_rank",
    )
    return nearest_df.select("symbol", "neighbor_rank", "neighbor", "distance")


def _z_order_key(curve: pd.Series, point: pd.Series) -> pd.Series:
    """Compute each point's Z-order key after a random rotation and translation seeded by ``curve``."""
    coordinates = np.stack(point)
    key = np.zeros(len(point), np.int64)
    n_dims = coordinates.shape[1]
    bits_per_dim = _KEY_BITS // n_dims
    for seed, rows in curve.groupby(curve).indices.items():
        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))
        coordinates[rows] = coordinates[rows] @ rotation + rng.uniform(
            -0.7, 0.7, n_dims
        )
    quantized = (
        (np.arctan(coordinates) / np.pi + 0.5) * (2**bits_per_dim - 1)
    ).astype(np.int64)
    for bit in reversed(range(bits_per_dim)):
        for axis in quantized.T:
            key = key << 1 | axis >> bit & 1
    return pd.Series(key)
