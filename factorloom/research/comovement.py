"""Find co-moving symbols from the correlation of their daily returns.

Exact correlations require evaluating every candidate pair, but the pairs are never materialized as rows. Symbols are
hash-partitioned into blocks of bounded size. Each Spark task correlates two blocks with a few matrix products
and emits only the matches, so a skewed industry just produces more tasks.
For threshold queries, an exact bound first prunes nearly all pairs at a fraction of the cost.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorloom.functions.text import has_text
from factorloom.operators.components import find_component_roots
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.ranking import top_n_per_group
from factorloom.operators.tiles import split_tile_pair, connected_components_by_group
from factorloom.research.correlation_bound import Directions, may_reach_threshold
from factorloom.scratch import pin

MIN_SHARED_DAYS = 60
BLOCK_SYMBOLS = 1000
# Each series is shuffled once per tile in its industry, so a tile spans several comparison blocks to limit shuffling.
TILE_SYMBOLS = 4 * BLOCK_SYMBOLS


def correlated_peers(
    panel: DataFrame,
    holdings: DataFrame,
    n_peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each holding's top ``n_peers`` symbols by return correlation across the full panel."""
    held_flags_df = holdings.selectExpr("symbol", "true AS held")
    series_df = pin(
        _build_return_series(panel, min_days).join(held_flags_df, "symbol", "left")
    )
    n_held_blocks, n_market_blocks = (
        max(1, math.ceil(n_symbols / block_symbols))
        for n_symbols in series_df.selectExpr("count(held)", "count(*)").first()
    )
    left_df = series_df.filter("held").selectExpr(
        "*",
        "true AS is_left",
        f"{_block_id_expr(n_held_blocks)} AS a",
        f"{_explode_blocks_expr(n_market_blocks)} AS b",
    )
    right_df = series_df.selectExpr(
        "*",
        "false AS is_left",
        f"{_explode_blocks_expr(n_held_blocks)} AS a",
        f"{_block_id_expr(n_market_blocks)} AS b",
    )

    def find_tile_peers(tile: pa.Table) -> pa.Table:
        (symbols, returns), is_left = _tile_to_matrix(tile), tile["is_left"].to_numpy()
        n_days, correlation = pairwise_correlation(
            returns[is_left], returns[~is_left], min_days
        )
        correlation[
            np.isnan(correlation) | (symbols[is_left, None] == symbols[~is_left])
        ] = -np.inf
        # Keep near-ties for the final ranking, which rounds correlations to nine decimal places.
        cutoff = (
            np.sort(correlation, axis=1)[:, -n_peers:].min(
                axis=1, initial=np.inf, keepdims=True
            )
            - 2e-9
        )
        row_idx, col_idx = np.nonzero(
            np.isfinite(correlation) & (correlation >= cutoff)
        )
        pair_columns = {
            "symbol": _texts(symbols[is_left][row_idx]),
            "peer": _texts(symbols[~is_left][col_idx]),
        }
        return pa.table(
            pair_columns
            | {
                "n_days": n_days[row_idx, col_idx],
                "correlation": correlation[row_idx, col_idx],
            }
        )

    tiles = left_df.unionByName(right_df).groupBy("a", "b")
    candidates_df = tiles.applyInArrow(
        find_tile_peers, "symbol string, peer string, n_days bigint, correlation double"
    )
    peers_df = top_n_per_group(
        candidates_df,
        Groups(("symbol",)),
        [F.round("correlation", 9).desc(), "peer"],
        n_peers,
        "peer_rank",
    )
    return peers_df.select("symbol", "peer", "peer_rank", "n_days", "correlation")


def comovement_groups(
    panel: DataFrame,
    threshold: float = 0.5,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components of the correlation graph within each industry.

    Two symbols share an edge if their return correlation is at least ``threshold``. The result has one row per
    panel symbol, with its component's minimum symbol and size. In a large industry, symbols already known
    to be in the largest component are not compared with each other again.
    """
    series_df = _build_return_series(panel, min_days, "industry").filter(
        has_text("industry")
    )
    series_df = pin(
        series_df.selectExpr("*", "symbol AS node", f"1D / {block_symbols} AS load")
    )

    def find_tile_pair_edges(tile_pair: pa.Table) -> pa.Table:
        symbols, returns = _tile_to_matrix(tile_pair)
        roots = find_connected_components(
            returns, *split_tile_pair(tile_pair), threshold, min_days
        )
        is_non_root = roots != np.arange(len(symbols))
        return pa.table(
            {
                "symbol": _texts(symbols[is_non_root]),
                "linked_to": _texts(symbols[roots[is_non_root]]),
            }
        )

    def find_edges(tile_pairs_df: DataFrame) -> DataFrame:
        return tile_pairs_df.groupBy("industry", "low", "high").applyInArrow(
            find_tile_pair_edges, "symbol string, linked_to string"
        )

    roots_df = connected_components_by_group(series_df, ["industry"], find_edges).toDF(
        "symbol", "root"
    )
    all_symbols_df = panel.select("symbol").distinct().join(roots_df, "symbol", "left")
    members_df = pin(
        all_symbols_df.selectExpr("symbol", "coalesce(root, symbol) AS group_symbol")
    )
    return with_group_stats(
        members_df,
        Groups.measure(members_df, "group_symbol"),
        {"group_size": "count(*)"},
    )


def find_connected_components(
    returns: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    min_days: int,
    block: int = BLOCK_SYMBOLS,
) -> np.ndarray:
    """Label each row of ``returns`` with its component's lowest row index, using edges between ``left`` and ``right``.

    A block pair is skipped if all its rows are already connected, or if the correlation bound prunes all its pairs.
    Otherwise, correlations are computed only for the rows that remain after pruning.
    """

    def split_into_blocks(rows: np.ndarray) -> list[tuple[np.ndarray, Directions]]:
        chunks = (rows[start : start + block] for start in range(0, len(rows), block))
        return [(chunk, Directions.of(returns[chunk])) for chunk in chunks]

    roots = all_rows = np.arange(len(returns))
    is_self_join = np.array_equal(left, right)
    for (rows, left_vectors), (columns, right_vectors) in product(
        split_into_blocks(left), split_into_blocks(right)
    ):
        if (is_self_join and rows[0] > columns[0]) or np.ptp(
            roots[np.append(rows, columns)]
        ) == 0:
            continue
        candidate_mask = may_reach_threshold(
            left_vectors, right_vectors, threshold, min_days
        ) & (roots[rows, None] != roots[columns])
        rows, columns = (
            rows[candidate_mask.any(axis=1)],
            columns[candidate_mask.any(axis=0)],
        )
        if len(rows):
            row_idx, col_idx = np.nonzero(
                pairwise_correlation(returns[rows], returns[columns], min_days)[1]
                >= threshold
            )
            roots = find_component_roots(
                len(roots),
                np.append(all_rows, rows[row_idx]),
                np.append(roots, columns[col_idx]),
            )
    return roots


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and Pearson correlation for each pair of ``left`` and ``right`` rows.

    NaN marks a missing day. The correlation is NaN if a pair shares fewer than ``min_days`` days or either series
    is constant over the shared days.
    """
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = np.clip(
            (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sum_sq_dev_x * sum_sq_dev_y),
            -1,
            1,
        )
    correlation[n_days < min_days] = np.nan

    # A (nearly) constant series over the shared days causes catastrophic cancellation, so recompute those pairs directly.
    is_unstable = (n_days >= min_days) & (
        (sum_sq_dev_x <= 1e-4 * sum_sq_x) | (sum_sq_dev_y <= 1e-4 * sum_sq_y)
    )
    rows, columns = np.nonzero(is_unstable)
    for start in range(0, len(rows), BLOCK_SYMBOLS):
        batch_idx = (
            rows[start : start + BLOCK_SYMBOLS],
            columns[start : start + BLOCK_SYMBOLS],
        )
        correlation[batch_idx] = _rowwise_correlation(
            np.stack((left[batch_idx[0]], right[batch_idx[1]]))
        )
    return n_days.astype(np.int64), correlation


def _rowwise_correlation(pairs: np.ndarray) -> np.ndarray:
    """Correlate ``pairs[0, i]`` with ``pairs[1, i]``, mean-centering both over their shared days."""
    overlap = np.where(np.isfinite(pairs).all(axis=0), pairs, np.nan)
    has_variance = (np.nanmin(overlap, axis=2) < np.nanmax(overlap, axis=2)).all(axis=0)
    x, y = np.nan_to_num(overlap - np.nanmean(overlap, axis=2, keepdims=True))
    norm_product = np.where(
        has_variance, np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), np.nan
    )
    return np.clip((x * y).sum(axis=1) / norm_product, -1, 1)


def _build_return_series(
    panel: DataFrame, min_days: int, *extra_columns: str
) -> DataFrame:
    """Collect returns (at most one per day) into one row per symbol, dropping short or constant series."""
    return (
        panel.filter("ret_1d IS NOT NULL")
        .groupBy("symbol", *extra_columns)
        .agg(expr("collect_list(struct(unix_date(date) AS day, ret_1d)) AS points"))
        .selectExpr(
            "symbol", *extra_columns, "points.day AS days", "points.ret_1d AS returns"
        )
        .filter(f"size(days) >= {min_days} AND array_min(returns) < array_max(returns)")
    )


def _block_id_expr(n_blocks: int | str) -> str:
    return f"pmod(xxhash64(symbol), {n_blocks})"


def _explode_blocks_expr(n_blocks: int | str) -> str:
    return f"explode(sequence(0L, {n_blocks} - 1L))"


def _tile_to_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile to an array of symbols and a symbol-by-day matrix of returns."""
    days, returns = (tile[name].combine_chunks() for name in ("days", "returns"))
    calendar = pc.unique(days.flatten()).sort()
    col_idx = pc.index_in(days.flatten(), calendar).to_numpy()
    matrix = np.full((tile.num_rows, len(calendar)), np.nan)
    matrix[pc.list_parent_indices(days).to_numpy(), col_idx] = (
        returns.flatten().to_numpy()
    )
    return tile["symbol"].to_numpy(), matrix


def _texts(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.string())
