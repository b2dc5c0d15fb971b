"""Blocked pairwise comparison within groups of any size.

Members are rows with a unique ``node`` and a ``load``, the fraction of one task's capacity that they use. They are
hash-partitioned into tiles of about that capacity. A cell is a pair of tiles, keyed by ``low`` and ``high``.
Candidate pairs are never materialized as rows: each task compares the members of a cell and emits only matches.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, greatest, least

from factorloom.operators.components import connected_components
from factorloom.scratch import materialize


def connected_components_by_group(
    members: DataFrame,
    group_keys: Sequence[str],
    find_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the connected components within each group, as ``(node, root)`` rows.

    ``find_edges`` takes rows assigned to cells and returns enough edges to preserve connectivity in each cell.
    The first pass compares each tile only with itself, which connects a large cluster of similar members in linear
    time. The second compares only members outside their group's largest component with all others, so no
    required edge is missed.
    """
    group_sizes = members.groupBy(*group_keys).agg(
        count("*").alias("count"), expr("int(ceil(sum(load))) AS tiles")
    )
    group_sizes = materialize(group_sizes.filter("count > 1").drop("count"))
    roots = connected_components(
        find_edges(_assign_diagonal_cells(members.join(group_sizes, list(group_keys))))
    )
    if (multi_tile_groups := group_sizes.filter("tiles > 1")).isEmpty():
        return roots
    multi_tile_members = members.join(
        multi_tile_groups, list(group_keys), "left_semi"
    ).join(roots, "node", "left")
    multi_tile_members = materialize(
        multi_tile_members.withColumn("root", coalesce("root", "node"))
    )
    largest_components = (
        multi_tile_members.groupBy(*group_keys, "root")
        .count()
        .groupBy(*group_keys)
        .agg(expr("max_by(root, count) AS largest"))
    )
    flagged = multi_tile_members.join(
        materialize(largest_components), list(group_keys)
    ).selectExpr(*members.columns, "root = largest AS settled")
    if flagged.filter("NOT settled").isEmpty():
        return roots
    return connected_components(
        roots.union(find_edges(replicate_to_tile_pairs(flagged, group_keys)))
    )


def replicate_to_tile_pairs(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replicate rows so that each pair in a group is compared in exactly one cell, unless both are ``settled``.

    The output size is proportional to the row count times the number of unsettled tiles.
    """
    tile_counts = members.groupBy(*group_keys).agg(
        expr("int(ceil(sum(if(settled, 0, load)))) AS open_tiles"),
        expr("int(ceil(sum(if(settled, load, 0)))) AS settled_tiles"),
    )
    replicated = members.join(
        materialize(tile_counts.filter("open_tiles > 0")), list(group_keys)
    ).selectExpr(
        *members.columns,
        "if(settled, open_tiles + pmod(xxhash64(node), settled_tiles), pmod(xxhash64(node), open_tiles)) AS tile",
        "explode(sequence(0, open_tiles + if(settled, 0, settled_tiles) - 1)) AS partner",
    )
    cell_columns = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    return replicated.withColumns(cell_columns).drop("partner", "settled", "load")


def split_tile_pair(cell: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a cell's two tiles. For a diagonal cell, both arrays cover all rows."""
    tile_ids = cell["tile"].to_numpy()
    return np.flatnonzero(tile_ids == cell["low"].to_numpy()), np.flatnonzero(
        tile_ids == cell["high"].to_numpy()
    )


def _assign_diagonal_cells(members: DataFrame) -> DataFrame:
    """Assign rows to cells that pair a tile with itself. Multi-tile groups are hashed twice so their tiles overlap."""
    replicated = members.selectExpr("*", "explode(sequence(0, int(tiles > 1))) AS deal")
    tile_id = expr("deal * tiles + pmod(xxhash64(deal, node), tiles)")
    return replicated.withColumns(dict.fromkeys(["tile", "low", "high"], tile_id)).drop(
        "deal", "tiles", "load"
    )
