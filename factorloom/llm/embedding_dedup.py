"""Near-duplicate vector detection using collision counting over sorted one-dimensional projections.

Similar vectors are close in most random projections, and dissimilar ones are not. Two vectors collide in a
projection if they lie within a fixed window of each other; cosine similarity is computed only for pairs with enough
collisions (Huang et al. 2015). To avoid an all-pairs comparison and keep the work local to a task, additional
projections partition the vectors into data-dependent cells in several independent LSH tables. Both the collision
threshold and the number of tables are derived from the target recall.

Exact duplicates are collapsed into one representative. A large cluster of near duplicates shows up as a hot cell.
Its core is the set of vectors within half the threshold angle of its centroid. By the triangle inequality these are
all linked, so their links are counted in aggregate and they are compared only with vectors outside the core.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    expr,
    lit,
    mode,
    posexplode,
    struct,
    xxhash64,
)

from factorloom.llm.frames import (
    NULL_ID_SENTINEL,
    map_each_group,
    row_key,
    salted_join,
    save,
    union,
    with_arrow_column,
)
from factorloom.llm.vector_cells import (
    LshLayout,
    as_matrix,
    group_by_dimension,
    fit_lsh_layout,
)
from factorloom.operators.components import connected_components, find_component_roots
from factorloom.operators.tiles import split_tile_pair, replicate_to_tile_pairs
from factorloom.scratch import scratch_scope

_LINKS_SCHEMA = "node struct<doc: long, variant: long>, root struct<doc: long, variant: long>, links long"
_IS_VALID_VECTOR = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))"""
# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_WINDOW_DEVIATIONS = 1.7
# Fraction of the false-negative budget allocated to collision counting; cell partitioning gets the rest.
_COUNTING_MISS_SHARE = 0.2
_TABLES_PER_SHUFFLE = 4
_MAX_CORES = 256
_CELL_KEY = ["length", "table", "cell"]
_VERIFY_BATCH_ELEMENTS = 2**20


@dataclass(frozen=True)
class CollisionSearch:
    """Links vectors whose cosine similarity is at least ``threshold``, with no false positives.

    A pair exactly at the threshold is found with probability ``recall``, and closer pairs with higher probability.
    Collisions are counted over ``projections`` random projections. ``cell_vectors`` is the target cell size; a cell
    over twice that size is compared tile by tile, without skipping any pair. The cells are fitted on a hash-based
    sample of ``sample_vectors`` distinct vectors, and every vector is then assigned to them.
    """

    threshold: float = 0.9
    recall: float = 0.99
    projections: int = 32
    cell_vectors: int = 768
    sample_vectors: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1"
            )
        if not (0 < self.projections < 2**8 and 0 < self.cell_vectors < 2**14):
            raise ValueError(
                "There can be at most 255 projections and 16,383 vectors per cell"
            )

    @property
    def window(self) -> float:
        """The half-width of the collision window, for a projection with standard normal coefficients."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that keeps the miss rate within budget for a pair at the threshold."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(
            np.searchsorted(
                np.cumsum(binomial_pmf),
                (1 - self.recall) * _COUNTING_MISS_SHARE,
                "right",
            )
        )

    def layout(self, sample: pa.Array, num_vectors: int) -> LshLayout:
        """Fit an LSH layout for ``num_vectors`` vectors distributed like ``sample``."""
        miss_rate = (1 - self.recall) * (1 - _COUNTING_MISS_SHARE)
        return fit_lsh_layout(
            sample, num_vectors, self.cell_vectors, self.threshold, miss_rate, self.seed
        )

    def cores(self, centroids: list[np.ndarray], vectors: pa.Array) -> pa.Array:
        """Return, for each vector, the 1-based index of a centroid within half the threshold angle, or 0 if none."""
        cores = np.zeros(len(vectors), np.int64)
        for rows, normalized in group_by_dimension(vectors):
            ids = [
                core_id
                for core_id, centroid in enumerate(centroids, 1)
                if len(centroid) == normalized.shape[1]
            ]
            if ids:
                matrix = as_matrix(
                    pa.array([centroids[core_id - 1] for core_id in ids])
                )
                min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9
                cores[rows] = (
                    (
                        normalized @ matrix.T
                        > min_cosine * np.linalg.norm(matrix, axis=1)
                    )
                    * ids
                ).max(axis=1)
        return pa.array(cores)

    def link(self, cell: pa.RecordBatch) -> pa.RecordBatch:
        """Find and verify the candidate pairs in one cell, and return each linked vector's root and link count."""
        vectors = as_matrix(cell["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        shape = vectors.shape[1], self.projections
        projected = (
            vectors
            @ np.random.default_rng([self.seed, 1, shape[0]]).standard_normal(shape)
            / norms[:, None]
        )
        queries, targets = split_tile_pair(cell)
        is_candidate = (
            count_collisions(projected[queries], projected[targets], self.window)
            >= self.min_collisions
        )
        left, right = np.nonzero(
            np.triu(is_candidate, 1)
            if cell["low"][0] == cell["high"][0]
            else is_candidate
        )
        left = queries[left]
        right = targets[right]
        cores = cell["core"].to_numpy()
        uncounted = (cores[left] != cores[right]) | (cores[left] == 0)
        left, right = left[uncounted], right[uncounted]

        is_similar = np.zeros(len(left), bool)
        batch_size = max(_VERIFY_BATCH_ELEMENTS // vectors.shape[1], 1)
        for start in range(0, len(left), batch_size):
            lhs = left[start : start + batch_size]
            rhs = right[start : start + batch_size]
            cosines = np.einsum("ij,ij->i", vectors[lhs], vectors[rhs]) / (
                norms[lhs] * norms[rhs]
            )
            is_similar[start : start + batch_size] = cosines >= self.threshold
        left, right = left[is_similar], right[is_similar]

        # A pair's collision count is the same in every table, so keep it only in the first where it shares a cell.
        for prior_cells in (
            cell["cells"]
            .flatten()
            .to_numpy()
            .reshape(len(cell), -1)
            .T[: cell["table"][0].as_py()]
        ):
            is_new_pair = prior_cells[left] != prior_cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]

        copies = cell["copies"].to_numpy()
        links = np.bincount(left, copies[right], len(cell)) + np.bincount(
            right, copies[left], len(cell)
        )
        linked = np.flatnonzero(links)
        roots = find_component_roots(len(cell), left, right)[linked]
        nodes = cell["node"]
        return pa.record_batch(
            {
                "node": nodes.take(linked),
                "root": nodes.take(roots),
                "links": links[linked].astype(np.int64),
            }
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Each component is identified by its minimum id, which is the one kept. Vectors that are NULL, all zero or contain
    a NULL or non-finite value have no links, and vectors of different dimensions are never linked. Rows are counted
    separately regardless of their ids, a row with a NULL id is never kept, and other columns are ignored. Empty
    input returns no rows.
    """
    digest = f"if({_IS_VALID_VECTOR}, struct(xxhash64(vector), xxhash64(size(vector), vector)), NULL) AS digest"
    key = struct(*row_key("vec_id", "embedding")).alias("key")
    rows = embeddings.select(
        "vec_id", key, col("embedding").alias("vector")
    ).selectExpr("*", digest)
    with scratch_scope() as keep:
        by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
        distinct = save(
            by_digest.agg(
                *map(expr, ("min(key) node", "count(*) copies", "first(vector) vector"))
            )
        )
        partial_links = _find_links(distinct.drop("digest"), search)
        links = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(partial_links.select("node", "root"))
        linked = save(
            distinct.drop("vector")
            .join(links, "node", "left")
            .join(roots, "node", "left")
        )
        result = salted_join(
            rows.drop("vector"), linked, ["digest"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            f"nullif(coalesce(root, node, key).doc, {NULL_ID_SENTINEL}) AS component_id",
        )
        return keep(
            result.selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
        )


def _find_links(distinct: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return, per vector and cell or core, the number of ``links`` first found there and a local component ``root``."""
    sample = (
        distinct.orderBy(xxhash64("node"), "node")
        .limit(search.sample_vectors)
        .toArrow()["vector"]
    )
    layout = search.layout(sample.combine_chunks(), distinct.count())
    indexed = save(
        with_arrow_column(distinct, "cells", "array<int>", layout.cells, "vector")
    )
    partial_links = []
    if centroids := _hot_cell_centroids(indexed, 2 * search.cell_vectors):
        indexed = save(
            with_arrow_column(
                indexed, "core", "long", partial(search.cores, centroids), "vector"
            )
        )
        members = indexed.where("core > 0")
        cores = members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
        with_core_size = members.join(broadcast(save(cores)), "core")
        partial_links.append(
            with_core_size.selectExpr("node", "root", "size - copies AS links")
        )
    else:
        indexed = indexed.withColumn("core", lit(0))

    for first in range(0, layout.tables, _TABLES_PER_SHUFFLE):
        cells = _assign_cells(indexed, first, _TABLES_PER_SHUFFLE)
        largest = (
            cells.where("core > 0")
            .groupBy(*_CELL_KEY)
            .agg(mode("core", deterministic=True).alias("largest"))
        )
        flagged = cells.join(save(largest), _CELL_KEY, "left").selectExpr(
            *cells.columns,
            "core <=> largest AS settled",
            f"0.5D / {search.cell_vectors} AS load",
        )
        tiled = replicate_to_tile_pairs(flagged, _CELL_KEY)
        partial_links.append(
            save(
                map_each_group(
                    tiled, [*_CELL_KEY, "low", "high"], search.link, _LINKS_SCHEMA
                )
            )
        )
    return union(partial_links)


def _assign_cells(indexed: DataFrame, first: int, tables: int) -> DataFrame:
    """Explode each vector into one row per ``cell``, for ``tables`` LSH tables starting at index ``first``."""
    cells = f"posexplode(slice(cells, {first + 1}, {tables})) AS (table, cell)"
    return indexed.selectExpr("*", "size(vector) AS length", cells).withColumn(
        "table", col("table") + first
    )


def _hot_cell_centroids(indexed: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Return the centroids of the first table's largest cells with more than ``size_threshold`` vectors."""
    cells = _assign_cells(indexed, first=0, tables=1)
    sizes = cells.groupBy(*_CELL_KEY).count().where(col("count") > size_threshold)
    hot_cells = save(sizes.orderBy(desc("count"), *_CELL_KEY).limit(_MAX_CORES))
    if hot_cells.isEmpty():
        return []
    elements = cells.join(broadcast(hot_cells), _CELL_KEY).select(
        *_CELL_KEY, posexplode("vector")
    )
    means = (
        elements.groupBy(*_CELL_KEY, "pos")
        .agg(avg("col").alias("mean"))
        .toArrow()
        .to_pandas()
    )
    return [
        centroid.to_numpy()
        for _, centroid in means.sort_values("pos").groupby(_CELL_KEY)["mean"]
    ]


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, window: float
) -> np.ndarray:
    """Count, for each query and target pair, the coordinates that differ by at most ``window``."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    ranks = np.empty(len(targets), np.uint16)
    for query_coords, target_coords in zip(queries.T, targets.T, strict=True):
        order = np.argsort(target_coords)
        ranks[order] = np.arange(len(order))
        low = np.searchsorted(
            target_coords[order], query_coords - window, "left"
        ).astype(np.uint16)
        high = np.searchsorted(
            target_coords[order], query_coords + window, "right"
        ).astype(np.uint16)
        # Unsigned subtraction wraps ranks below the window to large values, so one comparison checks both bounds.
        counts += (ranks - low[:, None] < (high - low)[:, None]).view(np.uint8)
    return counts
