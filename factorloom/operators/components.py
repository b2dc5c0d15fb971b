"""Connected components of a graph of any size or shape."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.operators.groups import Groups, max_group_rows, with_group_stats
from factorloom.scratch import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, as ``(node, root)``. Roots have no row.

    ``edges`` is a two-column undirected edge list. Each task first contracts bounded chunks of edges to
    stars. Large-star and small-star operations then alternate until the graph is a star forest. A path
    graph converges in a logarithmic number of iterations (Kiveris et al. 2014), and the edges of a
    high-degree node are never concentrated in one task.
    """
    graph = pin(edges.toDF("node", "root").where("node != root"))
    chunk_size = max_group_rows(edges.sparkSession)
    coalesced = graph.coalesce(max(math.ceil(graph.count() / chunk_size), 1))
    graph = pin(
        coalesced.mapInArrow(
            partial(_contract_edges, chunk_size), graph.schema.simpleString()
        )
    )
    while not _is_star_forest(graph):
        graph = pin(_apply_small_star(pin(_apply_large_star(graph))))
    return graph


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given the edges ``(src[i], dst[i])``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _contract_edges(
    portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= portion:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns)
    endpoints_pdf = pa.table({"end": endpoints}).flatten().to_pandas()
    node_ids = endpoints_pdf.groupby(list(endpoints_pdf.columns)).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    roots = find_component_roots(len(nodes), *np.split(node_ids, 2))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").where("a != b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbor)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has no other neighbor."""
    violation_expr = expr("bool_or(neighbor < node) AND count(*) > 1 AS tangled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violation_expr)
        .where("tangled")
        .isEmpty()
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    adjacency = _symmetrize_edges(edges)
    with_min = with_group_stats(
        adjacency, Groups.measure(adjacency, "node"), {"lowest": "min(neighbor)"}
    )
    return _canonicalize_edges(
        with_min.where("neighbor > node").selectExpr("neighbor", "least(node, lowest)")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    with_min = with_group_stats(
        edges, Groups.measure(edges, "node"), {"lowest": "min(root)"}
    )
    return _canonicalize_edges(
        with_min.selectExpr("if(root = lowest, node, root)", "lowest")
    )
