import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.llm import queries
from factorloom.llm.arrays import build_list_array
from factorloom.llm.embedding_dedup import (
    CollisionSearch,
    count_collisions,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import to_multiset, min_component_ids, with_conflicting_columns
from tests.tables import table, to_pandas


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", *rows)
    )


def test_counts_collisions_within_query_centered_windows():
    queries, candidates = np.random.default_rng(0).normal(size=(2, 50, 12))
    assert (
        count_collisions(queries, candidates, 0.7)
        == (abs(queries[:, None] - candidates) <= 0.7).sum(axis=2)
    ).all()


def make_anisotropic_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate unit vectors with the given mean cosine similarity, and one neighbor for each.

    Each neighbor has cosine similarity 0.9 to its vector and the same component along the shared direction.
    """
    vectors = (
        rng.normal(size=(count, 64)) * math.sqrt((1 - mean_cosine) / 64)
        + math.sqrt(mean_cosine) * np.eye(64)[0]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    residuals = vectors[:, 1:]
    squared_norms = 1 - vectors[:, :1] ** 2
    orthogonal = rng.normal(size=residuals.shape)
    orthogonal -= (
        residuals * (orthogonal * residuals).sum(axis=1, keepdims=True) / squared_norms
    )
    orthogonal *= np.sqrt(squared_norms) / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    cosine = 1 - (0.1 - 1e-9) / squared_norms
    return vectors, np.hstack(
        (vectors[:, :1], cosine * residuals + np.sqrt(1 - cosine**2) * orthogonal)
    )


@pytest.mark.parametrize("mean_cosine", [0.0, 0.7])
def test_meets_recall_at_threshold_with_lower_candidate_rate_at_scale(mean_cosine):
    search = CollisionSearch()
    rng = np.random.default_rng(1)
    candidate_rates = []
    sample = pa.array(
        make_anisotropic_vectors(rng, search.sample_vectors, mean_cosine)[0].tolist()
    )
    left, right = make_anisotropic_vectors(rng, 3000, mean_cosine)
    collisions = (
        abs((left - right) @ rng.normal(size=(64, search.projections))) <= search.window
    ).sum(axis=1)
    for num_vectors in (1_000, 200_000, 2_000_000):
        layout = search.layout(sample, num_vectors)
        left_cells, right_cells = (
            np.array(layout.cells(pa.array(side.tolist())).to_pylist())
            for side in (left, right)
        )
        assert (
            (left_cells == right_cells).any(axis=1)
            & (collisions >= search.min_collisions)
        ).mean() >= 0.97
        cell_sizes = np.concatenate([np.bincount(cells) for cells in left_cells.T])
        candidate_rates.append(cell_sizes @ (cell_sizes - 1) / (3000 * 2999))
    assert candidate_rates[2] < candidate_rates[1] <= 0.15


def test_query_finds_injected_near_duplicates_in_anisotropic_vectors(spark, tmp_path):
    vectors, neighbors = make_anisotropic_vectors(
        np.random.default_rng(3), 30_000, mean_cosine=0.6
    )
    vectors = np.concatenate(
        (vectors, neighbors[:1000], np.repeat(vectors[-1:], 500, axis=0))
    )
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": build_list_array(
            vectors.ravel(), np.arange(len(vectors) + 1) * 64
        ),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert CollisionSearch().layout(columns["embedding"][:2048], 31_000).tables > 1

    actual = to_pandas(queries.embedding_duplicates(spark, str(tmp_path)), "vec_id")
    expected = np.concatenate(
        [
            (chunk @ vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.array_split(vectors, 30)
        ]
    )
    assert (actual.n_links <= expected).all() and (actual.n_links[-500:] == 500).all()
    assert (actual.component_id[30_000:31_000] == np.arange(1000)).mean() >= 0.97


def test_links_match_brute_force_in_skewed_cells(spark, large_groups):
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(42, 24)), [240, 200, *[4] * 40], axis=0)
    vectors = centroids + rng.uniform(0, 0.45, (600, 1)) * rng.normal(size=(600, 24))
    vectors = np.concatenate((vectors, vectors[:30], vectors[:10]))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = min_component_ids(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    search = CollisionSearch(recall=0.999999, cell_vectors=40)
    assert to_multiset(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())), search
        )
    ) == to_multiset(expected)


def test_handles_edge_case_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
        (4, [-1.0, -2.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(10, 22))]
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 3, 1, True),
            (1, 3, 1, True),
            (2, 3, 1, False),
            (None, 3, 1, False),
            *singletons,
        ]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
