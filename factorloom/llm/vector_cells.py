"""Locality-sensitive hashing (LSH) that puts similar vectors in the same bucket (cell) of at least one hash table.

Each centred vector is hashed to the index and sign of its largest absolute random projection (cross-polytope LSH,
Andoni et al. 2015). Real embeddings share a dominant direction, so hashing around the origin gives heavily skewed
buckets. Centring on the mean balances the buckets, but widens the angles between similar vectors and so requires
more tables. This trade-off is tuned on a sample.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of bits from a single hash function, and maximum total bits in a bucket id.
_BITS_PER_CHOICE, _MOST_BITS = 9, 31
# Candidate centres, as fractions of the mean vector.
_CENTERING_FACTORS = (0.0, 0.5, 1.0)
_RADII, _PAIRS_PER_RADIUS = 8, 1000
_MAX_HASH_TABLES = 2**14


@dataclass(frozen=True)
class LshLayout:
    """An LSH configuration of ``tables`` hash tables with ``2 ** bits`` buckets each.

    ``centres`` maps each vector dimension to its centre, which defaults to the origin.
    """

    centres: Mapping[int, np.ndarray]
    bits: int
    tables: int
    seed: int

    @property
    def choices(self) -> list[int]:
        """The number of bits contributed by each of a table's independent hash functions."""
        n_hashes = math.ceil(self.bits / _BITS_PER_CHOICE)
        return [(self.bits + i) // n_hashes for i in range(n_hashes)]

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        buckets = np.zeros((len(vectors), self.tables), np.int32)
        for indices, unit_vectors in group_by_dimension(vectors):
            centred = unit_vectors - self.centres.get(unit_vectors.shape[1], 0)
            buckets[indices] = np.column_stack(
                [self.cell(centred, table) for table in range(self.tables)]
            )
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), self.tables).cast(
            pa.list_(pa.int32())
        )

    def cell(self, centred: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket ids of already centred vectors in one hash table."""
        rng = np.random.default_rng([self.seed, 0, centred.shape[1], table])
        buckets = np.zeros(len(centred), np.int64)
        for bits in self.choices:
            directions = rng.standard_normal(
                (centred.shape[1], 2 ** (bits - 1)), np.float32
            )
            projected = centred.astype(np.float32) @ (
                directions / np.linalg.norm(directions, axis=0)
            )
            max_indices = np.abs(projected).argmax(axis=1)
            buckets = (
                buckets << bits
                | max_indices << 1
                | (projected[np.arange(len(centred)), max_indices] > 0)
            )
        return buckets


def fit_lsh_layout(
    sample: pa.Array,
    n_vectors: int,
    bucket_size: int,
    threshold: float,
    max_miss_rate: float,
    seed: int,
) -> LshLayout:
    """Find the cheapest layout for ``n_vectors`` that misses at most ``max_miss_rate`` of the pairs at ``threshold``.

    The miss (false negative) rate is averaged over vectors of the sample's most common dimension. Vectors of other
    dimensions are not centred. The cost model assumes that shuffling a vector to a bucket costs as much as comparing
    it with ``bucket_size`` other vectors.
    """
    best_layout = LshLayout({}, bits=0, tables=1, seed=seed)
    min_cost = bucket_size + n_vectors
    if n_vectors <= bucket_size:
        return best_layout
    unit_vectors = max(
        (unit_vectors for _, unit_vectors in group_by_dimension(sample)), key=len
    )
    # Similar pairs must be compared under any layout, so only collisions of dissimilar pairs are an avoidable cost.
    is_dissimilar = unit_vectors @ unit_vectors.T < threshold
    min_bits = math.ceil(math.log2(n_vectors / bucket_size))
    for factor, bits in product(
        _CENTERING_FACTORS, {min(min_bits + extra, _MOST_BITS) for extra in range(3)}
    ):
        centre = factor * unit_vectors.mean(axis=0)
        layout = LshLayout({len(centre): centre}, bits, tables=1, seed=seed)
        collision_probs = _estimate_collision_probabilities(
            layout,
            np.linalg.norm(unit_vectors - centre, axis=1),
            len(centre),
            threshold,
        )
        miss_rates = (
            (1 - collision_probs) ** np.arange(_MAX_HASH_TABLES)[:, None]
        ).mean(axis=1)
        n_tables = np.count_nonzero(miss_rates > max_miss_rate)
        buckets = layout.cell(unit_vectors - centre, table=0)
        cost = n_tables * (
            bucket_size
            + n_vectors * ((buckets[:, None] == buckets) & is_dissimilar).mean()
        )
        if n_tables < _MAX_HASH_TABLES and cost < min_cost:
            best_layout = replace(layout, tables=int(n_tables))
            min_cost = cost
    return best_layout


def _estimate_collision_probabilities(
    layout: LshLayout, radii: np.ndarray, dim: int, threshold: float
) -> np.ndarray:
    """Simulate pairs at ``threshold`` to estimate their per-table collision probability at quantiles of ``radii``."""
    radius_quantiles = np.quantile(radii, (np.arange(_RADII) + 0.5) / _RADII).clip(
        1e-9, 1
    )
    angles = 2 * np.arcsin(
        np.minimum(math.sqrt(2 - 2 * threshold) / (2 * radius_quantiles), 1)
    )
    planes, _ = np.linalg.qr(
        np.random.default_rng(layout.seed).standard_normal(
            (_PAIRS_PER_RADIUS, max(dim, 2), 2)
        )
    )
    collision_probs = np.ones(_RADII)
    # Estimate each hash function separately: with many buckets, too few simulated pairs would collide on the full id.
    for table, ((radius_index, angle), bits) in enumerate(
        product(enumerate(angles), layout.choices)
    ):
        left_buckets, right_buckets = (
            replace(layout, bits=bits).cell(planes @ [math.cos(a), math.sin(a)], table)
            for a in (0, angle)
        )
        collision_probs[radius_index] *= np.mean(left_buckets == right_buckets)
    return collision_probs


def group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return each group's row indices and L2-normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    groups = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    scaled = ((indices, as_matrix(vectors.take(indices))) for indices in groups)
    return [
        (indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        for indices, matrix in scaled
    ]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two to avoid norm overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
