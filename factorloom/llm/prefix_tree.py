"""Exact Jaccard similarity join of the sets within one task, using a prefix tree."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from factorloom.llm.arrays import counts_to_offsets

# Probes traverse the tree in batches whose membership matrix has at most this many cells.
_PROBE_BATCH_CELLS = 2**25


def find_similar_sets(
    sets: list[np.ndarray],
    build_indices: np.ndarray,
    probe_indices: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (build, probe) pairs with a Jaccard similarity of at least ``threshold``, excluding self-matches.

    Sets are non-empty arrays of distinct elements, identified by their index in ``sets``.
    """
    sorted_sets, universe_size = _renumber_by_frequency(sets)
    tree = PrefixTree([sorted_sets[index] for index in build_indices])
    left = [np.zeros(0, np.int64)]
    right = [np.zeros(0, np.int64)]
    batch_size = max(_PROBE_BATCH_CELLS // universe_size, 1)
    for start in range(0, len(probe_indices), batch_size):
        batch = probe_indices[start : start + batch_size]
        for leaf, matches in tree.search(
            [sorted_sets[index] for index in batch], universe_size, threshold
        ):
            left.append(np.full(len(matches), build_indices[leaf]))
            right.append(batch[matches])
    left = np.concatenate(left)
    right = np.concatenate(right)
    return left[left != right], right[left != right]


def _renumber_by_frequency(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Renumber and sort elements by descending global frequency, so that near-duplicates share a prefix."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    elements = ranks[codes]
    return [
        np.sort(elements[start:end])
        for start, end in pairwise(counts_to_offsets(list(map(len, sets))))
    ], len(counts)


class PrefixTree:
    """A path-compressed trie of sorted sets.

    Leaves are stored in lexicographic order. A node is a range of leaves, and it branches wherever the
    common prefix of two adjacent leaves is no longer than that of the whole range.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.places = sorted(
            range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
        )
        self.leaves = [sets[index] for index in self.places]
        self.sizes = [len(leaf) for leaf in self.leaves]
        self.common = [
            _common_prefix_length(*neighbors) for neighbors in pairwise(self.leaves)
        ]

    def search(
        self, probes: list[np.ndarray], universe_size: int, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indices of stored sets, each with the indices of its matching probes.

        All probes traverse the tree together. Their overlap with a node's path is computed once per subtree.
        The remaining elements of the probe and of the subtree's longest set give an upper bound on the final
        overlap. A probe is pruned when that bound is below the overlap required for the subtree's shortest set.
        """
        sizes = np.array([len(probe) for probe in probes])
        probe_indices = np.repeat(np.arange(len(probes)), sizes)
        elements = np.concatenate(probes)
        membership = np.zeros((universe_size, len(probes)), bool)
        membership[elements, probe_indices] = True
        sorted_keys = probe_indices * universe_size + elements
        ends = np.cumsum(sizes)
        # Jaccard >= a / b is equivalent to overlap * (a + b) >= a * (sum of both sizes).
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator

        stack = [
            (
                0,
                len(self.leaves),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack and self.leaves:
            low, high, parent_depth, active, overlap = stack.pop()
            path = self.leaves[low]
            leaf_sizes = self.sizes[low:high]
            depth = min(self.common[low : high - 1], default=len(path))
            overlap = (
                overlap
                + membership[path[parent_depth:depth]].sum(axis=0, dtype=np.int32)[
                    active
                ]
            )
            max_overlap = overlap
            if high - low > 1:
                next_element = int(path[depth - 1]) + 1 if depth else 0
                remaining = ends[active] - np.searchsorted(
                    sorted_keys, active * universe_size + next_element
                )
                max_overlap = overlap + np.minimum(remaining, max(leaf_sizes) - depth)
            can_match = (
                max_overlap * overlap_factor
                >= (sizes[active] + min(leaf_sizes)) * size_factor
            )
            active, overlap = active[can_match], overlap[can_match]
            if high - low == 1:
                yield self.places[low], active
            elif len(active):
                splits = [
                    leaf
                    for leaf in range(low + 1, high)
                    if self.common[leaf - 1] == depth
                ]
                stack.extend(
                    (start, end, depth, active, overlap)
                    for start, end in pairwise([low, *splits, high])
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
