"""Approximate passage search under word-level edit distance, using the CGK embedding.

A random walk reads a window of words and at each step either stays or advances, based on a random bit derived from
the step and the word. Walks over two windows that differ by a few edits diverge at each edit and soon realign,
so their traces are close in Hamming distance (Chakraborty, Goldenberg and Koucky 2016). Windows whose trace
matches a passage's at a few sampled steps become candidates, and their edit distance is then computed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from factorloom.llm.arrays import GOLDEN_RATIO_64, expand_counts, mix64
from factorloom.llm.bloom import BloomFilter, slot_indices
from factorloom.llm.texts import Words

WINDOW_BATCH_SIZE = 1024

_SAMPLED_STEPS = 4
_SAMPLES_PER_WALK = 4
_WALKS_PER_ROUND = 8
_CALIBRATION_PAIRS = 1000
_NGRAM_SIZES = (3, 2, 1)


class RandomWalks:
    """A round of independent random walks over windows of ``width`` words, each with its own sampled steps."""

    def __init__(self, width: int, rng: np.random.Generator):
        num_steps = 2 * width
        self.coins = rng.integers(
            0, 2**32, (num_steps, _WALKS_PER_ROUND, 1), np.uint32
        ) | np.uint32(1)
        # Sample one step from each quarter of the walk so that a key depends on different words.
        shape = (_SAMPLED_STEPS, _WALKS_PER_ROUND, _SAMPLES_PER_WALK)
        stratified_samples = np.arange(_SAMPLED_STEPS).reshape(-1, 1, 1) + rng.random(
            shape
        )
        self.samples = (stratified_samples * num_steps / _SAMPLED_STEPS).astype(
            np.int64
        )
        self.salts = rng.integers(0, 2**64, (*shape[1:], 1), np.uint64)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, with one column per row of ``windows``."""
        num_steps = len(self.coins)
        padded = np.zeros((len(windows), num_steps), np.uint32)
        padded[:, : windows.shape[1]] = windows >> 32
        positions = np.tile(np.arange(len(windows)) * num_steps, (_WALKS_PER_ROUND, 1))
        traces = np.empty((num_steps, *positions.shape), np.uint32)
        for multipliers, step_words in zip(self.coins, traces, strict=True):
            step_words[:] = padded.take(positions)
            positions += step_words * multipliers >> 31
        keys = self.salts
        for sampled_steps in self.samples:
            keys = (
                keys + traces[sampled_steps, np.arange(_WALKS_PER_ROUND)[:, None]]
            ) * GOLDEN_RATIO_64
        return keys.reshape(-1, len(windows))


def calibrate_walks(
    width: int, edits: int, recall: float, rng: np.random.Generator
) -> tuple[list[RandomWalks], int]:
    """Return the rounds of walks and the key count needed to reach ``recall`` on randomly edited synthetic windows."""
    originals = rng.integers(0, 2**64, (_CALIBRATION_PAIRS, width + edits), np.uint64)
    edited = originals
    columns = np.arange(width + edits)
    for _ in range(edits):
        edit_positions = rng.integers(0, width, (_CALIBRATION_PAIRS, 1))
        shift = rng.integers(-1, 2, (_CALIBRATION_PAIRS, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= edit_positions), 0, columns[-1]),
            axis=1,
        )
        edited = np.where(
            (columns == edit_positions) & (shift < 1), mix64(edited), edited
        )
    originals = originals[:, :width]
    edited = edited[:, :width]

    rounds = []
    num_keys = 1
    max_misses = (1 - recall) * _CALIBRATION_PAIRS
    while len(originals) > max_misses:
        rounds.append(RandomWalks(width, rng))
        missed = np.logical_and.accumulate(
            rounds[-1].keys(originals) != rounds[-1].keys(edited)
        )
        num_keys += np.count_nonzero(missed.sum(axis=1) > max_misses)
        originals = originals[missed[-1]]
        edited = edited[missed[-1]]
    return rounds, num_keys


class WindowFamily:
    """An LSH family for windows of one ``width`` with up to ``edits`` edits. A match is within ``reach`` of its window.

    Each edit changes at most ``gram`` of a window's n-grams of size ``gram``, so an edited copy retains at least
    ``needed`` of them. ``gram`` is the largest size for which ``needed`` is at least a fifth of the width.
    """

    def __init__(
        self,
        width: int,
        edits: int,
        reach: int,
        family_index: int,
        recall: float,
        seed: int,
    ):
        self.width = width
        self.reach = reach
        self.bit = 1 << family_index % 32
        min_shared_ngrams = (
            (ngram_size, width - ngram_size + 1 - ngram_size * edits)
            for ngram_size in _NGRAM_SIZES
        )
        self.gram, self.needed = next(
            (ngram_size, count)
            for ngram_size, count in min_shared_ngrams
            if 5 * count >= width
        )
        self._rounds, self._keys = calibrate_walks(
            width, edits, recall, np.random.default_rng([seed, width])
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one column per row of ``windows``."""
        return mix64(
            np.concatenate([walks.keys(windows) for walks in self._rounds])[
                : self._keys
            ]
        )


@dataclass(frozen=True)
class CandidateFilter:
    """Task-side prefilters for the passages: a bitmask of families per n-gram, and a Bloom filter of their keys.

    Both can return false positives, but never false negatives.
    """

    families: Sequence[WindowFamily]
    grams: np.ndarray
    keys: BloomFilter

    def probes(self, words: Words) -> np.ndarray:
        """Return one ``(key, block, low, high)`` column per probe, sorted by ``low``, with batch-level word offsets.

        A window with that key starts in ``[block, block + width)``, and any match lies between ``low`` and ``high``.
        """
        probe_batches = [np.zeros((4, 0), np.int64)]
        for family, starts in self._hopeful_windows(words):
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            doc_starts = words.bounds[doc_indices]
            doc_ends = words.bounds[doc_indices + 1]
            positions = starts[:, None] + np.arange(family.width)
            keys = family.keys(
                words.hashes.take(positions, mode="clip")
                * (positions < doc_ends[:, None])
            ).ravel()
            hit_indices = np.flatnonzero(self.keys.holds(keys))
            block_starts = starts - (starts - doc_starts) % family.width
            keys = keys[hit_indices].view(np.int64)
            window_indices = hit_indices % len(starts)
            _, unique_indices = np.unique(
                keys ^ block_starts[window_indices], return_index=True
            )
            spans = np.clip(
                [
                    block_starts,
                    block_starts - family.reach,
                    block_starts + family.width + family.reach,
                ],
                doc_starts,
                doc_ends,
            )
            probe_batches.append(
                np.vstack(
                    (keys[unique_indices], spans[:, window_indices[unique_indices]])
                )
            )
        probes = np.concatenate(probe_batches, axis=1)
        return probes[:, np.argsort(probes[2], kind="stable")]

    def _hopeful_windows(
        self, words: Words
    ) -> Iterator[tuple[WindowFamily, np.ndarray]]:
        """Yield batches of candidate window starts, pruning windows with too few of a family's n-grams to match."""
        for ngram_size in {family.gram for family in self.families}:
            family_masks = self.grams[
                slot_indices(ngram_hashes(words.hashes, ngram_size), len(self.grams))
            ]
            hit_positions = np.flatnonzero(family_masks)
            family_masks = family_masks[hit_positions]
            for family in (
                family for family in self.families if family.gram == ngram_size
            ):
                starts = _find_dense_windows(
                    hit_positions[family_masks & family.bit > 0],
                    family.width - ngram_size + 1,
                    family.needed,
                )
                for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
                    yield family, starts[offset : offset + WINDOW_BATCH_SIZE]


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every run of ``ngram_size`` consecutive word hashes along the last axis."""
    hashes = word_hashes
    for offset in range(1, ngram_size):
        hashes = hashes[..., :-1] * GOLDEN_RATIO_64 + word_hashes[..., offset:]
    return hashes


def _find_dense_windows(
    hit_positions: np.ndarray, window_size: int, min_hits: int
) -> np.ndarray:
    """Return the start of every window that contains at least ``min_hits`` of the sorted ``hit_positions``."""
    last_hits = hit_positions[min_hits - 1 :]
    first_hits = hit_positions[: len(last_hits)]
    is_dense = last_hits - first_hits < window_size
    range_ends = first_hits[is_dense] + 1
    range_starts = np.maximum(
        last_hits[is_dense] - window_size + 1, np.append(0, range_ends)[:-1]
    )
    range_indices, offsets = expand_counts(range_ends - range_starts)
    return range_starts[range_indices] + offsets


def find_closest_spans(
    patterns: np.ndarray,
    pattern_lengths: np.ndarray,
    regions: np.ndarray,
    region_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to any span of its region, and that span's start and end."""
    fits_int32 = (regions.shape[1] + patterns.shape[1] + 2) ** 2 < 2**31
    columns = np.arange(
        regions.shape[1] + 1, dtype=np.int32 if fits_int32 else np.int64
    )
    # Each DP cell packs two values as ``distance * edit_cost + start column of the span``.
    edit_cost = columns[-1] + 1
    dp_row = np.tile(columns, (len(regions), 1))
    for position in range(patterns.shape[1]):
        next_row = dp_row + edit_cost
        np.minimum(
            next_row[:, 1:],
            dp_row[:, :-1] + (regions != patterns[:, position, None]) * edit_cost,
            out=next_row[:, 1:],
        )
        next_row = (
            np.minimum.accumulate(next_row - columns * edit_cost, axis=1)
            + columns * edit_cost
        )
        dp_row = np.where(position < pattern_lengths[:, None], next_row, dp_row)
    ends = np.where(
        columns <= region_lengths[:, None], dp_row, np.iinfo(dp_row.dtype).max
    ).argmin(axis=1)
    return *np.divmod(dp_row[np.arange(len(dp_row)), ends], edit_cost), ends
