"""Suffix sorting by bucket-pointer refinement, and minimizer bucketing to co-locate equal windows."""

import numpy as np

from factorloom.llm.arrays import GOLDEN_RATIO_64, change_mask, expand_counts, runs
from factorloom.llm.texts import Texts

# Windows are scanned in blocks that fit the CPU cache. The low bits of a key store the position within the block.
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
MAX_WINDOW_BYTES = int(_POSITION_MASK) - _BLOCK_SIZE

_MAX_RUN_LENGTH = 4096


def bucket_pointers(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all suffixes of at least ``depth`` bytes, and their suffix array bucket pointers.

    Pointers order the suffixes by their first ``depth`` bytes, and are equal if and only if those bytes are.
    Initial buckets are keyed by the first eight bytes. Each pass sorts the suffixes in unresolved buckets by
    the pointers at later offsets within each suffix. Since the previous pass refined those pointers, the
    sorted depth grows geometrically and the text is never read again (Schuermann and Stoye 2007).
    """
    size = len(texts.data)
    suffix_lengths = np.repeat(texts.bounds[1:] - 1, texts.lengths + 1) - np.arange(
        size
    )
    pointer_bits = max(size.bit_length(), 1)
    pointers = np.zeros(size, np.uint64)

    sorted_depth = min(8, depth)
    unresolved = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = texts.octets[unresolved].byteswap() >> (64 - 8 * sorted_depth)
    while len(unresolved):
        order = np.argsort(keys)
        unresolved = unresolved[order]
        parents = pointers[unresolved]
        starts, sizes = runs(change_mask(keys[order]))
        offset_in_parent = np.repeat(starts, sizes) - np.repeat(
            *runs(change_mask(parents))
        )
        pointers[unresolved] = parents + offset_in_parent.astype(np.uint64)
        if sorted_depth == depth:
            break
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        unresolved = unresolved[
            np.repeat(sizes > 1, sizes) & (suffix_lengths[unresolved] >= next_depth)
        ]
        keys = pointers[unresolved]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << pointer_bits
                | pointers[unresolved + min(offset, next_depth - sorted_depth)]
            )
        sorted_depth = next_depth

    suffixes = np.flatnonzero(suffix_lengths >= depth)
    return suffixes, pointers[suffixes].astype(np.int64)


def minimizer_runs(
    texts: Texts, window: int, gram: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Bucket every ``window``-byte string by its minimizer, the ``gram``-byte substring with the smallest hash.

    Equal windows share a bucket, as do long runs of adjacent windows. Returns each run's text index,
    along with its ``bucket``, its ``start`` in the text, its number of ``windows`` and its number of
    ``anchors`` (positions where the minimizer occurs). A window can only be a duplicate if its
    bucket has at least two anchors.
    """
    change_points, buckets = _minimizer_changes(texts, window, gram)
    low = texts.bounds[:-1]
    high = texts.bounds[1:] - window
    first_run = np.searchsorted(change_points, low, "right") - 1
    text_ids, run_offsets = expand_counts(
        np.where(high > low, np.searchsorted(change_points, high) - first_run, 0)
    )
    run_ids = first_run[text_ids] + run_offsets
    starts = np.maximum(change_points[run_ids], low[text_ids])
    ends = np.minimum(
        np.append(change_points, len(texts.data))[run_ids + 1], high[text_ids]
    )

    # Periodic text has an anchor in every period. Merge these runs, then split them into fixed-size parts.
    heads, anchor_counts = runs(
        (run_offsets == 0) | change_mask(buckets[run_ids]) | (gram == window)
    )
    window_counts = ends[heads + anchor_counts - 1] - starts[heads]
    merged_ids, part_ids = expand_counts(-(-window_counts // _MAX_RUN_LENGTH))
    heads = heads[merged_ids]
    return text_ids[heads], {
        "bucket": buckets[run_ids[heads]].view(np.int64),
        "start": starts[heads] - low[text_ids[heads]] + part_ids * _MAX_RUN_LENGTH,
        "windows": np.minimum(
            window_counts[merged_ids] - part_ids * _MAX_RUN_LENGTH, _MAX_RUN_LENGTH
        ),
        "anchors": anchor_counts[merged_ids],
    }


def _minimizer_changes(
    texts: Texts, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer position changes, and the minimizer hash at each."""
    octets = texts.octets
    n_windows = len(texts.data) - window + 1
    width = min(gram, 8)
    positions = np.arange(_BLOCK_SIZE + window, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _BLOCK_SIZE):
        hashes = (
            octets[start : min(start + _BLOCK_SIZE, n_windows) + window - width]
            << (64 - 8 * width)
        ) * GOLDEN_RATIO_64
        hashes ^= hashes >> 29
        for step in _doubling_steps(width, gram):
            hashes = (
                hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step)) + hashes[step:]
            )
        minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        for step in _doubling_steps(1, window - gram + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changed = np.flatnonzero(change_mask(minimizers))
        change_points.append(start + changed)
        buckets.append(hashes[minimizers[changed] & _POSITION_MASK])
    return np.concatenate(change_points), np.concatenate(buckets)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window from ``width`` to ``target_width``, at most doubling it each step."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
