"""NumPy and Arrow helpers for processing a single batch of rows."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(i, 0) ... (i, counts[i] - 1)`` for every ``i``, as arrays of parent indices and local positions."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking values that differ from the previous value. The first element is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where ``start_mask`` is True."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, fields: Mapping[str, np.ndarray]
) -> pa.ListArray:
    """Group columnar records into ``num_lists`` lists of structs. Records must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def slice_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given slices."""
    return np.repeat(starts - counts_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def map_text_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to chunks of about 256 KiB to keep intermediate arrays small. Texts are never split."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slices = [
        texts.slice(start, length)
        for start, length in zip(*runs(change_mask(byte_offsets >> 18)), strict=True)
    ]
    return pa.concat_arrays(list(map(func, slices or [texts])))
