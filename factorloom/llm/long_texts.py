"""Tokenize very long texts in chunks, so that intermediate arrays don't grow with the text length.

This works for tokenizers that prepend a space to the text and start a new token at a space after a word. That space can
be dropped at a chunk boundary because the tokenizer restores it, so chunking produces exactly the same tokens.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import map_text_slices, build_list_array

CHUNK_BYTES = 2**18

# Matches a space after a visible ASCII character, unless a space or the first byte of SentencePiece's space symbol follows.
_SPLIT_PATTERN = re.compile(rb"(?<=[!-~]) (?=[^ \xe2])")


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    merge: Callable[[pa.Array, np.ndarray], pa.Array],
    texts: pa.Array,
    chunk_size: int,
) -> pa.Array:
    """Apply ``func`` like ``map_text_slices``, but split long texts after at least ``chunk_size`` bytes per chunk.

    ``merge`` combines the chunk results into one row, given each chunk's starting byte offset. A span without a
    suitable space is not split.
    """
    results, next_row = [], 0
    for row in np.flatnonzero(
        pc.binary_length(texts).fill_null(0).to_numpy() > chunk_size
    ):
        chunks, offsets = _split_into_chunks(
            texts[row].as_buffer().to_pybytes(), chunk_size
        )
        results += [
            map_text_slices(func, texts[next_row:row]),
            merge(map_text_slices(func, chunks), offsets),
        ]
        next_row = row + 1
    remainder = map_text_slices(func, texts[next_row:])
    return pa.concat_arrays([*results, remainder]) if results else remainder


def apply_chunk_offsets(
    values: pa.Array, chunks: pa.ListArray, offsets: np.ndarray
) -> np.ndarray:
    """Add each chunk's offset to its ``values``, which are aligned with the flattened items of ``chunks``."""
    shifted = np.repeat(
        offsets.astype(np.int32), pc.list_value_length(chunks).to_numpy()
    )
    return np.add(shifted, values.to_numpy(), out=shifted)


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return build_list_array(values, np.array([0, len(values)]))


def _split_into_chunks(
    text: bytes, chunk_size: int
) -> tuple[pa.StringArray, np.ndarray]:
    starts = [0]
    while match := _SPLIT_PATTERN.search(text, starts[-1] + chunk_size):
        starts.append(match.end())
    ends = [*(start - 1 for start in starts[1:]), len(text)]
    return pa.array(
        [text[start:end] for start, end in zip(starts, ends, strict=True)], pa.string()
    ), np.array(starts)
