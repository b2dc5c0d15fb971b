"""Word-level encoding cache for tokenizers whose tokens never span known split points."""

from collections.abc import Callable, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from factorloom.llm.arrays import (
    counts_to_offsets,
    change_mask,
    build_list_array,
    build_string_array,
)

_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_CALL = 2**11


class WordCache:
    """Caches token IDs per word, producing exactly the same IDs as calling ``encode`` on the full text.

    Words are cached as they are first seen until the cache is full, and are never evicted. ``find_splits`` returns
    the byte offsets where the input can be split without changing its tokens. ``token_lengths`` holds the byte
    length of each token, indexed by token ID.
    """

    def __init__(
        self,
        encode: Callable[[bytes], Sequence[int]],
        find_splits: Callable[[np.ndarray], np.ndarray],
        token_lengths: np.ndarray,
    ):
        self._encode = encode
        self._cuts = find_splits
        self._lengths = token_lengths
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: Sequence[bytes]) -> pa.ListArray:
        data, text_offsets = _concat_with_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            build_string_array(data, word_offsets).cast(pa.binary()).dictionary_encode()
        )

        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        is_miss = ~packed.astype(bool)
        packed[is_miss] = self._packed_ids(distinct[is_miss])
        cacheable = (
            entry
            for entry in zip(distinct[is_miss], packed[is_miss], strict=True)
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))

        ids, offsets = _concat_with_offsets(packed)
        encoded = build_list_array(ids.view(np.int32), offsets // 4).take(words.indices)
        return build_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _packed_ids(self, words: Sequence[bytes]) -> np.ndarray:
        """Return each word's token IDs as packed int32 bytes.

        Adjacent words separated by a valid split point are batched into one ``encode`` call.
        """
        data, word_offsets = _concat_with_offsets(words)
        starts = word_offsets[:-1]
        batch_starts = starts[
            ~np.isin(starts, self._cuts(data), kind="table")
            | change_mask(starts // _BYTES_PER_CALL)
        ]
        results = [
            self._encode(data[start:end].tobytes())
            for start, end in pairwise([*batch_starts, len(data)])
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *results], dtype=np.int32)
        offsets = 4 * np.searchsorted(
            counts_to_offsets(self._lengths[ids]), word_offsets
        )
        return (
            build_string_array(ids.view(np.uint8), offsets)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )


def _concat_with_offsets(parts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), counts_to_offsets(
        np.fromiter(map(len, parts), np.int64, len(parts))
    )
