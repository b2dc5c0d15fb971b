"""Text batches stored as flat arrays for vectorized scans, with no Python loop over words or bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand_counts,
    mix64,
)

Ranges = Sequence[tuple[int, int]]

_OCTET = 8
# Half-open ranges of code points. Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)
HANGUL = (0xAC00, 0xD7A4)
_FULL_WIDTH_PUNCTUATION = (
    (0x30FB, 0x30FC),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


@dataclass(frozen=True)
class Texts:
    """A byte buffer of newline-terminated texts. Text ``i`` starts at offset ``bounds[i]``."""

    padded: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column. NULL is treated as empty text."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1])
        return cls(np.concatenate((data, np.zeros(_OCTET, np.uint8))), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return self.padded[:-_OCTET]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        """A strided view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.padded, strides=(1,))

    def hash_slices(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each non-empty slice."""

        def read_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return self.octets[positions] << (
                64 - 8 * np.minimum(remaining, _OCTET)
            ).astype(np.uint64)

        hashes = (
            read_block(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_ids = np.flatnonzero(lengths > _OCTET)
        n_tail_blocks = (lengths[long_ids] - 1) // _OCTET
        slice_ids, block_ids = expand_counts(n_tail_blocks)
        offsets = (block_ids + 1) * _OCTET
        tail = read_block(
            starts[long_ids][slice_ids] + offsets,
            lengths[long_ids][slice_ids] - offsets,
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(tail + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)

    def split(self, word_mask: np.ndarray) -> "Words":
        """Return the maximal runs of bytes where ``word_mask`` is true. The mask must be false for newlines."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        return self.slices(starts, edges[1::2] - starts)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Build ``Words`` from non-empty slices sorted by start offset."""
        return Words(
            self,
            starts,
            lengths,
            self.hash_slices(starts, lengths),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch in reading order. The words of text ``i`` start at index ``bounds[i]``."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def spelled(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        word_ids, byte_offsets = expand_counts(self.lengths[indices])
        offsets = counts_to_offsets(self.lengths[indices]).astype(np.int32)
        data = self.texts.data[self.starts[indices][word_ids] + byte_offsets]
        return pa.StringArray.from_buffers(
            len(indices), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle. A shorter, non-empty text is one shingle."""
        pad_positions = np.repeat(self.bounds[1:], width - 1)
        padded = np.insert(self.hashes, pad_positions, 0)
        size = max(len(padded) - width + 1, 0)
        rolling = padded[:size].copy()
        for step in range(1, width):
            rolling *= GOLDEN_RATIO_64
            rolling += padded[step : step + size]
        text_ids, offsets = expand_counts(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        text_starts = self.bounds[:-1] + np.arange(len(self.texts)) * (width - 1)
        return text_ids, mix64(rolling[text_starts[text_ids] + offsets])


def tokenize_whitespace(column: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case and punctuation."""
    texts = Texts.of(column)
    return texts.split((texts.data != ord(" ")) & ~between(texts.data, "\t", "\r"))


def tokenize_alphanumeric(column: pa.Array) -> Words:
    """Lowercase and split on whitespace and punctuation, keeping only letters and digits."""
    texts = Texts.of(pc.utf8_lower(column))
    return texts.split(alphanumeric_mask(texts))


def alphanumeric_mask(texts: Texts) -> np.ndarray:
    """Return a mask of the bytes that are neither whitespace nor punctuation. Expects lowercased texts."""
    data = texts.data
    mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation and E3 80 for CJK punctuation.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data | 1) == 0xE3)
    punctuation = punctuation[texts.padded[punctuation + 1] == 0x80]
    mask[
        np.concatenate(
            (symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2)
        )
    ] = False
    return mask


def split_unspaced(words: Words, scripts: Ranges = UNSPACED_SCRIPTS) -> Words:
    """Tokenize each character in ``scripts`` as a separate word, and split on full-width punctuation."""
    texts = words.texts
    char_starts = np.flatnonzero(texts.data >= 0xE0)
    is_punctuation = _in_script_ranges(_FULL_WIDTH_PUNCTUATION, texts, char_starts)
    splits = char_starts[
        is_punctuation | _in_script_ranges(scripts, texts, char_starts)
    ]
    if not len(splits):
        return words

    ends = words.starts + words.lengths
    is_boundary = np.zeros(len(texts.padded), bool)
    is_boundary[
        np.concatenate(
            (words.starts, ends, splits, splits + 3 + (texts.data[splits] >= 0xF0))
        )
    ] = True
    edges = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(
        ~np.isin(
            edges, np.concatenate((ends, char_starts[is_punctuation])), kind="table"
        )
    )
    return texts.slices(edges[start_indices], np.diff(edges)[start_indices])


def with_character_ngrams(words: Words, scripts: Ranges, max_n: int) -> Words:
    """After each character token from ``split_unspaced``, insert the n-grams starting there, up to length ``max_n``."""
    multibyte = np.flatnonzero(words.texts.data[words.starts] >= 0xE0)
    characters = multibyte[
        _in_script_ranges(scripts, words.texts, words.starts[multibyte])
    ]
    if max_n == 1 or not len(characters):
        return words
    ends = words.starts + words.lengths
    ngram_counts = np.ones(len(words.starts), np.int64)
    run_ends = characters[
        np.append(ends[characters[:-1]] != words.starts[characters[1:]], True)
    ]
    ngram_counts[characters] = np.minimum(
        run_ends[np.searchsorted(run_ends, characters)] - characters + 1, max_n
    )
    word_ids, offsets = expand_counts(ngram_counts)
    return words.texts.slices(
        words.starts[word_ids], ends[word_ids + offsets] - words.starts[word_ids]
    )


def _in_script_ranges(
    scripts: Ranges, texts: Texts, char_starts: np.ndarray
) -> np.ndarray:
    """Return whether each three- or four-byte character at ``char_starts`` is in the sorted code point ranges."""
    first, second, third, fourth = (
        texts.padded[char_starts + offset].astype(np.int32) for offset in range(4)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    code_points = np.where(first >= 0xF0, code_points << 6 | fourth & 0x3F, code_points)
    return np.searchsorted(np.ravel(scripts), code_points, "right") % 2 == 1


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
