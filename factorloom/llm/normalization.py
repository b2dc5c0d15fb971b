"""Batched SentencePiece text normalization that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    counts_to_offsets,
    change_mask,
    slice_indices,
    build_string_array,
)
from factorloom.llm.texts import Texts

SPACE_SYMBOL = "▁"


class CharacterMap:
    """A model's compiled rules: a double-array trie over UTF-8 whose leaves point into a pool of replacements.

    A ``protected`` symbol maps to itself and takes precedence over any rule that starts at the same position.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # A unit stores its byte label in bits 0-7, a leaf flag in bit 8, and the offset to its children from bit 10 up.
        # Bit 9 scales that offset by 256. If bit 31 is set, the unit stores a leaf value instead.
        self._labels = units & 0x800000FF
        self._has_leaf = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))

        pool, self._symbols = compiled[trie_end:], {}
        for symbol in sorted(protected, key=len, reverse=True):
            self._symbols[symbol] = len(pool)
            pool += symbol + b"\0"
        self.pool = np.frombuffer(pool, np.uint8)
        self._pool_ends = np.flatnonzero(self.pool == 0)

    def rewrites(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each leftmost-longest match, and the pool offset and length of its replacement."""
        symbol_matches = self._symbol_matches(texts) if self._symbols else []
        matches = np.concatenate(
            [
                np.zeros((3, 0), np.int64),
                *symbol_matches,
                *self._rule_matches(texts)[::-1],
            ],
            axis=1,
        )
        matches = matches[:, np.argsort(matches[0], kind="stable")]
        matches = matches[:, change_mask(matches[0])]
        starts, lengths, pool_offsets = matches[
            :, _non_overlapping_mask(matches[0], matches[0] + matches[1])
        ]
        return (
            starts,
            lengths,
            pool_offsets,
            self._pool_ends[np.searchsorted(self._pool_ends, pool_offsets)]
            - pool_offsets,
        )

    def _rule_matches(self, texts: Texts) -> list[np.ndarray]:
        """Traverse the trie from all byte offsets at once. Return ``(start, length, replacement)`` columns per depth."""
        if not len(self._labels):
            return []
        data, matches = texts.data.astype(np.int16), []
        data[texts.bounds[1:] - 1] = -1
        first_bytes = self._labels[self._children[0] ^ np.arange(256)] == np.arange(256)
        starts = np.flatnonzero(first_bytes[texts.data])
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            next_bytes = data[starts + len(matches)]
            nodes = self._children[nodes] ^ (next_bytes & 0xFF)
            has_transition = self._labels[nodes] == next_bytes
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            has_leaf = self._has_leaf[nodes]
            values = self._values[self._children[nodes[has_leaf]]]
            matches.append(
                np.stack(
                    (starts[has_leaf], np.full(len(values), len(matches) + 1), values)
                )
            )
        return matches

    def _symbol_matches(self, texts: Texts) -> list[np.ndarray]:
        pattern = re.compile(b"(?=(%s))" % b"|".join(map(re.escape, self._symbols)))
        data = texts.data.tobytes()
        spans = zip(texts.bounds[:-1], texts.bounds[1:] - 1, strict=True)
        matches = (
            match
            for start, end in spans
            for match in pattern.finditer(data, start, end)
        )
        rows = [
            (match.start(), len(match[1]), self._symbols[match[1]]) for match in matches
        ]
        return [np.array(rows, np.int64).reshape(-1, 3).T]


def _non_overlapping_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that selects matches greedily from left to right, skipping any that start inside a selected match."""
    selected, last_end = np.ones(len(starts), bool), 0
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        last_end = ends[i - 1] if selected[i - 1] else last_end
        selected[i] = starts[i] >= last_end
    return selected


@dataclass(frozen=True)
class Normalized:
    """Text ``i`` is ``data[starts[i] : ends[i]]``. ``origins`` maps each byte and end position to its source offset."""

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def texts(self) -> list[bytes]:
        return [
            self.data[start:end].tobytes()
            for start, end in zip(self.starts, self.ends, strict=True)
        ]

    def spliced(
        self,
        positions: np.ndarray,
        num_removed: np.ndarray,
        num_added: np.ndarray,
        new_bytes: np.ndarray,
    ) -> "Normalized":
        """Replace ``num_removed`` bytes at each position with the next ``num_added`` bytes of ``new_bytes``.

        Inserted bytes inherit the source offset of their position.
        """
        if not len(positions):
            return self
        counts = np.ones(len(self.data), np.intp)
        counts[slice_indices(positions, num_removed)] = 0
        counts[positions] += num_added
        shifts = counts_to_offsets(num_added - num_removed)
        data = np.repeat(self.data, counts)
        origins = np.repeat(self.origins, counts)
        data[slice_indices(positions + shifts[:-1], num_added)] = new_bytes
        starts = self.starts + shifts[np.searchsorted(positions, self.starts)]
        return Normalized(
            data,
            origins,
            starts,
            self.ends + shifts[np.searchsorted(positions, self.ends, "right")],
        )

    def with_text(
        self, positions: np.ndarray, num_removed: int, text: str
    ) -> "Normalized":
        """Replace ``num_removed`` bytes at each position with ``text``."""
        new_bytes = np.frombuffer(text.encode(), np.uint8)
        ones = np.ones_like(positions)
        return self.spliced(
            positions,
            ones * num_removed,
            ones * len(new_bytes),
            np.tile(new_bytes, len(positions)),
        )


@dataclass(frozen=True)
class Normalizer:
    """Applies a character map followed by the model's whitespace rules."""

    character_map: CharacterMap
    add_space: bool = True
    collapse_spaces: bool = True
    escape_spaces: bool = True
    space_goes_last: bool = False

    def normalize(self, texts: Texts) -> Normalized:
        """Normalize well-formed UTF-8. Source offsets are relative to the start of the batch."""
        offsets = np.arange(len(texts.data), dtype=np.int32)
        character_starts = np.maximum.accumulate(offsets * (texts.data & 0xC0 != 0x80))
        starts, lengths, pool_offsets, new_lengths = self.character_map.rewrites(texts)
        pool = self.character_map.pool
        space = SPACE_SYMBOL if self.escape_spaces else " "
        result = Normalized(
            texts.data, character_starts, texts.bounds[:-1], texts.bounds[1:] - 1
        )
        result = result.spliced(
            starts, lengths, new_lengths, pool[slice_indices(pool_offsets, new_lengths)]
        )

        content_starts = texts.bounds[:-1]
        if self.collapse_spaces:
            is_space = texts.data == ord(" ")
            is_space[slice_indices(starts, lengths)] = np.repeat(
                (new_lengths == 1) & (pool[pool_offsets] == ord(" ")), lengths
            )
            content_idx = np.flatnonzero(~is_space)
            content_starts = content_idx[np.searchsorted(content_idx, content_starts)]
            result = result.with_text(_find_redundant_spaces(result), 1, "")
        needs_space = self.add_space & (content_starts < texts.bounds[1:] - 1)
        if not self.space_goes_last:
            result = result.with_text(result.starts[needs_space], 0, " ")
            result.origins[result.starts[needs_space]] = content_starts[needs_space]
        result = result.with_text(np.flatnonzero(result.data == ord(" ")), 1, space)
        if self.collapse_spaces:
            result = _trim_trailing_spaces(result, space)
        return (
            result.with_text(result.ends[needs_space], 0, space)
            if self.space_goes_last
            else result
        )


def _find_redundant_spaces(text: Normalized) -> np.ndarray:
    """Return the positions of leading spaces and of spaces that continue a run started by an earlier source character."""
    spaces = np.flatnonzero(text.data == ord(" "))
    run_starts = np.maximum.accumulate(
        spaces * change_mask(spaces - np.arange(len(spaces)))
    )
    return spaces[
        (text.origins[run_starts] != text.origins[spaces])
        | np.isin(run_starts, text.starts)
    ]


def _trim_trailing_spaces(text: Normalized, space: str) -> Normalized:
    offsets = np.append(np.column_stack((text.starts, text.ends)), len(text.data))
    lengths = pc.binary_length(
        pc.utf8_rtrim(build_string_array(text.data, offsets), space)
    ).to_numpy()[::2]
    return Normalized(text.data, text.origins, text.starts, text.starts + lengths)
