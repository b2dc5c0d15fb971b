"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from factorloom.llm.arrays import counts_to_offsets, change_mask, expand_counts
from factorloom.llm.texts import Texts, Words

MAX_EDITS = 2
# Minimum term lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 8)
# Longer terms are not typed by hand and so have no misspellings. They must match exactly.
_MAX_WORD_LENGTH = 64
# Minimum trie depths for the first and second edit, in each search direction.
# Two edits too early for the forward search, including transpositions, leave a term's last four characters intact.
_FORWARD_DEPTHS, _BACKWARD_DEPTHS = (0, 3), (4, 4)


@dataclass(frozen=True)
class Matches:
    """Parallel arrays: ``edits[i]`` is the edit distance between word ``words[i]`` and term ``terms[i]``."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class LexiconTrie:
    """Finds every term within its allowed edit distance of a word.

    An edit is an insertion, deletion, substitution or transposition. Allowing two edits near the root, where fanout
    is high, would visit most of the trie. Words are therefore also searched backward against the reversed terms,
    where those edits come late (Mihov and Schulz 2004). Together, the two searches find every match.
    """

    def __init__(self, terms: Sequence[str]):
        self._forward = _Trie(terms, _FORWARD_DEPTHS)
        self._backward = _Trie([term[::-1] for term in terms], _BACKWARD_DEPTHS)

    def find(self, words: Words) -> Matches:
        """Return all matches for a batch of words, in input order. Each distinct word is looked up once."""
        codes, distinct = pd.factorize(words.hashes)
        representatives = np.zeros(len(distinct), np.int64)
        representatives[codes] = np.arange(len(codes))
        matches = self.match(words.spelled(representatives))
        counts = np.bincount(matches.words, minlength=len(distinct))
        matched_words = np.flatnonzero((counts > 0)[codes])
        word_indices, positions = expand_counts(counts[codes[matched_words]])
        rows = counts_to_offsets(counts)[codes[matched_words[word_indices]]] + positions
        return Matches(
            matched_words[word_indices], matches.terms[rows], matches.edits[rows]
        )

    def match(self, words: pa.Array, words_at_once: int = 2048) -> Matches:
        """Return each word's matching terms with their minimum edit distances, sorted by word."""
        code_points = np.frombuffer(
            Texts.of(words).data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        backward = self._backward.search(np.roll(code_points[::-1], -1), words_at_once)
        backward[0] = len(words) - 1 - backward[0]
        matches = np.concatenate(
            (self._forward.search(code_points, words_at_once), backward), axis=1
        )
        word, term, edits = matches[:, np.lexsort(matches[::-1])]
        is_best = change_mask(word) | change_mask(term)
        return Matches(word[is_best], term[is_best], edits[is_best])


class _Trie:
    """A trie of terms that is intersected with the Levenshtein automata of a batch of words.

    An automaton state is the number of characters consumed and edits used. The product with the trie adds a node
    to that state and is explored only while both can advance, so the cost per word is roughly independent of the
    number of terms. Edit ``i`` is tried only at nodes of depth ``edit_depths[i]`` or more.
    """

    def __init__(self, terms: Sequence[str], edit_depths: Sequence[int]):
        alphabet = sorted(set("".join(terms)))
        symbols = {char: index for index, char in enumerate(alphabet, 1)}
        # Symbol 0 represents any character outside the alphabet. Node 0 is the root, so it also means "no child".
        self.symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int64)
        self.symbols[list(map(ord, alphabet))] = list(symbols.values())

        edges, paths = {}, []
        for term in terms:
            paths.append(path := [0])
            for char in term:
                path.append(edges.setdefault((path[-1], symbols[char]), len(edges) + 1))
        sorted_edges = sorted((*edge, child) for edge, child in edges.items())
        parents, labels, self.children = (
            np.array(sorted_edges, np.int64).reshape(-1, 3).T
        )
        self.fanout = np.bincount(parents, minlength=len(edges) + 1)
        self.first_child = counts_to_offsets(self.fanout)

        # Alphabets can be large, so a node's row in the transition table spans only the range of its edge labels.
        offsets = np.cumsum(
            np.where(change_mask(parents), 1, np.diff(labels, prepend=0))
        )
        self.table, self.row = np.zeros(
            offsets.max(initial=0) + 2, np.int64
        ), np.zeros_like(self.fanout)
        self.parent = np.zeros_like(self.fanout)
        self.table[offsets], self.row[parents], self.parent[self.children] = (
            self.children,
            offsets - labels,
            parents,
        )

        lengths = np.array(list(map(len, terms)), np.int64)
        self.tolerance = np.searchsorted(_EDIT_LENGTH_THRESHOLDS, lengths, "right") * (
            lengths <= _MAX_WORD_LENGTH
        )
        self.longest = lengths.max(initial=0)
        self.term = np.full(len(self.fanout), -1)
        self.term[[path[-1] for path in paths]] = np.arange(len(terms))
        self.budget = np.zeros(len(self.fanout), np.int8)
        for path, tolerance in zip(paths, self.tolerance, strict=True):
            allowed_edits = np.minimum(
                tolerance, np.searchsorted(edit_depths, np.arange(len(path)), "right")
            )
            self.budget[path] = np.maximum(self.budget[path], allowed_edits)

    def _child(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        child = self.table.take(self.row[node] + symbol, mode="clip")
        return child * (self.parent[child] == node)

    def search(self, code_points: np.ndarray, words_at_once: int) -> np.ndarray:
        """Return one ``(word, term, edits)`` column per match for the newline-terminated words in ``code_points``."""
        is_end = code_points == ord("\n")
        ends = np.flatnonzero(is_end)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = (ends - lengths)[lengths <= self.longest + MAX_EDITS]
        symbols = np.append(self.symbols.take(code_points, mode="clip"), 0)

        results = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(starts), words_at_once):
            pos = starts[batch_start : batch_start + words_at_once]
            node = np.zeros(len(pos), np.int64)
            for edits in range(MAX_EDITS + 1):
                pos, node = self._read_on(symbols, pos, node)
                hits = np.flatnonzero(is_end[pos] & (self.term[node] >= 0))
                results.append(
                    [
                        np.searchsorted(ends, pos[hits]),
                        self.term[node[hits]],
                        np.full(len(hits), edits),
                    ]
                )
                can_edit = self.budget[node] > edits
                pos, node = self._edit(symbols, is_end, pos[can_edit], node[can_edit])
        matches = np.concatenate(results, axis=1)
        return matches[:, matches[2] <= self.tolerance[matches[1]]]

    def _read_on(
        self, symbols: np.ndarray, pos: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given states and all states reachable from them by exact character matches."""
        positions, nodes = [pos], [node]
        while len(pos):
            node = self._child(node, symbols[pos])
            active = np.flatnonzero(node)
            pos, node = pos[active] + 1, node[active]
            positions.append(pos)
            nodes.append(node)
        return np.concatenate(positions), np.concatenate(nodes)

    def _edit(
        self, symbols: np.ndarray, is_end: np.ndarray, pos: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states reachable by one deletion, substitution, insertion or transposition."""
        parents, child_offsets = expand_counts(self.fanout[node])
        child_pos = pos[parents]
        children = self.children[self.first_child[node][parents] + child_offsets]
        can_substitute = ~is_end[child_pos]
        can_insert = ~is_end[pos]
        swap_child = self._child(node, symbols[pos + 1])
        swap_grandchild = self._child(swap_child, symbols[pos])
        can_swap = can_insert & (swap_child > 0) & (swap_grandchild > 0)
        return (
            np.concatenate(
                (
                    child_pos,
                    child_pos[can_substitute] + 1,
                    pos[can_insert] + 1,
                    pos[can_swap] + 2,
                )
            ),
            np.concatenate(
                (
                    children,
                    children[can_substitute],
                    node[can_insert],
                    swap_grandchild[can_swap],
                )
            ),
        )
