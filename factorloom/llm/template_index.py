"""Cosine similarity between passages and templates, using sparse TF-IDF vectors of word unigrams and bigrams."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from factorloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    change_mask,
    mix64,
    slice_indices,
    runs,
)
from factorloom.llm.texts import Words

# Upper bound on the rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9
_PASSAGE_BATCH_SIZE = 256


def term_hashes(words: Words) -> np.ndarray:
    """Interleave unigram and bigram hashes, with word ``i`` at index ``2 * i``, so a passage's terms are contiguous."""
    return np.column_stack(
        (
            words.hashes,
            mix64(words.hashes * GOLDEN_RATIO_64 + np.roll(words.hashes, -1)),
        )
    ).ravel()


class TemplateIndex:
    """An inverted index of unit vectors, one per text in ``templates``. Entries in ``names`` need not be unique.

    A term's weight is ``(1 + ln(tf)) * ln(1 + N / df)``, where ``N`` is the number of distinct names and ``df``
    is the number whose templates contain the term. Out-of-vocabulary terms use ``df = 1``.
    """

    def __init__(self, names: Sequence[str], templates: Words):
        self.size = len(names)
        template_ids, terms, tf = _term_frequencies(
            term_hashes(templates), templates.bounds[:-1], templates.bounds[1:]
        )
        codes, vocabulary = pd.factorize(terms)
        self._vocabulary = pd.Index(vocabulary)
        term_names = pd.DataFrame(
            {"code": codes, "name": np.array(names, object)[template_ids]}
        ).drop_duplicates()
        # The last entry is for out-of-vocabulary terms, whose code is -1.
        self._idf = np.log1p(
            len(set(names)) / np.append(np.bincount(term_names.code), 1)
        )
        weights = tf * self._idf[codes]
        normalized = (
            weights / np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        )

        order = np.argsort(codes, kind="stable")
        self._holders = template_ids[order]
        self._units = normalized[order]
        self._uses = np.bincount(codes)
        self._greatest = np.zeros(len(vocabulary))
        np.maximum.at(self._greatest, codes, normalized**2)

    def matches(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_cosine: float
    ) -> pd.DataFrame:
        """Return each ``passage`` and ``template`` pair whose ``cosine`` is at least ``min_cosine``.

        Passages are the word ranges from ``starts`` to ``ends``. The squared cosine is at most the fraction of the
        template covered by the passage, times the fraction of the passage covered by any template. Applying these
        bounds in turn prunes nearly all passages before their norms and dot products are computed.
        """
        codes = self._vocabulary.get_indexer(terms)
        in_vocab = np.flatnonzero(codes >= 0)
        low, high = np.searchsorted(in_vocab, [2 * starts, 2 * ends - 1])
        rows = np.repeat(np.arange(len(starts)), high - low)
        keys = np.sort(rows << 32 | codes[in_vocab][slice_indices(low, high - low)])
        keys = keys[change_mask(keys)]
        coverage = np.minimum(
            np.bincount(keys >> 32, self._greatest[keys & 0xFFFFFFFF], len(starts)), 1
        )
        candidates = np.flatnonzero(coverage >= min_cosine**2 - _ROUNDING_TOLERANCE)

        rows, distinct_terms, tf = _term_frequencies(
            terms, starts[candidates], ends[candidates]
        )
        codes = self._vocabulary.get_indexer(distinct_terms)
        weights = tf * self._idf[codes]
        normalized = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        upper_bound = coverage[candidates] * np.bincount(
            rows, normalized**2 * (codes >= 0), len(candidates)
        )
        to_score = np.flatnonzero(
            (upper_bound >= min_cosine**2 - _ROUNDING_TOLERANCE)[rows] & (codes >= 0)
        )

        batch_starts = np.flatnonzero(change_mask(rows[to_score]))[
            _PASSAGE_BATCH_SIZE::_PASSAGE_BATCH_SIZE
        ]
        batches = np.split(to_score, batch_starts)
        return pd.concat(
            self._products(
                candidates[rows[idx]], codes[idx], normalized[idx], min_cosine
            )
            for idx in batches
        )

    def _products(
        self,
        passages: np.ndarray,
        codes: np.ndarray,
        weights: np.ndarray,
        min_cosine: float,
    ) -> pd.DataFrame:
        rows, passages = pd.factorize(passages)
        posting_counts = self._uses[codes]
        postings = slice_indices(counts_to_offsets(self._uses)[codes], posting_counts)
        pair_ids = np.repeat(rows, posting_counts) * self.size + self._holders[postings]
        cosines = np.bincount(
            pair_ids, np.repeat(weights, posting_counts) * self._units[postings]
        ).round(9)
        matched = np.flatnonzero(cosines >= min_cosine)
        rows, templates = np.divmod(matched, max(self.size, 1))
        return pd.DataFrame(
            {
                "passage": passages[rows],
                "template": templates,
                "cosine": cosines[matched],
            }
        )


def _term_frequencies(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term hash and sublinear term frequency of each distinct term in each passage."""
    sizes = np.maximum(2 * (ends - starts) - 1, 0)
    codes, distinct_terms = pd.factorize(terms[slice_indices(2 * starts, sizes)])
    keys = np.sort(np.repeat(np.arange(len(starts)), sizes) << 32 | codes)
    run_starts, counts = runs(change_mask(keys))
    return (
        keys[run_starts] >> 32,
        distinct_terms[keys[run_starts] & 0xFFFFFFFF],
        1 + np.log(counts),
    )
