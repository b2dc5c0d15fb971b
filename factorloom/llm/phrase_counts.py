"""Count candidate phrases and their negative border per batch of clauses, then aggregate across batches.

Candidates are keyed by their text. The border is much larger and almost entirely infrequent, so it is keyed by
64-bit hashes. A *miss* is a border phrase that turns out to be frequent. A hash collision can only cause a false
miss, which the next pass recounts by its text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    change_mask,
    build_list_array,
    mix64,
)
from factorloom.llm.bloom import BloomFilter, slot_indices
from factorloom.llm.frames import coalesce_batches
from factorloom.llm.texts import Texts

# Each row holds partial counts for either one language's candidate phrases (newline-separated) or border hashes.
PARTIAL_COUNTS_SCHEMA = (
    "bucket long, counts array<int>, lang string, phrases string, hashes array<long>"
)
PHRASE_COUNTS_SCHEMA = "lang string, phrase string, count long, hash long"

# Amount of data that a task counts or aggregates at a time.
_BATCH_BYTES = 8 * 2**20


class Clauses:
    """A batch of ``(lang, clause)`` tokenized into ASCII-lowercased words, in order. Clauses must not be blank."""

    def __init__(self, langs: pa.Array, clauses: pa.Array):
        tokenized = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(clauses))
        )
        words = tokenized.flatten().dictionary_encode()
        langs = langs.dictionary_encode()
        self.lengths = pc.list_value_length(tokenized).to_numpy()
        self.bounds = counts_to_offsets(self.lengths)
        self.spellings = words.dictionary
        self.words = words.indices.to_numpy()
        self.lang_names, self.langs = langs.dictionary, np.repeat(
            langs.indices.to_numpy(), self.lengths
        )
        self.hashes = mix64(
            _hash_strings(self.spellings)[self.words] * GOLDEN_RATIO_64
            + _hash_strings(self.lang_names)[self.langs]
        )

    def proposed(
        self, candidate_filter: BloomFilter, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Generate phrases level by level from unigrams up, yielding their starts, hashes and candidate mask.

        A phrase is generated if it is a unigram, or if its (n-1)-word prefix and suffix are both candidates. It is a
        candidate if it also passes the filter. Otherwise it is on the negative border, which need not be stored.
        """
        starts = np.arange(len(self.words))
        hashes = self.hashes
        is_clause_start = np.zeros(len(starts) + 1, bool)
        is_clause_start[self.bounds] = True
        for length in range(1, max_words + 1):
            is_candidate = candidate_filter.holds(hashes)
            yield starts, hashes, is_candidate
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & ~is_clause_start[starts[1:]]
            )
            starts, hashes = starts[extendable], mix64(
                hashes[extendable] * GOLDEN_RATIO_64
                + self.hashes[starts[extendable] + length]
            )


@dataclass(frozen=True)
class CountingPass:
    """Counts the candidate and border phrases that are new under the filter ``now`` compared with ``before``.

    Phrases are hash-partitioned into ``buckets`` and pre-aggregated, so a hot key costs only one entry per batch.
    They are also hashed into ``waves`` shards, and only the shard numbered ``wave`` is counted.
    """

    now: BloomFilter
    before: BloomFilter | None
    max_words: int
    min_count: int
    buckets: int
    border_only: bool = False
    wave: int = 0
    waves: int = 1

    def unsettled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the clauses with a miss from the previous border. Every uncounted frequent phrase contains one."""
        for batch in batches:
            clauses = Clauses(*batch.columns)
            levels = clauses.proposed(self.before, self.max_words)
            miss_starts = np.concatenate(
                [
                    starts[~was_candidate][self.now.holds(hashes[~was_candidate])]
                    for starts, hashes, was_candidate in levels
                ]
            )
            yield batch.take(
                np.unique(np.searchsorted(clauses.bounds, miss_starts, "right") - 1)
            )

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _BATCH_BYTES):
            clauses = Clauses(*batch.columns)
            starts, hashes, border_hashes = zip(*self._news(clauses), strict=True)
            yield self._border_parcels(np.concatenate(border_hashes))
            if not self.border_only:
                yield self._proposed_parcels(clauses, starts, hashes)

    def findings(
        self, partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums for the candidates and the ``hash`` of each miss. Input must be sorted by bucket."""
        hashes = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for rows in coalesce_batches(partial_counts, _BATCH_BYTES):
            candidates = rows.filter(rows["hashes"].is_null())
            border = rows.filter(rows["hashes"].is_valid())
            phrases = pc.split_pattern(candidates["phrases"], "\n")
            key_columns = {
                "lang": candidates["lang"].take(phrases.value_parent_indices()),
                "phrase": phrases.flatten(),
            }
            entries = pa.table(key_columns | {"count": candidates["counts"].flatten()})
            sums = entries.group_by(list(key_columns), use_threads=False).aggregate(
                [("count", "sum")]
            )
            for batch in sums.rename_columns({"count_sum": "count"}).to_batches():
                yield batch.append_column("hash", pa.nulls(len(batch), pa.int64()))

            codes, hashes = pd.factorize(np.append(hashes, border["hashes"].flatten()))
            counts = np.bincount(
                codes, np.append(counts, border["counts"].flatten())
            ).astype(np.int64)
            is_miss = counts >= self.min_count
            null_keys = dict.fromkeys(
                key_columns, pa.nulls(is_miss.sum(), sums["lang"].type)
            )
            yield pa.record_batch(
                null_keys | {"count": counts[is_miss], "hash": hashes[is_miss]}
            )
            in_last_bucket = (
                slot_indices(hashes.view(np.uint64), self.buckets)
                == rows["bucket"][-1].as_py()
            )
            hashes = hashes[in_last_bucket]
            counts = counts[in_last_bucket]

    def _news(
        self, clauses: Clauses
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each phrase length, yield the starts and hashes of new candidates, and the new border hashes."""
        prev_levels = self.before and clauses.proposed(self.before, self.max_words)
        for starts, hashes, is_candidate in clauses.proposed(self.now, self.max_words):
            should_count = hashes.astype(np.uint32) % self.waves == self.wave
            if prev_levels:
                prev_starts, _, was_candidate = next(prev_levels)
                prev_indices = np.searchsorted(starts, prev_starts)
                should_count[prev_indices] &= (
                    is_candidate[prev_indices] != was_candidate
                )
            yield starts[should_count & is_candidate], hashes[
                should_count & is_candidate
            ], hashes[should_count & ~is_candidate]

    def _border_parcels(self, hashes: np.ndarray) -> pa.RecordBatch:
        hashes, counts = np.unique(hashes, return_counts=True)
        buckets = slot_indices(hashes, self.buckets)
        bounds = np.flatnonzero(np.append(change_mask(buckets), True))
        return _pack_partial_counts(
            buckets,
            counts,
            bounds,
            hashes=build_list_array(hashes.view(np.int64), bounds),
        )

    def _proposed_parcels(
        self,
        clauses: Clauses,
        starts: Sequence[np.ndarray],
        hashes: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        count_batches = [] if self.before or self.wave else [word_totals(clauses)]
        count_batches = [
            totals.append_column("bucket", pa.repeat(0, len(totals)))
            for totals in count_batches
        ]
        for level in range(self.max_words):
            phrase_counts, representatives = count_phrases(
                clauses, starts[level], level + 1
            )
            count_batches.append(
                phrase_counts.append_column(
                    "bucket",
                    pa.array(
                        slot_indices(hashes[level][representatives], self.buckets)
                    ),
                )
            )
        rows = pa.concat_batches(count_batches)
        keys = (
            rows["bucket"].to_numpy() << 32
            | rows["lang"].dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(keys)
        rows = rows.take(order)
        bounds = np.flatnonzero(np.append(change_mask(keys[order]), True))
        lang = rows["lang"].take(bounds[:-1]).cast(pa.string())
        phrases = pc.binary_join(
            build_list_array(rows["phrase"].cast(pa.string()), bounds), "\n"
        )
        return _pack_partial_counts(
            rows["bucket"].to_numpy(),
            rows["count"].to_numpy(),
            bounds,
            lang=lang,
            phrases=phrases,
        )


def _pack_partial_counts(
    buckets: np.ndarray, counts: np.ndarray, bounds: np.ndarray, **key_columns: pa.Array
) -> pa.RecordBatch:
    """Pack the entries between each pair of consecutive bounds into one row of partial counts."""
    key_types = {
        "lang": pa.string(),
        "phrases": pa.string(),
        "hashes": pa.list_(pa.int64()),
    }
    null_keys = {
        name: pa.nulls(len(bounds) - 1, dtype) for name, dtype in key_types.items()
    }
    count_columns = {
        "bucket": buckets[bounds[:-1]],
        "counts": build_list_array(counts.astype(np.int32), bounds),
    }
    return pa.record_batch(count_columns | null_keys | key_columns)


def count_phrases(
    clauses: Clauses, starts: np.ndarray, length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return ``(lang, phrase, count)`` rows for the phrases at ``starts``, and one index into ``starts`` per row."""
    codes = clauses.langs[starts].astype(np.int64)
    for offset in range(length):
        codes, distinct = pd.factorize(
            codes * len(clauses.spellings) + clauses.words[starts + offset]
        )
    representatives = np.zeros(len(distinct), np.int64)
    representatives[codes] = np.arange(len(starts))
    words = (
        clauses.spellings.take(clauses.words[starts[representatives] + offset])
        for offset in range(length)
    )
    columns = {
        "lang": clauses.lang_names.take(clauses.langs[starts[representatives]]),
        "phrase": pc.binary_join_element_wise(
            *words, pa.scalar(" ", clauses.spellings.type)
        ),
        "count": np.bincount(codes, minlength=len(distinct)),
    }
    return pa.record_batch(columns), representatives


def word_totals(clauses: Clauses) -> pa.RecordBatch:
    """Return the total word count per language, stored as the count of the empty phrase."""
    empty_phrases = pa.repeat(
        pa.scalar("", clauses.spellings.type), len(clauses.lang_names)
    )
    return pa.record_batch(
        {
            "lang": clauses.lang_names,
            "phrase": empty_phrases,
            "count": np.bincount(clauses.langs),
        }
    )


def _hash_strings(values: pa.Array) -> np.ndarray:
    texts = Texts.of(values)
    return texts.hash_slices(texts.bounds[:-1], np.diff(texts.bounds))
