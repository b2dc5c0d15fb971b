"""Benchmark decontamination: find documents that contain exact or near-duplicate copies of evaluation items.

1. Build an index of random-walk keys from the benchmark, plus two size-bounded filters that fit in task memory.
2. Scan the corpus once, computing keys for the windows that pass the n-gram filter. Keep the keys that pass the
   Bloom filter, with an excerpt of the surrounding words.
3. Join those keys to the index to get candidate items and their positions in each excerpt.
4. Verify each candidate by the exact edit distance between the full item and that region of the excerpt.

Long items are indexed in evenly sized parts. If an item is within the edit rate, so is at least one of its parts,
which makes the item a candidate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from factorloom.llm.arrays import (
    counts_to_offsets,
    build_list_array,
    slice_indices,
    build_struct_lists,
)
from factorloom.llm.bloom import BloomFilter, with_bits_set
from factorloom.llm.edit_search import (
    WINDOW_BATCH_SIZE,
    WindowFamily,
    CandidateFilter,
    find_closest_spans,
    ngram_hashes,
)
from factorloom.llm.frames import (
    ROW_KEY,
    map_batches,
    map_partitions,
    pack_rows,
    valid_utf8_text,
    row_key,
    salted_join,
    save,
    split_by_keys,
)
from factorloom.llm.texts import Words, tokenize_alphanumeric, split_unspaced
from factorloom.scratch import scratch_scope

_ITEMS_SCHEMA = "item_id long, kind string, words array<long>"
_EXCERPTS_SCHEMA = "doc long, variant long, first long, excerpt array<long>, probes array<struct<hash: long, block: long>>"
_MATCHES_SCHEMA = (
    "doc long, variant long, passage long, edits long, first_word long, end_word long"
)
_KIND_BY_OUTPUT_COLUMN = {
    "leaks": "whole",
    "tiny_leaks": "tiny",
    "partial_copies": "half",
}
# Filter bytes allocated per word and per key. Each filter's total size is capped at ``max_filter_bytes``.
_BYTES_PER_WORD, _BYTES_PER_KEY = 64, 16
_PARTS_PER_TASK = 4096


@dataclass(frozen=True)
class Decontamination:
    """Detects leaks: document spans within ``edit_rate`` word edits per word of a full benchmark item.

    The same rate applies at every item length. Case, punctuation and spacing are ignored, and in scripts without
    spaces each character is a word. Exact copies are always found, copies with the maximum allowed edits are found
    with probability ``recall``, and every reported match is verified.

    An item is *tiny* if it has fewer than ``min_words`` words and also fewer than ``min_bytes`` of letters and
    digits in UTF-8. It could occur by chance, so its matches are reported separately and don't count as contamination.

    ``part_words`` is the maximum window width, and ``max_filter_bytes`` caps the size of each of the two filters.
    Saturated filters let more keys through to the join, but the texts are still searched only once.

    A NULL or empty text or item matches nothing, an empty benchmark leaves all documents clean, and an empty corpus
    returns no rows. Each row is evaluated on its own text regardless of id, and other columns are unchanged. A worker
    needs memory of about 20 times the longest text, and verification time is quadratic in the item length.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    min_bytes: int = 16
    part_words: int = 96
    max_filter_bytes: int = 64 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1):
            raise ValueError("Expected an edit rate up to 0.3 and a recall below 1")
        if self.part_words < 1 or self.max_filter_bytes < 8:
            raise ValueError(
                "Expected parts of at least one word and filters of at least 8 bytes"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``contaminated`` flag, and three arrays with one match per item.

        ``leaks`` holds the full-item matches that set the flag, and ``tiny_leaks`` the matches of tiny items.
        ``partial_copies`` holds the other items whose first, middle or last half matches, unless that half is tiny.

        Each match has an ``item_id``, a number of ``edits``, and a position as a half-open word range. The match with
        the fewest edits found is reported, with ties broken by earliest position.
        """
        match_sql = "struct(item_id, edits, first_word, end_word)"
        agg_exprs = (
            f"collect_list({match_sql}) FILTER (WHERE kind = '{kind}') AS {name}"
            for name, kind in _KIND_BY_OUTPUT_COLUMN.items()
        )
        matches_by_row = (
            self._matches(docs, benchmark, list(_KIND_BY_OUTPUT_COLUMN.values()))
            .groupBy(*ROW_KEY)
            .agg(*map(expr, agg_exprs))
        )
        return (
            docs.select("doc_id", *row_key())
            .join(matches_by_row, ROW_KEY, "left")
            .selectExpr(
                "doc_id",
                "coalesce(size(leaks) > 0, false) AS contaminated",
                *(
                    f"sort_array(coalesce({name}, array())) AS {name}"
                    for name in _KIND_BY_OUTPUT_COLUMN
                ),
            )
        )

    def clean(
        self, docs: DataFrame, benchmark: DataFrame, drop_partial: bool = False
    ) -> DataFrame:
        """Drop contaminated rows from ``docs``. With ``drop_partial``, also drop rows that contain a partial copy."""
        leaks = self._matches(
            docs, benchmark, ["whole", "half"] if drop_partial else ["whole"]
        )
        candidate_rows, clean_rows = split_by_keys(pack_rows(docs), leaks)
        return (
            candidate_rows.join(leaks, ROW_KEY, "left_anti")
            .unionByName(clean_rows)
            .select("row.*")
        )

    def _matches(
        self, docs: DataFrame, benchmark: DataFrame, kinds: Sequence[str]
    ) -> DataFrame:
        """Return the best match per row and item. The search runs on passages: deduplicated items and item halves."""
        with scratch_scope() as retain:
            item_texts = benchmark.select(
                col("item_id").cast("long"), valid_utf8_text()
            )
            items = map_batches(
                item_texts,
                partial(_build_items_and_halves, self.min_words, self.min_bytes),
                _ITEMS_SCHEMA,
            )
            items = save(
                items.filter(col("kind").isin(kinds)).withColumn(
                    "passage", xxhash64("words")
                )
            )
            passages = items.select("passage", "words").dropDuplicates(["passage"])
            index, candidate_filter = self._index(passages)

            raw_excerpts = map_batches(
                docs.select(*row_key(), valid_utf8_text()),
                partial(_extract_excerpts, candidate_filter),
                _EXCERPTS_SCHEMA,
            )
            excerpts = save(
                raw_excerpts.withColumn("serial", monotonically_increasing_id())
            )
            passage_matches = self._verified(
                save(self._candidates(excerpts, index)), excerpts, passages
            )

            item_matches = salted_join(
                save(passage_matches), items.drop("words").distinct(), ["passage"]
            )
            best_match = expr(
                "min(struct(kind = 'half' AS half, edits, first_word, end_word, kind)) AS best"
            )
            return retain(
                item_matches.groupBy(*ROW_KEY, "item_id")
                .agg(best_match)
                .select(*ROW_KEY, "item_id", "best.*")
            )

    def _allowed(self, word_count_sql: str) -> str:
        """Return SQL for the maximum number of edits allowed for the given word count."""
        return f"int(({word_count_sql}) * {self.edit_rate}D + 1e-9)"

    def _index(self, passages: DataFrame) -> tuple[DataFrame, CandidateFilter]:
        """Build the index, with one row per part and walk key (``hash``), and the filter tasks use to scan texts.

        Each part is indexed by the shortest prefix that allows the same number of edits, so parts share window widths.
        """
        num_parts_sql = f"ceil(size(words) / {self.part_words})"
        parts = passages.selectExpr(
            "*",
            "bigint(size(words)) AS length",
            f"{num_parts_sql} AS parts",
            f"explode(sequence(0, {num_parts_sql} - 1)) AS part",
        ).selectExpr(
            "*",
            "part * length DIV parts AS skipped",
            "(part + 1) * length DIV parts - skipped AS size",
        )
        min_width_sql = (
            f"ceil(try_divide({self._allowed('size')}, {self.edit_rate}D) - 1e-9)"
        )
        parts = parts.selectExpr(
            "*",
            f"int(greatest({min_width_sql}, shiftleft(1, length(bin(size)) - 1))) AS width",
        )
        window_sql = "slice(words, skipped + 1, width) AS words"
        parts = save(
            parts.selectExpr("passage", "length", "skipped", "width", window_sql)
        )

        max_reach = expr(f"max(length + 2 * {self._allowed('length')}) AS reach")
        width_stats = (
            parts.groupBy("width", expr(f"{self._allowed('width')} AS edits"))
            .agg(max_reach, count("*"))
            .collect()
        )
        families = [
            WindowFamily(*row[:3], family_index, self.recall, self.seed)
            for family_index, row in enumerate(sorted(width_stats))
        ]
        repartitioned = parts.repartition(
            sum(row[-1] for row in width_stats) // _PARTS_PER_TASK + 1
        )
        index_schema = f"{parts.drop('words').schema.toDDL()}, hash long"
        index = save(
            map_partitions(repartitioned, partial(_part_keys, families), index_schema)
        )

        ngrams = map_partitions(
            repartitioned, partial(_part_grams, families), "hash long, bit long"
        )
        ngram_filter_bytes = min(
            sum(row.width * row[-1] for row in width_stats) * _BYTES_PER_WORD,
            self.max_filter_bytes,
        )
        ngram_filter = with_bits_set(
            np.zeros(max(ngram_filter_bytes // 4, 1), np.uint32), ngrams, col("bit")
        )
        key_filter = BloomFilter.empty(
            min(index.count() * _BYTES_PER_KEY, self.max_filter_bytes)
        ).including(index)
        return index, CandidateFilter(families, ngram_filter, key_filter)

    def _candidates(self, excerpts: DataFrame, index: DataFrame) -> DataFrame:
        """Return the word ranges (``low`` to ``high``) that may contain a passage, merging nearby key collisions."""
        collisions = salted_join(
            excerpts.select("serial", inline("probes")), index, ["hash"]
        )
        margin_sql = f"2 * {self._allowed('length')}"
        return collisions.groupBy(
            "serial",
            "passage",
            expr("floor((block - skipped) / length / 2) AS stretch"),
        ).agg(
            expr(f"min(block - skipped - {margin_sql}) AS low"),
            expr(f"max(block - skipped + width + length + {margin_sql}) AS high"),
        )

    def _verified(
        self, candidates: DataFrame, excerpts: DataFrame, passages: DataFrame
    ) -> DataFrame:
        joined = salted_join(candidates, passages, ["passage"]).join(
            excerpts.drop("probes"), "serial"
        )
        regions = joined.withColumn("low", greatest("low", "first")).selectExpr(
            *ROW_KEY,
            "passage",
            "words",
            "low",
            "slice(excerpt, low - first + 1, high - low) AS region",
            f"{self._allowed('size(words)')} AS allowed",
        )
        return map_batches(regions, _verify_candidates, _MATCHES_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    return split_unspaced(tokenize_alphanumeric(texts))


def _build_items_and_halves(
    min_words: int, min_bytes: int, items: pa.RecordBatch
) -> pa.RecordBatch:
    words = _tokenize(items["text"])
    nonempty_indices = np.flatnonzero(words.counts)
    item_starts = words.bounds[nonempty_indices]
    word_counts = words.counts[nonempty_indices]
    starts = np.concatenate(
        (
            item_starts,
            item_starts,
            item_starts + word_counts // 4,
            item_starts + word_counts // 2,
        )
    )
    lengths = np.concatenate((word_counts, np.tile(word_counts - word_counts // 2, 3)))
    byte_offsets = counts_to_offsets(words.lengths)
    is_whole = np.arange(len(starts)) < len(nonempty_indices)
    is_tiny = (lengths < min_words) & (
        byte_offsets[starts + lengths] - byte_offsets[starts] < min_bytes
    )
    columns = {
        "item_id": items["item_id"].take(np.tile(nonempty_indices, 4)),
        "kind": pa.array(
            np.select([~is_whole, is_tiny], ["half", "tiny"], "whole"), pa.string()
        ),
        "words": build_list_array(
            words.hashes[slice_indices(starts, lengths)].view(np.int64),
            counts_to_offsets(lengths),
        ),
    }
    return pa.record_batch(columns).filter(is_whole | ~is_tiny)


def _batch_by_family(
    families: Sequence[WindowFamily], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[WindowFamily, pa.RecordBatch, np.ndarray]]:
    """Yield batches of parts from one family at a time, with their windows as a matrix."""
    for batch in batches:
        for family in families:
            row_indices = np.flatnonzero(batch["width"].to_numpy() == family.width)
            for offset in range(0, len(row_indices), WINDOW_BATCH_SIZE):
                parts = batch.take(row_indices[offset : offset + WINDOW_BATCH_SIZE])
                yield family, parts.drop_columns("words"), _padded(parts["words"])[
                    0
                ].view(np.uint64)


def _part_keys(
    families: Sequence[WindowFamily], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for family, parts, windows in _batch_by_family(families, batches):
        keys = family.keys(windows).T.view(np.int64)
        yield parts.take(np.repeat(np.arange(len(parts)), keys.shape[1])).append_column(
            "hash", pa.array(keys.ravel())
        )


def _part_grams(
    families: Sequence[WindowFamily], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for family, _, windows in _batch_by_family(families, batches):
        hashes = ngram_hashes(windows, family.gram).ravel().view(np.int64)
        yield pa.record_batch({"hash": hashes, "bit": np.full(len(hashes), family.bit)})


def _extract_excerpts(screen: CandidateFilter, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the word spans around the probes. Overlaps are merged, so their total length never exceeds the input."""
    words = _tokenize(docs["text"])
    hashes, block_starts, span_starts, span_ends = screen.probes(words)
    span_ends = np.maximum.accumulate(span_ends)
    is_new_excerpt = span_starts >= np.append(0, span_ends)[:-1]
    starts = span_starts[is_new_excerpt]
    ends = span_ends[np.roll(is_new_excerpt, -1)]
    excerpt_indices = np.cumsum(is_new_excerpt) - 1
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    doc_starts = words.bounds[doc_indices]
    excerpt_columns = {
        "first": starts - doc_starts,
        "excerpt": build_list_array(
            words.hashes[slice_indices(starts, ends - starts)].view(np.int64),
            counts_to_offsets(ends - starts),
        ),
        "probes": build_struct_lists(
            excerpt_indices,
            len(starts),
            {"hash": hashes, "block": block_starts - doc_starts[excerpt_indices]},
        ),
    }
    return pa.record_batch(
        {key: docs[key].take(doc_indices) for key in ROW_KEY} | excerpt_columns
    )


def _verify_candidates(candidates: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the candidates within the allowed edit distance. Candidates of similar length are batched together."""
    length_buckets = np.frexp(pc.list_value_length(candidates["words"]).to_numpy())[1]
    closest_spans = np.zeros((3, len(candidates)), np.int64)
    for bucket in np.unique(length_buckets):
        bucket_rows = candidates.filter(length_buckets == bucket)
        closest_spans[:, length_buckets == bucket] = find_closest_spans(
            *_padded(bucket_rows["words"]), *_padded(bucket_rows["region"])
        )
    (edits, starts, ends), region_starts = closest_spans, candidates["low"].to_numpy()
    match_columns = {
        "edits": edits,
        "first_word": region_starts + starts,
        "end_word": region_starts + ends,
    }
    matches = pa.record_batch(
        {name: candidates[name] for name in (*ROW_KEY, "passage")} | match_columns
    )
    return matches.filter(edits <= candidates["allowed"].to_numpy())


def _padded(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as rows of a zero-padded matrix, along with their original lengths."""
    lengths = pc.list_value_length(rows).to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = rows.flatten().to_numpy()
    return matrix, lengths
