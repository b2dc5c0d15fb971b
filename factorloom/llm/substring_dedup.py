"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array over the whole corpus would be many times the corpus size, so it is built per bucket, and
only for buckets that can contain duplicates:

1. Assign each suffix to an initial q-gram bucket. Equal windows share a bucket. Only hashes are shuffled.
2. Skip singleton buckets. For the others, fetch the text spans that they cover.
3. Sort the suffixes of those spans by bucket-pointer refinement. Suffixes that still share a bucket at
   full depth are duplicates. This compares actual bytes, so q-gram hash collisions don't affect the result.
4. Salt buckets that are too large for one task and sort each part separately, which already finds frequent
   duplicates. Each part forwards one copy of each distinct window to the next round, which repeats these
   steps with longer q-grams. In the last round the q-gram is the whole window, so no duplicates are missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, length, lit, struct, when

from factorloom.llm.arrays import (
    counts_to_offsets,
    change_mask,
    build_struct_lists,
    runs,
)
from factorloom.llm.frames import (
    ROW_KEY,
    map_group_batches,
    pack_rows,
    row_key,
    save,
    split_by_keys,
    union,
    with_arrow_column,
)
from factorloom.llm.suffix_array import (
    MAX_WINDOW_BYTES,
    bucket_pointers,
    minimizer_runs,
)
from factorloom.llm.texts import Texts
from factorloom.operators.ranking import first_per_key
from factorloom.scratch import scratch_scope

# A chunk is a whole text or a substring of one, starting at byte ``offset``.
_CHUNK_KEY = [*ROW_KEY, "offset"]
_RUNS_TYPE = "array<struct<bucket: long, start: long, windows: long, anchors: long>>"
_RANGES_SCHEMA = "doc long, variant long, start long, end long, data binary"
# Buckets are sorted in batches of about this size, so that four pointers fit into one sort key.
_SORT_BYTES = 48 * 2**10


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including those within one document. They may overlap, but never cross document
    boundaries. ``bucket_bytes`` limits the size of a bucket sorted by one task and doesn't affect the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, and the remaining UTF-8 bytes as ``kept``. NULL text is treated as empty. Rows
    count separately regardless of id, so repeated rows are duplicates. Other columns are ignored, and
    empty input returns no rows. Worker memory must be about 20 times the size of the longest text.
    """
    rows = _with_repeated_spans(docs.select("doc_id", "text"), min_bytes, bucket_bytes)
    return rows.selectExpr(
        "row.doc_id",
        "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes",
        "spans",
        "binary(array_join(remains, '')) AS kept",
    )


def without_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 2**20
) -> DataFrame:
    """Return ``docs`` with the spans found by ``remove_repeats`` removed from ``text``.

    Characters partially covered by a span are removed entirely. Documents that become empty are dropped;
    those that had no text to begin with are unchanged.
    """
    rows = _with_repeated_spans(docs, min_bytes, bucket_bytes)
    text_sql = r"""array_join(transform(remains, part -> if(is_valid_utf8(part), part,
        regexp_replace(make_valid_utf8(part), r'\A\uFFFD{1,3}|\uFFFD\z', ''))), '')"""
    deduplicated = rows.selectExpr(
        "row", "size(spans) > 0 AS cut", f"explode(array({text_sql})) AS text"
    )
    row = when(col("cut"), col("row").withField("text", col("text"))).otherwise(
        col("row")
    )
    return (
        deduplicated.filter("NOT cut OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return each ``row`` with its duplicate ``spans`` and the text around them as ``remains``.

    Span boundaries may split multibyte characters.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    chunks = docs.select(
        *row_key(),
        lit(0).cast("long").alias("offset"),
        col("text").cast("binary").alias("data"),
    )
    with scratch_scope() as materialize:
        ranges = union(
            _find_repeated_ranges(
                chunks.filter(length("data") >= min_bytes), min_bytes, bucket_bytes
            )
        )
        spans = materialize(_merge_ranges(ranges))
    # The outer transform binds the text's bytes to a variable to avoid copying them for every gap.
    gaps_sql = """flatten(transform(array(binary(row.text)), data -> zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(bigint(length(data)))),
        (start, end) -> string(substring(data, int(start) + 1, int(end - start))))))"""
    matched, unmatched = split_by_keys(pack_rows(docs), spans)
    rows = matched.join(spans, ROW_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return rows.selectExpr(
        "row",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, array(row.text), {gaps_sql}) AS remains",
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent ranges into a sorted list of ``spans``."""
    window_spec = "PARTITION BY doc, variant ORDER BY start"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_span_starts = ranges.selectExpr(
        "*", f"if(start <= {prev_max_end}, NULL, start) AS opens"
    )
    labelled = with_span_starts.selectExpr(
        *ROW_KEY, f"max(opens) OVER ({window_spec}) AS start", "end"
    )
    spans = labelled.groupBy(*ROW_KEY, "start").agg(F.max("end").alias("end"))
    return spans.groupBy(*ROW_KEY).agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )


def _find_repeated_ranges(
    chunks: DataFrame, window: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges whose union covers exactly the duplicate windows in the chunks."""
    for gram in sorted({max(window // 4, 1), window - window // 8, window}):
        with_runs = with_arrow_column(
            chunks,
            "runs",
            _RUNS_TYPE,
            partial(_compute_minimizer_runs, window, gram),
            "data",
        )
        hashed = save(_with_fingerprint(with_runs).drop("data"))
        distinct = save(
            _deduplicate_by_digest(
                hashed, F.first(struct(*_CHUNK_KEY, "runs")).alias("piece")
            )
        )
        yield _exact_duplicate_ranges(hashed, distinct)

        candidates = _extract_candidate_spans(chunks, distinct, window, bucket_bytes)
        ranges = save(
            map_group_batches(
                candidates,
                ["bucket", "part"],
                partial(_sort_buckets, window),
                _RANGES_SCHEMA,
            )
        )
        yield ranges.filter("data IS NULL").drop("data")

        chunks = ranges.filter("data IS NOT NULL").selectExpr(
            *ROW_KEY, "start AS offset", "data"
        )
        if chunks.isEmpty():
            return
    single_windows = _with_fingerprint(chunks)
    yield _exact_duplicate_ranges(
        single_windows, save(_deduplicate_by_digest(single_windows))
    )


def _compute_minimizer_runs(window: int, gram: int, data: pa.Array) -> pa.Array:
    text_ids, fields = minimizer_runs(Texts.of(data), window, gram)
    return build_struct_lists(text_ids, len(data), fields)


def _with_fingerprint(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        "*", "length(data) AS size", "unhex(sha2(data, 256)) AS digest"
    )


def _deduplicate_by_digest(chunks: DataFrame, *aggregates: Column) -> DataFrame:
    return chunks.groupBy("digest").agg(F.count("*").alias("copies"), *aggregates)


def _exact_duplicate_ranges(chunks: DataFrame, distinct: DataFrame) -> DataFrame:
    duplicates = chunks.join(distinct.filter("copies > 1"), "digest", "left_semi")
    return duplicates.selectExpr(*ROW_KEY, "offset AS start", "offset + size AS end")


def _extract_candidate_spans(
    chunks: DataFrame, distinct: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the text of each run in a non-singleton ``bucket``, with the salt ``part`` (0 for unsplit buckets)."""
    all_runs = distinct.select("piece.*").select(*_CHUNK_KEY, inline("runs"))
    n_parts = expr(f"ceil(sum(windows + {window}) / {bucket_bytes}) AS parts")
    candidate_buckets = (
        all_runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("total"), n_parts)
        .filter("total > 1")
    )
    salt_sql = "if(parts = 1, 0, 1 + pmod(xxhash64(doc, variant, offset + start), parts)) AS part"
    runs_by_chunk = all_runs.join(save(candidate_buckets), "bucket").groupBy(
        *_CHUNK_KEY
    )
    candidates = save(
        runs_by_chunk.agg(
            expr(f"collect_list(struct(start, windows, bucket, {salt_sql})) AS runs")
        )
    )
    span_sql = f"""struct(run.bucket, run.part, offset + run.start AS offset,
        substring(data, int(run.start) + 1, int(run.windows) + {window - 1}) AS data)"""
    matched, _ = split_by_keys(chunks, candidates)
    deduplicated = first_per_key(
        matched.join(candidates, _CHUNK_KEY), _CHUNK_KEY, ["doc"]
    )
    return deduplicated.selectExpr(
        *ROW_KEY, f"inline(transform(runs, run -> {span_sql}))"
    )


def _sort_buckets(window: int, stretches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges in a batch of complete bucket parts, and the ranges to forward to the next round.

    Only forwarded ranges have non-NULL ``data``. Identical spans are sorted only once.
    """
    encoded = stretches["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    lengths = pc.binary_length(distinct).to_numpy()
    buckets, salts = (
        stretches[name].to_numpy()[first_rows] for name in ("bucket", "part")
    )

    def to_batch(
        rows: np.ndarray,
        starts: np.ndarray | int,
        ends: np.ndarray,
        data: Sequence = (),
    ) -> pa.RecordBatch:
        doc, variant, offset = (stretches[name].to_numpy()[rows] for name in _CHUNK_KEY)
        content = (
            pa.array(data, pa.binary()) if data else pa.nulls(len(rows), pa.binary())
        )
        columns = [doc, variant, offset + starts, offset + ends, content]
        return pa.record_batch(columns, [*ROW_KEY, "start", "end", "data"])

    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    yield to_batch(duplicate_rows, 0, lengths[codes[duplicate_rows]])

    part_starts, part_sizes = runs(change_mask(buckets) | change_mask(salts))
    sort_batch_ids = np.repeat(
        counts_to_offsets(lengths)[part_starts] // _SORT_BYTES, part_sizes
    )
    for first, count in zip(*runs(change_mask(sort_batch_ids)), strict=True):
        texts = Texts.of(distinct.slice(first, count))
        suffixes, pointers = bucket_pointers(texts, window)
        text_ids, starts, ends = _covered_ranges(
            texts, suffixes[np.bincount(pointers)[pointers] > 1], window
        )
        yield to_batch(first_rows[first + text_ids], starts, ends)
        if salts[first : first + count].any():
            covered = _covered_ranges(
                texts,
                suffixes[np.sort(np.unique(pointers, return_index=True)[1])],
                window,
            )
            text_ids, starts, ends = covered[:, salts[first + covered[0]] > 0]
            byte_ranges = zip(
                texts.bounds[text_ids] + starts,
                texts.bounds[text_ids] + ends,
                strict=True,
            )
            forwarded = [texts.data[low:high].tobytes() for low, high in byte_ranges]
            yield to_batch(first_rows[first + text_ids], starts, ends, forwarded)


def _covered_ranges(texts: Texts, suffixes: np.ndarray, window: int) -> np.ndarray:
    """Return the text index, start and end of the bytes covered by the windows of each run of consecutive suffixes."""
    run_starts, run_lengths = runs(change_mask(suffixes - np.arange(len(suffixes))))
    text_ids = np.searchsorted(texts.bounds, suffixes[run_starts], "right") - 1
    starts = suffixes[run_starts] - texts.bounds[text_ids]
    return np.stack((text_ids, starts, starts + run_lengths + window - 1))
