from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.substring_dedup import remove_repeats, without_repeats
from factorloom.llm.suffix_array import bucket_pointers, minimizer_runs
from factorloom.llm.texts import Texts
from tests.llm.corpus import to_multiset, documents, gaps, prose, find_repeated_spans

SMALL_ALPHABET_TEXTS = st.lists(st.text("ab\n\0é", max_size=60), max_size=6)
PASSAGE = prose(1, 30)
ROWS = [
    *(
        (10 + n, f"{prose(100 + n, 8)} {PASSAGE} {prose(200 + n, 8)}")
        for n in range(40)
    ),
    *(
        (
            60 + n,
            f"{prose(300 + n, 8)} a line that many of them have {prose(400 + n, 8)}",
        )
        for n in range(40)
    ),
    (1, None),
    (2, ""),
    (3, "short"),
    (4, "short"),
    (5, prose(5, 20)),
    (5, prose(5, 20)),
    (6, prose(6, 20)),
    (6, prose(7, 20) + PASSAGE),
    (None, prose(8, 20) + PASSAGE),
    (7, f"start {'ha ' * 30_000}end"),
    (8, prose(9, 30_000) + PASSAGE),
    (9, "x" * 40),
    (200, "<" + "y" * 41 + ">"),
    # The repeated span starts and ends mid-character: in UTF-8, "ä" and "Ĥ" share their last byte,
    # and "é" and "è" share their first.
    (201, "one ä" + prose(10, 12) + "é one"),
    (202, "two Ĥ" + prose(10, 12) + "è two"),
]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 45))
def test_bucket_pointers_order_suffixes_by_prefix(strings, depth):
    texts = Texts.of(pa.array(strings * 2, pa.string()))
    suffixes, pointers = bucket_pointers(texts, depth)
    ranked = sorted(
        (pointer, texts.data[offset : offset + depth].tobytes())
        for offset, pointer in zip(suffixes, pointers, strict=True)
    )
    assert len(ranked) == sum(max(length - depth + 1, 0) for length in texts.lengths)
    for (pointer, prefix), (next_pointer, next_prefix) in pairwise(ranked):
        assert (
            prefix == next_prefix if pointer == next_pointer else prefix < next_prefix
        )


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 12), st.integers(0, 12))
def test_runs_cover_every_window_once_and_equal_windows_share_a_bucket(
    strings, ngram_size, extra_bytes
):
    window_size = ngram_size + extra_bytes
    encoded = [text.encode() for text in strings]
    doc_indices, fields = minimizer_runs(
        Texts.of(pa.array(strings, pa.string())), window_size, ngram_size
    )
    buckets_by_window, covered = defaultdict(set), []
    for doc_index, bucket, start, num_windows, _ in zip(
        doc_indices, *fields.values(), strict=True
    ):
        for offset in range(start, start + num_windows):
            covered.append((doc_index, offset))
            buckets_by_window[encoded[doc_index][offset : offset + window_size]].add(
                bucket
            )
    assert covered == [
        (doc_index, offset)
        for doc_index, data in enumerate(encoded)
        for offset in range(len(data) - window_size + 1)
    ]
    assert all(len(buckets) == 1 for buckets in buckets_by_window.values())


@pytest.mark.parametrize(
    "bucket_bytes", [2**20, 300], ids=["small buckets", "oversized buckets"]
)
def test_removal_matches_brute_force(spark, bucket_bytes):
    spans = find_repeated_spans([text for _, text in ROWS], 40)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            tuple(doc_spans),
            b"".join(gaps(text, doc_spans)),
        )
        for (doc_id, text), doc_spans in zip(ROWS, spans, strict=True)
    ]
    result_rows = remove_repeats(documents(spark, ROWS), 40, bucket_bytes).collect()
    actual = to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == to_multiset(expected)


def test_deduplication_preserves_valid_utf8_and_input_columns(spark):
    docs_df, expected = documents(spark, ROWS), []
    for (doc_id, text), spans in zip(
        ROWS, find_repeated_spans([text for _, text in ROWS], 40), strict=True
    ):
        remaining_text = "".join(
            segment.decode(errors="ignore") for segment in gaps(text, spans)
        )
        if remaining_text or not spans:
            expected.append((doc_id, remaining_text if spans else text, "clash"))
    deduplicated_df = without_repeats(docs_df, 40)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "spans")
    ) == to_multiset(expected)
    assert (201, "one  one", "clash") in expected


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
