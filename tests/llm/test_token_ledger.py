import base64
import json
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from factorloom.llm.token_counters import TokenCounter
from factorloom.llm.token_ledger import TokenLedger
from factorloom.llm.vocabularies import BYTE_BPE_PATTERN, resolve_vocabulary_path
from factorloom.sources.files import Location
from tests.llm.corpus import to_multiset, documents


def make_token_counter(*merges: bytes) -> TokenCounter:
    """Build a TokenCounter from a synthetic vocabulary of all single bytes plus the given merges."""
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    return TokenCounter(
        ".tiktoken",
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        ),
    )


BYTES = {"v1": make_token_counter()}
PAIRS = {"v2": make_token_counter(b"aa")}


def totals(ledger: TokenLedger):
    return to_multiset(
        ledger.totals().select("tokenizer", "source", "n_docs", "n_tokens")
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert not totals(ledger)
    initial_df = documents(
        spark,
        [
            (1, "aaaa"),
            (1, "aaaa"),
            (1, "b"),
            (2, "é"),
            (3, None, None),
            (None, "aa"),
            (None, "aa"),
        ],
    )
    assert ledger.apply(5, BYTES, initial_df)
    assert totals(ledger) == to_multiset([("v1", "web", 4, 10), ("v1", None, 1, 0)])

    upserts_df = documents(
        spark, [(1, "a" * 60_000, "books"), (2, "revised and deleted"), (4, "")]
    )
    assert ledger.apply(
        7,
        BYTES | PAIRS,
        upserts_df,
        deletes=documents(spark, [(2, ""), (3, ""), (3, ""), (9, ""), (None, "")]),
    )
    expected = to_multiset(
        [
            ("v1", "web", 3, 4),
            ("v2", "web", 1, 0),
            ("v1", "books", 1, 60_000),
            ("v2", "books", 1, 30_000),
        ]
    )
    assert totals(ledger) == expected

    reopened_ledger = TokenLedger(spark, str(tmp_path))
    assert not reopened_ledger.apply(5, BYTES, initial_df)
    assert totals(reopened_ledger) == expected
    actual = to_multiset(reopened_ledger.document_counts().select("doc_id", "n_tokens"))
    assert actual == to_multiset([(1, 60_000), (1, 30_000), (4, 0), (4, 0)])


def test_batch_interrupted_before_commit_is_counted_once_on_retry(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_, **__):
        raise InterruptedError

    assert TokenLedger(spark, str(tmp_path)).apply(0, BYTES, documents(spark, []))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_json", fail_commit)
        TokenLedger(spark, str(tmp_path)).apply(
            1, BYTES, documents(spark, [(1, "abc")])
        )
    ledger = TokenLedger(spark, str(tmp_path))
    assert not totals(ledger)
    assert ledger.apply(1, BYTES, documents(spark, [(1, "abc")]))
    assert totals(ledger) == to_multiset([("v1", "web", 1, 3)])


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_totals_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        (BYTES | PAIRS, [(1, "aa"), (2, "aaaa"), (3, "aaaaaa"), (None, "a")], [4]),
        (BYTES, [(1, "b" * 10, "books"), (4, "b" * 100)], [2, 3]),
        (PAIRS, [(3, "a" * 2000)], [4]),
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    for batch_id in order:
        tokenizers, upserts, deletes = batches[batch_id]
        ledger.apply(
            batch_id,
            tokenizers,
            documents(spark, upserts),
            documents(spark, [(doc_id, "") for doc_id in deletes]),
        )
    assert totals(ledger) == to_multiset(
        [("v1", "books", 1, 10), ("v1", "web", 1, 1), ("v2", "web", 3, 1002)]
    )


def test_breaks_ties_between_equal_length_upserts_for_same_id(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.apply(
        0, PAIRS, documents(spark, [(1, "aa", "a"), (1, "ab", "c"), (1, "ba", "b")])
    )
    assert totals(ledger) == to_multiset([("v2", "b", 1, 2)])


def test_sparse_id_lookup_skips_most_journal_rows(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.apply(0, {}, deletes=spark.range(400_000).selectExpr("id AS doc_id"))
    entries_df = ledger.journal_around(
        documents(spark, [(5, ""), (399_990, ""), (-(2**63), "")])
    )
    assert sorted(row.doc_id for row in entries_df.collect()) == [5, 399_990]
    scan = entries_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
    assert (
        ledger.journal_around(
            spark.range(0, 400_000, 3200).selectExpr("id AS doc_id")
        ).count()
        >= 125
    )


def make_minimal_tokenizer() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_vocabulary_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bare", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_counts_are_exact_for_all_vocabulary_formats_and_long_runs():
    count_tiktoken, count_json, count_sentencepiece = (
        TokenCounter.read(resolve_vocabulary_path(name)).load()
        for name in (
            "byte_bpe_50k.tiktoken",
            "byte_bpe_50k.json",
            "piece_bpe_32k.model",
        )
    )
    assert (
        count_tiktoken("Hello world") == count_sentencepiece("Hello world") == 2
        and count_tiktoken("") == count_sentencepiece("") == 0
    )
    minified = json.dumps(
        [{"identifier": n, "description": "something"} for n in range(6000)],
        separators=",:",
    )
    assert count_tiktoken(minified) == len(
        make_minimal_tokenizer().encode_ordinary(minified)
    )
    assert count_sentencepiece(minified) == len(
        SentencePieceProcessor(
            str(resolve_vocabulary_path("piece_bpe_32k.model"))
        ).encode(minified)
    )
    for text in (
        "Grüße <|endoftext|>\n\n  42",
        minified,
        "abc" * 100_001,
        "\n" * 1_200_001 + "it's",
    ):
        assert count_tiktoken(text) == count_json(text)


def test_sample_totals_match_reference_tokenizer(spark, data_root, tmp_path):
    path = data_root / "odd" / "documents.parquet"
    tokenizer = make_minimal_tokenizer()
    expected = Counter()
    for doc in pd.read_parquet(path).itertuples():
        expected["v1", doc.source, doc.lang] += len(
            tokenizer.encode_ordinary(doc.text or "")
        )
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.apply(
        0,
        {"v1": TokenCounter.read(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))},
        spark.read.parquet(str(path)),
    )
    assert {row[:3]: row.n_tokens for row in ledger.totals().collect()} == dict(
        expected
    )
