import random
import re
from collections import Counter
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from factorloom.llm import queries
from factorloom.llm.collocations import PhraseMining, exact_score, top_collocations
from factorloom.llm.phrase_counts import Clauses, count_phrases
from factorloom.llm.queries_sql import PHRASE_COLLOCATIONS_SQL
from tests.llm.corpus import to_multiset, prose, with_conflicting_columns
from tests.tables import assert_same_rows, table


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    """Count n-grams per language, storing the total word count under the empty n-gram."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", clause))
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + length])
                    for start in range(len(words) - length + 1)
                )
    return counts


def rank_collocations(
    rows: list[tuple], min_count: int, per_lang: int, subsumption_pct: int = 100
) -> list[tuple]:
    counts = count_ngrams(rows, 5)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= subsumption_pct * counts[lang, words[start:end]]
    }
    by_lang = {}
    for lang, words in candidates.keys() - subsumed:
        a, n = counts[lang, words], counts[lang, ()]
        splits = [
            (pos, counts[lang, words[:pos]], counts[lang, words[pos:]])
            for pos in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * a * n // (left * right), pos, left, right)
            for pos, left, right in splits
        )
        by_lang.setdefault(lang, []).append((" ".join(words), a, left, right, n, score))
    return [
        (lang, rank, *row)
        for lang, scored in by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda row: (-row[5], -row[1], row[0].encode()))[
                :per_lang
            ],
            1,
        )
    ]


def make_phrase_corpus() -> list[tuple]:
    """Generate texts from a small vocabulary and fixed phrases, plus edge-case rows."""
    rng = random.Random(0)
    vocabulary = [
        *"a A b é É ～ 😀 x y \x1c . , \n \t \x0b".split(" "),
        "New York City",
        "one two three four five six",
    ]
    rows = [
        (
            rng.choice(["en", "de", "", "und", None]),
            " ".join(rng.choices(vocabulary, k=80)),
        )
        for _ in range(150)
    ]
    edge_cases = [
        ("en", None),
        ("en", ""),
        ("fr", " \t. "),
        ("it", "la " * 20_000),
        ("de", prose(0, 5000)),
    ]
    return [*rows, *rows[:20], *edge_cases]


def corpus(spark, rows):
    docs = with_conflicting_columns(table(spark, "lang string, text string", *rows))
    return docs.selectExpr("*", "0 phrase", "0 clause", "0 count")


@pytest.mark.parametrize(
    ("settings", "passes"),
    [
        ({"sample_share": 0.5}, range(1, 7)),
        ({"sample_share": 1.0}, [1]),
        ({"sample_share": 0.9, "miss_rate": 1 - 1e-9}, range(2, 7)),
        ({"sample_share": 1e-9}, range(2, 7)),
        ({"max_filter_bytes": 8}, [1]),
    ],
    ids=["half", "whole", "threshold too high", "empty sample", "overfull filter"],
)
def test_counts_are_exact_regardless_of_sampling(spark, settings, passes):
    counts = count_ngrams(make_phrase_corpus(), 5)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= 12
    ]
    actual = PhraseMining(min_count=12, **settings).frequent_phrases(
        corpus(spark, make_phrase_corpus())
    )
    assert to_multiset(actual.drop("pass")) == to_multiset(expected)
    assert actual.selectExpr("max(pass)").first()[0] in passes


def test_phrase_missed_by_sample_is_extended_one_word_per_pass(spark):
    rows = [
        ("en", ".".join(f"rare{i}" for i in range(60_000))),
        ("en", "v w x y z." * 10),
    ]
    actual = PhraseMining(
        min_count=10, sample_share=1.0, miss_rate=0.999
    ).frequent_phrases(corpus(spark, rows))
    assert to_multiset(
        actual.where("phrase LIKE 'v%'").select("phrase", "count", "pass")
    ) == to_multiset(
        ("v w x y z"[: 2 * n_words - 1], 10, n_words + 1) for n_words in range(1, 6)
    )


def test_counts_only_candidates_and_their_negative_border():
    def get_levels(candidate_filter, *texts: str):
        clauses = Clauses(pa.array(["en"] * len(texts)), pa.array(texts))
        return clauses, list(clauses.proposed(candidate_filter, 4))

    _, sample_levels = get_levels(
        SimpleNamespace(holds=lambda hashes: hashes >= 0), "a b", "b c"
    )
    candidates = np.concatenate([hashes for _, hashes, _ in sample_levels])
    batch, levels = get_levels(
        SimpleNamespace(holds=lambda hashes: np.isin(hashes, candidates)),
        "a b c a z a",
        "b",
    )
    counted = [
        [
            count_phrases(batch, starts[mask], length)[0]["phrase"].to_pylist()
            for mask in (is_candidate, ~is_candidate)
        ]
        for length, (starts, _, is_candidate) in enumerate(levels, 1)
    ]
    assert counted == [
        [["a", "b", "c"], ["z"]],
        [["a b", "b c"], ["c a"]],
        [[], ["a b c"]],
        [[], []],
    ]


@pytest.mark.parametrize("percent", [100, 40])
def test_scores_ties_and_subsumed_phrases_match_reference(
    spark, any_group_size, percent
):
    actual = PhraseMining(min_count=6, sample_share=1.0).collocations(
        corpus(spark, make_phrase_corpus()), percent
    )
    per_lang = 1500 if percent == 100 else 30
    assert to_multiset(top_collocations(actual, per_lang)) == to_multiset(
        rank_collocations(make_phrase_corpus(), 6, per_lang, percent)
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = [
        (10**15 - 1, 10**16 + 1, 10**15, 10**16),
        (10**15, 3 * 10**16, 10**15, 10**16),
        (101, 10**16, 103, 107),
    ]
    scores = table(spark, "a long, n long, l long, r long", *rows).selectExpr(
        exact_score("a", "n", "l", "r")
    )
    assert to_multiset(scores) == to_multiset(
        (1000 * a * n // (left * right),) for a, n, left, right in rows
    )


def test_empty_input_returns_no_phrases(spark):
    assert (
        top_collocations(PhraseMining().collocations(corpus(spark, [])), 10).collect()
        == []
    )


def test_query_matches_brute_force_counts(spark, data_root):
    docs = pd.read_parquet(data_root / "odd" / "documents.parquet")
    expected = rank_collocations(
        list(zip(docs.lang, docs.text, strict=True)), min_count=100, per_lang=2000
    )
    actual = queries.phrase_collocations(spark, str(data_root / "odd"))
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in actual.drop("lang", "phrase").dtypes} == {"bigint"}
    assert expected and to_multiset(actual) == to_multiset(expected)


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert_same_rows(
        queries.phrase_collocations(spark, str(data_root / "sf0.01")), expected
    )
