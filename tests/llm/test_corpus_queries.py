"""Tests for the predefined corpus queries and the pipeline on the sample datasets."""

import hashlib
import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from factorloom.llm import queries
from factorloom.llm.frames import salted_join
from factorloom.llm.quality import fit_quality
from factorloom.llm.text_statistics import with_statistics
from factorloom.scratch import materialize
from factorloom.session import configured
from tests.llm.corpus import (
    to_multiset,
    documents,
    edit_distance,
    gaps,
    find_jaccard_pairs,
    min_component_ids,
    prose,
    find_repeated_spans,
    shingle_set,
    words_of,
)
from tests.tables import column, table, to_pandas


@pytest.fixture(scope="module")
def small(data_root):
    return data_root / "sf0.001"


def test_repeated_substrings(spark, small):
    docs = pd.read_parquet(small / "documents.parquet")
    expected = []
    for doc_id, text, spans in zip(
        docs.doc_id, docs.text, find_repeated_spans(docs.text, 200), strict=True
    ):
        n_bytes = len(text.encode())
        deduped = b"".join(gaps(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_substrings(spark, str(small))) == to_multiset(
        expected
    )


def test_similar_documents(spark, small):
    docs = pd.read_parquet(small / "documents.parquet")
    shingles = [shingle_set(text, 3) for text in docs.text]
    expected = zip(
        docs.doc_id,
        map(len, shingles),
        min_component_ids(list(docs.doc_id), find_jaccard_pairs(shingles, 90)),
        strict=True,
    )
    assert to_multiset(queries.similar_documents(spark, str(small))) == to_multiset(
        expected
    )


def test_benchmark_leaks(spark, data_root):
    docs, items = (
        pd.read_parquet(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc_id, any(item in text for item in items.text))
        for doc_id, text in zip(docs.doc_id, docs.text, strict=True)
    ]
    actual = to_multiset(
        queries.benchmark_leaks(spark, str(data_root / "sf0.01")).select(
            "doc_id", "contaminated"
        )
    )
    assert actual == to_multiset(expected)


def test_benchmark_leaks_reports_closest_item_by_edit_distance(spark, tmp_path):
    rng = random.Random(0)
    items = [
        rng.choices("alpha beta gamma delta epsilon".split(), k=rng.randint(5, 12))
        for _ in range(30)
    ]
    texts = [
        rng.choices("alpha beta gamma delta epsilon zeta".split(), k=rng.randint(0, 60))
        for _ in range(150)
    ]
    documents(spark, enumerate(map(" ".join, texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = table(
        spark, "item_id long, text string", *enumerate(map(" ".join, items * 2))
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    is_closest = []
    for row in queries.benchmark_leaks(spark, str(tmp_path)).collect():
        distances = [
            (edit_distance(item, texts[row.doc_id], anywhere=True), n)
            for n, item in enumerate(items)
        ]
        leaks = [(edits, n) for edits, n in distances if edits <= len(items[n]) // 5]
        assert row.n_items <= 2 * len(leaks) and (
            not row.contaminated or (row.edits, row.item_id) in leaks
        )
        is_closest += [(row.edits, row.item_id) == min(leaks)] if leaks else []
    assert len(is_closest) > 30 and sum(is_closest) >= 0.9 * len(is_closest)


def test_source_mix(spark, small):
    docs = pd.read_parquet(small / "documents.parquet")
    word_counts = docs.text.map(words_of).map(len).groupby(docs.source).sum()
    weights = np.resize([5, 2, 1], len(word_counts))
    low = 0
    high = word_counts.sum()
    for _ in range(100):
        targets = np.minimum(3 * word_counts, weights * (mid := (low + high) / 2))
        low, high = (mid, high) if targets.sum() < word_counts.sum() else (low, mid)
    mix = to_pandas(queries.source_mix(spark, str(small)), "doc_id")
    assert (
        list(mix.target) == pytest.approx(list(targets[mix.source]))
        and (mix.taken <= 3 * mix["size"]).all()
    )
    assert list(mix.groupby("source").taken.sum()) == pytest.approx(
        list(targets), abs=1
    )


def test_quality_scores_match_rules_evaluated_in_python(spark, small):
    docs, labels = (
        queries.read_table(spark, str(small), name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels.where("crc32(string(doc_id)) % 5 != 0"))
    expected = {}
    for doc_id, statistics in (
        with_statistics(docs, "text").select("doc_id", "statistics").collect()
    ):
        matched_rules = (
            rule
            for rule in model.weights
            if all((statistics[c.feature] > c.cut) == c.above for c in rule)
        )
        expected[doc_id] = 1 / (
            1 + math.exp(-model.intercept - sum(map(model.weights.get, matched_rules)))
        )
    scores = queries.quality_scores(spark, str(small)).select("doc_id", "score")
    assert model.weights and dict(scores.collect()) == pytest.approx(expected)


def test_deduplication_handles_skew_from_repeated_documents_and_passages(
    spark, tmp_path
):
    texts = [
        [prose(0, 60), f"{prose(n, 8)} {prose(1, 150)}", prose(n, 30)][n % 3]
        for n in range(2, 602)
    ]
    documents(spark, enumerate(texts)).repartition(6).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with configured(spark, skew_join_settings):
        removed = column(
            queries.repeated_substrings(spark, str(tmp_path)), "n_removed", "doc_id"
        )
        components = column(
            queries.similar_documents(spark, str(tmp_path)), "component_id", "doc_id"
        )
    assert removed == [
        sum(end - start for start, end in spans)
        for spans in find_repeated_spans(texts, 200)
    ]
    assert components == min_component_ids(
        range(600), find_jaccard_pairs([shingle_set(text, 3) for text in texts], 90)
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, large_groups):
    left = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    right = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(left, right, ["key"], "left")
        assert to_multiset(joined) == to_multiset(left.join(right, "key", "left"))
        assert (
            len(
                {
                    partition
                    for key, partition in joined.selectExpr(
                        "key", "spark_partition_id()"
                    ).collect()
                    if key == 0
                }
            )
            > 1
        )


@pytest.mark.parametrize(
    ("query", "label", "rare", "fold"),
    [
        (queries.toxicity_scores, "toxic", 1, (3, 1)),
        (queries.quality_scores, "quality", 0, (5, 0)),
    ],
)
def test_held_out_precision_and_recall(spark, data_root, query, label, rare, fold):
    scores = to_pandas(query(spark, str(data_root / "sf0.1")), "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    predicted = held_out.predicted == rare
    actual = held_out[label] == rare
    assert actual[predicted].mean() > 0.9 and predicted[actual].mean() > 0.9


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = {n: prose(n, 150) for n in range(40)}
    # Synthetic spam, duplicates, a shared passage and a leaked benchmark item.
    spam = {100 + n: prose(100 + n, 150).replace(" ", "### ") for n in range(15)}
    duplicates = {200: clean[0], 201: f"{clean[1]} and more"}
    overlapping = {
        300 + n: f"{prose(300 + n, 90)}{n}{prose(777, 60)}" for n in range(2)
    }
    leaks = {400: f"{prose(400, 130)} {prose(888, 20)}"}
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam]
    table(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", (0, prose(888, 20))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    trimmed = {
        doc_id: text.removesuffix(prose(777, 60))
        for doc_id, text in overlapping.items()
    }
    clean[None] = prose(500, 150)
    stage_outputs = [
        clean | duplicates | overlapping | leaks,
        clean | overlapping | leaks,
        clean | trimmed | leaks,
        clean | trimmed,
    ]
    input_docs = docs = documents(
        spark,
        [
            (doc_id, text, "ab"[len(text) % 2])
            for doc_id, text in (stage_outputs[0] | spam).items()
        ],
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, stage_outputs, strict=False
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        expected_rows = [(doc_id, text, len(text)) for doc_id, text in expected.items()]
        assert to_multiset(docs.select("doc_id", "text", "n_chars")) == to_multiset(
            expected_rows
        ), name

    word_counts = {"a": 0, "b": 0}
    for row in corpus_pipeline.mix_sources(
        spark, docs.selectExpr("*", "'mine' AS epoch"), str(tmp_path)
    ).collect():
        assert row.epoch in (0, 1, 2) and row.n_chars == len(row.text)
        word_counts[row.source] += len(words_of(row.text))
    total = sum(len(words_of(text)) for text in stage_outputs[-1].values())
    assert word_counts == {"a": round(total * 5 / 7), "b": round(total * 2 / 7)}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [
                (1, None, None),
                (None, ""),
                (2, "twice"),
                (2, "twice"),
                (3, prose(3, 40_000)),
            ],
            [2, 3],
        ),
    ],
    ids=["empty", "odd rows"],
)
def test_full_pipeline_with_empty_labels_and_benchmark(spark, tmp_path, rows, expected):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert (
        sorted(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == expected
    )
