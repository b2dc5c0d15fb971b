import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import struct

from factorloom.llm.fitting import fit_logistic, sample_labelled_docs, sigmoid
from factorloom.llm.quality import fit_quality, filter_by_quality, score_quality
from factorloom.llm.rule_ensemble import RuleEnsemble
from factorloom.llm.text_statistics import with_statistics
from tests.llm.corpus import to_multiset, documents, prose
from tests.tables import column, from_pandas, table


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", *rows)


def junk(seed: int) -> str:
    """Generate synthetic spam: either symbol-heavy text or a single repeated word."""
    return (
        prose(seed, 60).replace(" ", "$$$ ")
        if seed % 8
        else " ".join([prose(seed, 1)] * 60)
    )


def test_statistics_match_hand_computed_values(spark):
    docs_df = documents(
        spark, enumerate(["Go go go go.\nAB 12345#\nAB 12345#", None, ""])
    )
    text_stats, *empty_stats = column(
        with_statistics(docs_df, "text"), "statistics", "doc_id"
    )
    expected = [
        8,
        25 / 8,
        8 / 3,
        6 / 8,
        5 / 8,
        2 / 8,
        0,
        1 / 3,
        1 / 3,
        12 / 25,
        5 / 12,
        10 / 25,
        1 / 25,
        2 / 25,
    ]
    assert list(text_stats) == pytest.approx(expected)
    assert {value for stats in empty_stats for value in stats} == {0}


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 8))
    targets = rng.random(500) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    intercept, weights = fit_logistic(features, targets, lasso=25, ridge=0)
    gradient = (targets - sigmoid(intercept + features @ weights)) @ features
    assert list(np.sign(weights)) == [1, -1, 0, 0, 0, 0, 0, 0]
    assert (
        gradient[:2] == pytest.approx([25, -25], abs=0.1)
        and (abs(gradient[2:]) <= 25).all()
    )


def test_compiled_rules_capture_feature_interaction_on_held_out_rows(spark):
    features = pd.DataFrame(
        np.random.default_rng(1).random((3000, 4)), columns=list("abcd")
    )
    targets = ((features.a > 0.5) & (features.b < 0.4) | (features.c > 0.9)).to_numpy()
    model = RuleEnsemble.fit(
        {name: features[name][:2000].to_numpy() for name in features},
        targets[:2000].astype(int),
    )
    scored_df = from_pandas(spark, features[2000:].reset_index()).withColumn(
        "score", model.score(struct(*"abcd"))
    )
    assert (
        (np.array(column(scored_df, "score", "index")) > 0.5) == targets[2000:]
    ).mean() > 0.98
    assert len(model.weights) < 30 and " and " in str(model)


def test_filter_removes_spam_and_keeps_prose(spark):
    training_df = documents(
        spark, [(n, prose(n, 60) if n % 4 else junk(n)) for n in range(200)]
    )
    model = fit_quality(
        training_df, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )
    prose_rows = [(1, prose(901, 60)), (1, prose(901, 60)), (None, prose(902, 70))]
    docs_df = documents(spark, [*prose_rows, (1, junk(903)), (4, junk(904))])
    assert to_multiset(filter_by_quality(docs_df, model)) == to_multiset(
        docs_df.collect()[:3]
    )
    scores = column(
        score_quality(documents(spark, enumerate([None, "", prose(5, 50_000)])), model),
        "score",
        "doc_id",
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    assert to_multiset(
        sample_labelled_docs(docs_df, labels_df, "quality", 10)
    ) == to_multiset([(1, "a", 1), (2, None, 0)])
    assert sample_labelled_docs(docs_df, labels_df, "quality", 1).count() == 1


def test_empty_training_set_yields_neutral_score(spark):
    model = fit_quality(documents(spark, []), labels(spark, []))
    assert column(
        score_quality(documents(spark, [(1, "text")]), model), "score", "doc_id"
    ) == [0.5]
    assert filter_by_quality(documents(spark, []), model).collect() == []
