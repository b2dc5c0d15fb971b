from collections import Counter

import pytest

from factorloom.llm.mixing import (
    Mixture,
    allocate_capped_budget,
    named_weights,
    cyclic_weights,
)
from tests.llm.corpus import to_multiset, documents, prose, words_of
from tests.tables import column, table

# In code point order the sources are B, a, b, é, ü and NULL, with 100, 3000, 0, 900, 20000 and 1000 words.
ROWS = [
    *((n, prose(n, 10), "B") for n in range(10)),
    *((100 + n, prose(n, 10 + 40 * (n % 2)), "a") for n in range(100)),
    (200, None, "b"),
    (201, " \n", "b"),
    *((300, prose(n, 100), "é") for n in range(9)),
    (400, prose(4, 20_000).replace(" ", "\t\n"), "ü"),
    *((None, prose(n, 50), None) for n in range(20)),
    (500, "", "a"),
]
TARGETS = {"B": 300, "a": 9000, "b": 0, "é": 2700, "ü": 10_000, None: 3000}


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (8, [5, 2, 1, 0]),
        (40, [10, 20, 10, 0]),
        (70, [10, 25, 35, 0]),
        (999, [10, 25, 100, 0]),
    ],
)
def test_redistributes_excess_budget_within_source_caps(spark, budget, targets):
    sources_df = table(
        spark,
        "n int, weight double, cap double",
        (0, 5.0, 10.0),
        (1, 2.0, 25.0),
        (2, 1.0, 100.0),
        (3, 0.0, 9.0),
    )
    assert column(
        allocate_capped_budget(sources_df, budget), "target", "n"
    ) == pytest.approx(targets)


def test_allocation_meets_source_targets_within_epoch_limit(spark, any_group_size):
    allocation_df = Mixture(cyclic_weights([5, 2, 1])).allocate(documents(spark, ROWS))
    assert "Python" not in allocation_df._jdf.queryExecution().executedPlan().toString()
    rows = allocation_df.collect()
    words_by_source = Counter()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (doc_id, len(words_of(text))) for doc_id, text, _ in ROWS
    )
    for row in rows:
        assert (
            row.target == pytest.approx(TARGETS[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == TARGETS


def test_sample_matches_allocated_word_counts_regardless_of_row_order(spark):
    mixture = Mixture(named_weights({"a": 3, "ü": 4, None: 1}), share=0.45)
    allocated_words = Counter()
    sampled_words = Counter()
    for row in mixture.allocate(documents(spark, ROWS)).collect():
        allocated_words[row.doc_id] += row.taken
    for row in mixture.sample(documents(spark, ROWS[::-1]).repartition(5)).collect():
        sampled_words[row.doc_id] += len(words_of(row.text))
        assert row.ticket == "clash" and row.epoch in (0, 1)
    assert sampled_words == +allocated_words and sampled_words.total() == 11_250


def test_duplicate_rows_get_equal_allocations(spark):
    allocation_df = Mixture(cyclic_weights([1]), share=1.5).allocate(
        documents(spark, [(1, "a b c d")] * 3)
    )
    assert [row.taken for row in allocation_df.collect()] == [6, 6, 6]


def test_empty_table(spark):
    assert Mixture(cyclic_weights([1])).allocate(documents(spark, [])).collect() == []
