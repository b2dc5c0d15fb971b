import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.jaccard_join import JaccardJoin
from factorloom.llm.prefix_tree import find_similar_sets
from tests.llm.corpus import (
    to_multiset,
    documents,
    find_jaccard_pairs,
    min_component_ids,
    prose,
    shingle_set,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["this", "that"])
    return " ".join(words)


NUMBERED_WORDS = [f"w{index}" for index in range(200)]
ROWS = [
    *((100 + n, apply_random_edits(prose(1, 70), n % 4, n)) for n in range(60)),
    # A transitive chain in which only adjacent documents are similar.
    *((300 - n, " ".join(NUMBERED_WORDS[2 * n : 2 * n + 42])) for n in range(20)),
    *((400 + n, f"{prose(2, 40)} {prose(400 + n, n)}") for n in range(12)),
    # Boundary cases: 9/10 shared shingles meets the 0.9 threshold; 8/9 does not.
    (20, "a b c d e f g h i j k l"),
    (21, "a b c d e f g h i j k"),
    (22, "m n o p q r s t u v w"),
    (23, "m n o p q r s t u v"),
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two  WORDS"),
    (5, "two\x0bwords\n"),
    (6, "two"),
    (7, "Été"),
    (8, "été"),
    (9, prose(9, 30)),
    (9, prose(9, 30)),
    (9, "two words"),
    (None, prose(9, 31)),
    (None, "alone"),
    (30, prose(30, 30_000)),
    (31, apply_random_edits(prose(30, 30_000), 100, 0)),
]
IDS = [doc_id for doc_id, _ in ROWS]
SETS = [shingle_set(text, 3) for _, text in ROWS]


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.integers(1, 100),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold_percent):
    indices = np.arange(len(sets))
    actual = find_similar_sets(
        [np.array(list(items)) for items in sets],
        indices,
        indices,
        Fraction(threshold_percent, 100),
    )
    expected_pairs = find_jaccard_pairs(sets, threshold_percent)
    assert sorted(zip(*actual, strict=True)) == sorted(
        expected_pairs + [(j, i) for i, j in expected_pairs]
    )


@pytest.mark.parametrize("tile_sets", [512, 3], ids=["whole blocks", "tiled blocks"])
def test_components_match_brute_force(spark, tile_sets):
    expected = zip(
        IDS,
        map(len, SETS),
        min_component_ids(IDS, find_jaccard_pairs(SETS, 90)),
        strict=True,
    )
    assert to_multiset(
        JaccardJoin(3, 0.9, tile_sets).components(documents(spark, ROWS))
    ) == to_multiset(expected)


def test_pairs_include_all_matches_between_distinct_shingle_sets(spark):
    rows, sets = ROWS[:96], SETS[:96]
    set_ids = [
        min(
            doc_id
            for (doc_id, _), other in zip(rows, sets, strict=True)
            if other == shingles
        )
        for shingles in sets
    ]
    expected_pairs = {
        tuple(sorted((set_ids[i], set_ids[j])))
        for i, j in find_jaccard_pairs(sets, 90)
        if set_ids[i] != set_ids[j]
    }
    pairs_df, membership_df = JaccardJoin(3, 0.9, tile_sets=5).pairs(
        documents(spark, rows)
    )
    assert to_multiset(pairs_df) == to_multiset(expected_pairs)
    assert to_multiset(membership_df) == to_multiset(zip(IDS, set_ids, strict=False))


def test_deduplicate_keeps_one_document_per_component(spark):
    rows = [
        (3, prose(1, 200)),
        (2, apply_random_edits(prose(1, 200), 2, 0)),
        (4, "same"),
        (4, "same"),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6]


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
