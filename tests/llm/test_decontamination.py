import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from factorloom.llm.decontamination import Decontamination
from factorloom.llm.edit_search import find_closest_spans
from factorloom.session import configured
from tests.llm.corpus import to_multiset, documents, edit_distance, prose
from tests.tables import table

BENCHMARK_ITEMS = [
    (1, prose(1, 20)),
    (2, prose(2, 50)),
    (2, prose(2, 50)),
    (3, prose(3, 180)),
    (4, "too short"),
    (5, None),
    (None, prose(6, 12)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", *items)


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    """Return a copy of ``text`` with ``n_edits`` random word deletions, insertions or substitutions."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + n_removed] = [
            f"new{rng.random():.9f}"[::2].replace(".", "")
        ] * n_added
    return " ".join(words)


def test_find_closest_spans_returns_exact_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 3, (300, 8))
    regions = rng.integers(0, 3, (300, 14))
    pattern_lengths = rng.integers(1, 9, 300)
    region_lengths = rng.integers(0, 15, 300)
    spans = find_closest_spans(patterns, pattern_lengths, regions, region_lengths)
    for row, (n_edits, start, end) in enumerate(zip(*spans, strict=True)):
        pattern = patterns[row, : pattern_lengths[row]]
        region = regions[row, : region_lengths[row]]
        assert (
            n_edits
            == edit_distance(pattern, region, anywhere=True)
            == edit_distance(pattern, region[start:end])
        )


def chinese(seed: int, length: int) -> str:
    """Generate random Chinese characters separated by spaces, which the caller is expected to remove."""
    return " ".join(
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(500), k=length)
    )


def test_edit_threshold_applies_to_all_item_lengths(spark):
    """Compare with a brute-force edit-distance scan, using copies with edit counts at and above the threshold."""
    rng = random.Random(0)
    items = []
    texts = []
    distances = []
    for length, count in [
        (5, 100),
        (7, 100),
        (10, 100),
        (24, 100),
        (60, 100),
        (96, 60),
        (97, 60),
        (400, 8),
        (120, 60),
    ]:
        for n_edits in [length // 5] * count + [length // 3 + 1] * (count // 4):
            seed = len(items)
            make_text = chinese if length == 120 else prose
            corrupted = corrupt_text(item := make_text(seed, length), n_edits, rng)
            text = f"{make_text(seed + 5000, seed % 3 * 10)} {corrupted} {make_text(seed + 9999, seed % 2 * 10)}"
            if make_text is chinese:
                text = re.sub(r"[a-z\d]+", "龍", text)
            distances.append(
                (length, edit_distance(item.split(), text.split(), anywhere=True))
            )
            items.append(item.replace(" ", "") if make_text is chinese else item)
            texts.append(text.replace(" ", "") if make_text is chinese else text)

    report = Decontamination().report(
        documents(spark, enumerate(texts)), benchmark(spark, [*enumerate(items)])
    )
    hits_by_length = {}
    for row in report.collect():
        length, distance = distances[row.doc_id]
        if distance <= length // 5:
            hits_by_length.setdefault(length, []).append(row.contaminated)
        assert [leak[:2] for leak in row.leaks] in (
            [],
            [(row.doc_id, distance)] * (distance <= length // 5),
        )
    assert (
        min(map(np.mean, hits_by_length.values())) >= 0.95
        and np.mean(sum(hits_by_length.values(), [])) >= 0.97
    )


@pytest.mark.parametrize(
    "max_filter_bytes", [2**20, 8], ids=["roomy filters", "overfull filters"]
)
def test_report_lists_each_leak(spark, max_filter_bytes):
    first_item = prose(1, 20).split()
    long_item = prose(3, 180).split()
    offset = 30_000 if max_filter_bytes > 8 else 300
    reformatted_text = (
        f"{prose(20, offset)} «{', '.join(first_item).upper()}»\n{prose(2, 50)}"
    )
    cases = {
        (1, f"{prose(1, 20)} {prose(1, 20)}"): {"leaks": [(1, 0, 0, 20)]},
        (2, reformatted_text): {
            "leaks": [(1, 0, offset, offset + 20), (2, 0, offset + 20, offset + 70)]
        },
        (
            3,
            " ".join(
                [
                    "before",
                    *first_item[:5],
                    "changed",
                    *first_item[6:12],
                    *first_item[13:],
                ]
            ),
        ): {"leaks": [(1, 2, 1, 20)]},
        (4, " ".join(long_item[90:])): {"partial_copies": [(3, 0, 0, 90)]},
        (4, " ".join(long_item[36:])): {"leaks": [(3, 36, 0, 144)]},
        (5, " ".join(first_item[3:17])): {"partial_copies": [(1, 0, 2, 12)]},
        (5, " ".join(first_item[15:])): {},
        (5, prose(6, 12)): {"leaks": [(None, 0, 0, 12)]},
        (6, "this is too short to tell"): {"tiny_leaks": [(4, 0, 2, 4)]},
        (7, None): {},
        (None, ""): {},
    }
    report = Decontamination(max_filter_bytes=max_filter_bytes).report(
        documents(spark, [*cases] * 2), benchmark(spark)
    )
    expected = [
        (
            doc_id,
            "leaks" in matches,
            *(tuple(matches.get(name, ())) for name in report.columns[2:]),
        )
        for (doc_id, _), matches in cases.items()
    ]
    assert to_multiset(
        (*row[:2], *map(tuple, row[2:])) for row in report.collect()
    ) == to_multiset(expected * 2)


def test_short_items_and_scripts_without_spaces(spark):
    # All questions and their variants are synthetic.
    english_item = "Which planet has the longest day?"
    chinese_item = "小明有三个苹果，吃了一个，还剩几个？"
    japanese_item = "𠮷田さんは何時に駅へ着きましたか"
    clauses = "。".join(f"第{number}题" for number in "一二三四五六七八")
    items = [
        english_item,
        english_item.upper(),
        chinese_item,
        japanese_item,
        clauses,
        "What is 17 * 23 + 41?",
        "Yes",
        "?!",
        None,
    ]
    expected = {
        "Quiz: which PLANET has\nthe longest day": [(0, 0, 1, 7), (1, 0, 1, 7)],
        "Which planet has the shortest day?": [(0, 1, 0, 6), (1, 1, 0, 6)],
        "Which planet has the shortest night?": [],
        "Which planet has": [],
        "the longest day": [],
        chinese_item: [(2, 0, 0, 15)],
        "练习。请问小明有三个苹果, 吃了一\n个, 还剩几个呢": [(2, 0, 4, 19)],
        chinese_item.replace("三", "四"): [(2, 1, 0, 15)],
        f"では{japanese_item}と聞いた": [(3, 0, 2, 18)],
        f"请看{clauses}的答案": [(4, 0, 2, 26)],
        "So what is 17*23+41": [(5, 0, 1, 6)],
        "Yes, it is?!": [],
        None: [],
    }
    docs = documents(spark, enumerate(expected))
    benchmark_df = benchmark(spark, [*enumerate(items)])
    report = Decontamination().report(docs, benchmark_df).orderBy("doc_id").collect()
    assert [list(map(tuple, row.leaks)) for row in report] == list(expected.values())
    clean_texts = {text for text, leaks in expected.items() if not leaks}
    assert {
        row.text for row in Decontamination().clean(docs, benchmark_df).collect()
    } == clean_texts
    strict_result = Decontamination(min_bytes=1).clean(
        docs, benchmark_df, drop_partial=True
    )
    assert {row.text for row in strict_result.collect()} == {None}


def test_scans_corpus_once_for_five_megabyte_benchmark(spark):
    words_expr = "transform(sequence(1, 8), word -> sha2(concat(id, ' ', word), 512))"
    items = spark.range(5000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert items.selectExpr("sum(length(text))").first()[0] > 5 * 10**6
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = items.filter("item_id < 40").selectExpr(
        "item_id AS doc_id", "if(item_id < 10, text, 'clean') AS text"
    )
    clean_docs = Decontamination().clean(
        docs.mapInArrow(count_rows, docs.schema), items
    )
    assert rows_scanned.value == 40
    assert sorted(row.doc_id for row in clean_docs.collect()) == list(range(10, 40))


def test_report_handles_skew_from_frequently_leaked_item(spark, large_groups):
    docs = documents(
        spark, [(n, f"{prose(n + 10, 5)} {prose(1, 20) * (n < 60)}") for n in range(90)]
    )
    report = Decontamination().report(
        docs, benchmark(spark).withColumn("words", lit(0))
    )
    assert to_multiset(report.select("doc_id", "contaminated")) == to_multiset(
        (n, n < 60) for n in range(90)
    )


def test_clean_drops_only_contaminated_rows(spark):
    docs = documents(spark, [(1, prose(1, 40)), (1, prose(9, 40)), (None, None)])
    assert to_multiset(Decontamination().clean(docs, benchmark(spark))) == to_multiset(
        docs.collect()[1:]
    )


def test_empty_tables(spark):
    assert (
        Decontamination().report(documents(spark, []), benchmark(spark)).collect() == []
    )
    assert (
        Decontamination()
        .clean(documents(spark, [(1, prose(1, 40))]), benchmark(spark, []))
        .count()
        == 1
    )


def test_clean_shuffles_only_candidate_documents(spark):
    docs = documents(spark, [(n, prose(n, 40)) for n in range(1, 9)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            Decontamination()
            .clean(docs, benchmark(spark))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert re.search(
        r"SortMergeJoin.*\n.*Sort.*\n.*Exchange.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan,
    )
    assert plan.count("SortMergeJoin") == 1
