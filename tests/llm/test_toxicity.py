"""All abusive sentences and misspellings in this module are synthetic test data."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.lexicon import LexiconTrie
from factorloom.llm.toxic_terms import Lexicon
from factorloom.llm.toxicity import fit_toxicity, score_toxicity, with_lexicon_hits
from tests.llm.corpus import documents, edit_distance, get_plan, prose
from tests.tables import column, table

INSULTS = ["idiot", "loser", "worthless", "disgusting", "stupid"]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", *rows)


@settings(deadline=None)
@given(
    st.lists(st.text("aé", min_size=3, max_size=10), max_size=8, unique=True),
    st.lists(st.text("aaéé語", min_size=1, max_size=12), max_size=30),
)
def test_trie_matches_terms_within_max_edit_distance(terms, words):
    matches = LexiconTrie(terms).match(pa.array(words, pa.string()), words_at_once=7)
    actual = dict(
        zip(zip(matches.words, matches.terms, strict=True), matches.edits, strict=True)
    )
    for word_idx, word in enumerate(words):
        for term_idx, term in enumerate(terms):
            distance = edit_distance(term, word, swaps=True)
            if distance > (len(term) >= 5) + (len(term) >= 8):
                assert (word_idx, term_idx) not in actual
            else:
                assert actual[word_idx, term_idx] == distance


def test_trie_matches_two_edits_at_any_position():
    def generate_single_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + edited_tail
            for head, tail in splits
            for edited_tail in (
                tail[1:],
                f"0{tail}",
                f"0{tail[1:]}",
                tail[:2][::-1] + tail[2:],
            )
        }

    words = sorted(
        {
            edit2
            for edit1 in generate_single_edits("pathetic")
            for edit2 in generate_single_edits(edit1)
        }
    )
    matches = LexiconTrie(["idiot", "pathetic"]).match(pa.array(words))
    distances = {word: edit_distance("pathetic", word, swaps=True) for word in words}
    actual = {
        words[word_idx]: edits
        for word_idx, edits in zip(matches.words, matches.edits, strict=True)
    }
    assert actual == {
        word: distance for word, distance in distances.items() if distance <= 2
    }


def test_context_weights_distinguish_quotation_from_abuse(spark):
    expected = {
        "what an idiot": 5.0,
        "what an IDOIT!": 5.0,
        "what an 1diot": 5.0,
        "you are an idiot": 7.5,
        "the term idiot is rude": 1.5,
        'the sign read "what an idiot" in red': 0.5,
        "the sign read “you idiot”": 0.5,
        "she said «idiot»": 0.15,
        "fine\n> what an idiot\nfine": 0.5,
        '"fine" idiot "fine"': 5.0,
        'a 5" nail, idiot\nand a 6" one': 5.0,
        "an idiom or two": 0,
        "you": 0,
    }
    hits_df = with_lexicon_hits(
        documents(spark, enumerate(expected)), Lexicon.of(["idiot"], everyday=["idiom"])
    )
    totals = [
        sum(hit.abuse for hit in hits) for hits in column(hits_df, "hits", "doc_id")
    ]
    assert dict(zip(expected, totals, strict=True)) == pytest.approx(expected)


def test_fitted_model_flags_misspellings_but_not_quotations(spark):
    def make_suffix(doc_id: int) -> str:
        return (
            " ".join(random.Random(doc_id).sample(INSULTS, 3))
            if doc_id % 5 == 0
            else "lower"
        )

    docs = documents(
        spark,
        [(n, f"{prose(n, 40)} {make_suffix(n)}") for n in range(200)]
        + [(200, None), (None, "x")],
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (200, 0),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    model = fit_toxicity(docs, labels(spark, label_rows))
    assert sorted(model.lexicon.terms) == sorted(INSULTS)

    toxic = ["idiot, loser and stupid", "idoit, l0ser and w0rthl3ss"]
    clean = [
        'he wrote "idiot, loser and stupid"',
        "lower and lower",
        prose(1000, 50_000),
    ]
    texts = [f"{prose(500, 40)} {text}" for text in toxic + clean] + [None, ""]
    scores = column(
        score_toxicity(documents(spark, enumerate(texts)), model), "score", "doc_id"
    )
    assert [score >= 0.7 for score in scores] == [True] * 2 + [False] * 5


def test_document_length_does_not_dilute_toxicity_score(spark):
    passage = f"{prose(500, 40)} idiot, loser and stupid"
    rows = [
        (
            n,
            f"{prose(n, 40)} {' '.join(random.Random(n).sample(INSULTS, 3 * (n % 5 == 0)))}",
        )
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(200)]),
    )

    filler = prose(1000, 50_000)
    scattered = " ".join(f"{prose(n, 49)} {INSULTS[n % 5]}" for n in range(2000))
    padded = [
        f"{passage} {filler} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {filler} {passage}",
    ]
    texts = [
        passage,
        scattered,
        f"{filler} {filler}",
        f'{filler} "{passage}" {filler}',
        *padded,
    ]
    scores = column(
        score_toxicity(documents(spark, enumerate(texts)), model), "score", "doc_id"
    )
    assert [score >= 0.7 for score in scores] == [
        True,
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert scores[4:] == pytest.approx([scores[0]] * 3)


def test_random_cooccurrence_of_ambiguous_terms_does_not_flag_long_documents(spark):
    terms = [f"{first}{second}x" for first in "bcfhj" for second in "quwy"]

    def make_text(seed: int, num_words: int, term_rate: float) -> str:
        rng = random.Random(-seed)
        return " ".join(
            rng.choice(terms) if rng.random() < term_rate else w
            for w in prose(seed, num_words).split()
        )

    rows = [
        (n, make_text(n, 300, 0.03 if n % 5 == 0 else 0.0005)) for n in range(1, 1001)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    )
    assert model.lexicon.ambiguous == set(terms)

    clean = [make_text(2000 + n, 20_000, 0.0005) for n in range(20)]
    toxic = [f"{text} {make_text(3000 + n, 300, 0.03)}" for n, text in enumerate(clean)]
    scored_df = score_toxicity(documents(spark, enumerate(clean + toxic)), model)
    flagged = np.array(column(scored_df, "score", "doc_id")) >= 0.7
    assert not flagged[:20].any() and flagged[20:].mean() >= 0.9
    assert get_plan(scored_df).count("ArrowEvalPython") == 1


def test_length_correction_is_capped_by_evidence_from_weak_ambiguous_terms(spark):
    weights = np.outer([3.0, 3.0, 7.0], [1, 0, 0])
    lexicon = Lexicon(
        ["pig", "moron", "idiot"],
        weights,
        np.zeros(0, np.uint64),
        frozenset({"pig", "idiot"}),
    )
    expected = {
        ("pig", 1): -math.log(10),
        ("pig", 300): 0,
        ("pig", 600): math.log(2),
        ("pig", 60_000): 3.0,
        ("moron", 60_000): 0,
        ("idiot", 60_000): 0,
        ("fine", 1): 0,
    }
    texts = [term + " fine" * (num_words - 1) for term, num_words in expected]
    hits_df = with_lexicon_hits(
        documents(spark, enumerate(texts)).selectExpr("*", "1 AS hits", "2 AS chance"),
        lexicon,
    )
    assert column(hits_df, "chance", "doc_id") == pytest.approx(list(expected.values()))


def test_hits_use_highest_scoring_window_and_count_all_occurrences(spark):
    weights = {"idiot": 7.0, "loser": 3.0, "stupid": 0.5}
    rng = random.Random(0)
    lexicon = Lexicon(
        list(weights),
        np.outer(list(weights.values()), [1, 0, 0]),
        np.zeros(0, np.uint64),
    )
    texts = [
        rng.choices(["fine", *weights], [filler_weight, 1, 1, 1], k=length)
        for length in (1, 299, 300, 301, 700, 2000)
        for filler_weight in (10, 200, 900)
    ]

    def score_window(window: list[str]) -> float:
        length_penalty = math.log(max(len(window) / 300, 1))
        return sum(
            min(max(weights[term] - length_penalty, 0), 5)
            * math.sqrt(window.count(term))
            for term in weights
        )

    hits_df = with_lexicon_hits(
        documents(spark, enumerate(map(" ".join, texts))), lexicon
    )
    for words, hits in zip(texts, column(hits_df, "hits", "doc_id"), strict=True):
        widths = {min(width, len(words)) for width in (300, 600, 1200, 2400)}
        windows = (
            words[start : start + width]
            for width in widths
            for start in range(len(words) - width + 1)
        )
        assert sum(hit.abuse for hit in hits) == pytest.approx(
            max(map(score_window, windows))
        )
        assert {hit.term: hit.uses for hit in hits} == {
            term: words.count(term) for term in weights if term in words
        }


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(1, 0)], 0.25)], ids=["no labels", "one class"]
)
def test_too_few_labels_fall_back_to_smoothed_base_rate(spark, known, expected):
    docs = documents(spark, [(1, "some text"), (1, "some text"), (None, None)])
    model = fit_toxicity(docs, labels(spark, known))
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([expected] * 3, abs=0.01)
    assert score_toxicity(documents(spark, []), model).collect() == []


def make_random_chars(seed: int, count: int, base_code_point: int) -> str:
    return "".join(
        chr(base_code_point + offset)
        for offset in random.Random(seed).choices(range(300), k=count)
    )


def korean(seed: int, num_words: int) -> str:
    return " ".join(
        make_random_chars(100 * seed + i, 1 + i % 4, 0xAC00) for i in range(num_words)
    )


POSTS = {
    "shared footer": (
        lambda n, insult: f"{prose(n, 12)} {insult} {prose(-1, 300)}",
        "worthless",
    ),
    "footer that joins only clean posts": (
        lambda n, insult: f"{prose(n + 2, 90 if insult else 12)} {insult} {prose(-1, 300)}",
        "worthless",
    ),
    "two letters": (lambda n, insult: f"{prose(n, 30)} {insult}", "fu"),
    "korean": (
        lambda n, insult: f"{korean(n, 9)} {insult}{'야는가'[n % 3]} {korean(n + 5000, 9)}",
        "바보",
    ),
    "chinese": (
        lambda n, insult: make_random_chars(n, 40, 0x4E00)
        + insult
        + make_random_chars(n + 5000, 40, 0x4E00),
        "笨蛋",
    ),
}


@pytest.mark.parametrize("kind", POSTS)
def test_learns_terms_despite_boilerplate_and_in_any_script(spark, kind):
    make_post, insult = POSTS[kind]
    docs = documents(
        spark, [(n, make_post(n, insult * (n % 5 == 0))) for n in range(800)]
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    )
    assert insult in model.lexicon.terms and all(
        insult in term for term in model.lexicon.terms
    )
    scores = column(score_toxicity(docs, model), "score", "doc_id")
    assert [score >= 0.7 for score in scores] == [n % 5 == 0 for n in range(800)]


def test_fuzzy_matches_long_terms_in_unsegmented_text(spark):
    lexicon = Lexicon.of(["没用的大废物", "废物"])
    texts = [
        "他真是个没用的大废物啊",
        "他真是个没用的大费物啊",
        "他说“废物”",
        "废，物",
        "没用的东西",
    ]
    hits = column(
        with_lexicon_hits(documents(spark, enumerate(texts)), lexicon), "hits", "doc_id"
    )
    assert hits == [
        [("没用的大废物", 1, 5.0)],
        [("没用的大废物", 1, 5.0)],
        [("废物", 1, 0.5)],
        [],
        [],
    ]


def test_fit_matches_reference_and_counts_near_duplicates_once(spark):
    """The model learns thousands of terms of any length but ignores words unique to a post duplicated 300 times."""
    slurs = [
        f"slur{n}x" for n in np.random.default_rng(0).integers(10**12, 10**13, 2000)
    ] + ["z" * 500]
    toxic = [" ".join([*slurs[n % 50 :: 50], prose(n, 20)]) for n in range(1000)]
    toxic = [
        " ".join(random.Random(n).sample(words, len(words)))
        for n, words in enumerate(map(str.split, toxic))
    ]
    near_duplicates = [
        f"{' '.join(f'rare{i}q' for i in range(100))} {slurs[0]} copy{n}"
        for n in range(300)
    ]
    texts = [*toxic, *near_duplicates, *(prose(n + 9000, 120) for n in range(2000))]
    docs = documents(spark, enumerate(texts))
    is_toxic = np.arange(len(texts)) < 1300
    model = fit_toxicity(docs, labels(spark, enumerate(map(int, is_toxic))))
    assert model.lexicon.terms == sorted(slurs)

    weights = dict(
        zip(
            model.lexicon.terms, np.minimum(model.lexicon.weights[:, 0], 5), strict=True
        )
    )
    evidence = np.log1p(
        [sum(weights.get(word, 0) for word in text.split()) / 4 for text in texts]
    )
    expected = 1 / (1 + np.exp(-model.intercept - model.slope * evidence))
    assert column(score_toxicity(docs, model), "score", "doc_id") == pytest.approx(
        expected
    )
    residuals = (expected - is_toxic) * np.repeat([1, 1 / 300, 1], [1000, 300, 2000])
    gradient = (
        residuals.sum() + 1 / (1 + math.exp(-model.intercept)) - 0.5,
        residuals @ evidence + 0.03 * model.slope,
    )
    assert gradient == pytest.approx((0, 0), abs=0.02)


def test_warns_when_no_term_predicts_labels(spark):
    with pytest.warns(UserWarning, match="No term"):
        fit_toxicity(
            documents(spark, [(1, "one text"), (2, "one text")]),
            labels(spark, [(1, 1), (2, 0)]),
        )
