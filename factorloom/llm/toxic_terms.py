"""Learn a lexicon of abusive terms from labelled examples and match it against text.

A term is a word, or a character n-gram in scripts that lack word spacing or attach particles to words. A term is
included if it is significantly overrepresented in toxic documents. There is no fixed cutoff on term length or
document frequency.

Near-duplicates would inflate the significance of their rare words, but they may also differ in exactly the words
that determine their labels, e.g. posts sharing a long footer. They are therefore downweighted rather than dropped:
features shared by a group of verified near-duplicates count once, and all other features count once per member.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, sha2

from factorloom.llm.arrays import build_list_array
from factorloom.llm.frames import map_batches, save, with_arrow_column
from factorloom.llm.jaccard_join import JaccardJoin
from factorloom.llm.lexicon import MAX_EDITS, LexiconTrie, Matches
from factorloom.llm.texts import (
    HANGUL,
    UNSPACED_SCRIPTS,
    Words,
    tokenize_alphanumeric,
    split_unspaced,
    with_character_ngrams,
)
from factorloom.operators.ranking import first_per_key

_CHAR_NGRAM_SCRIPTS = sorted((*UNSPACED_SCRIPTS, HANGUL))
# Maximum length of a learned character n-gram. Longer expressions are matched through their overlapping n-grams.
_MAX_NGRAM_CHARS = 4
# An n-gram is a fragment if an n-gram one character longer accounts for this share of its toxic occurrences.
_FRAGMENT_SHARE = 0.8
# Misspelling prior: each additional edit scales the expected toxic count by this factor. Observed counts add to it.
_MISSPELLING_RATE = 0.1
# A word found mostly in clean documents, and in at least this many, is never treated as a misspelling of a term.
_COMMON_WORD_MIN_DOCS = 3
_GROUP_COLUMNS = ["group", "toxic_members", "clean_members"]
_COUNTS_SCHEMA = (
    "group long, toxic_members long, clean_members long, toxic long, clean long"
)


def tokenize_for_lexicon(texts: pa.Array) -> Words:
    """Split texts into the tokens that match positions refer to: words, or single characters in n-gram scripts."""
    return split_unspaced(tokenize_alphanumeric(texts), _CHAR_NGRAM_SCRIPTS)


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms and their match weights, indexed as ``weights[term, edits]``.

    ``everyday`` holds the hashes of common words excluded from fuzzy matching. ``ambiguous`` holds the terms that
    also match clean texts.
    """

    terms: Sequence[str]
    weights: np.ndarray
    everyday: np.ndarray
    ambiguous: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Sequence[str], everyday: Sequence[str] = ()) -> "Lexicon":
        """Build a lexicon from a list of lowercase terms, giving every match the maximum weight."""
        hashes = tokenize_alphanumeric(pa.array(everyday, pa.string())).hashes
        return cls(terms, np.full((len(terms), MAX_EDITS + 1), np.inf), hashes)


class TermFinder:
    """Finds exact and fuzzy matches of a lexicon's terms using a trie."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._trie = LexiconTrie(lexicon.terms)
        max_term_tokens = tokenize_for_lexicon(
            pa.array(lexicon.terms, pa.string())
        ).counts.max(initial=1)
        self._longest_run = max_term_tokens + MAX_EDITS * (
            max_term_tokens > _MAX_NGRAM_CHARS
        )

    def find(self, words: Words) -> tuple[Matches, np.ndarray]:
        """Return the matches in text order, positioned at their first token, and their exclusive end indices."""
        spans = with_character_ngrams(words, _CHAR_NGRAM_SCRIPTS, self._longest_run)
        matches = self._trie.find(spans)
        is_valid = (matches.edits == 0) | ~np.isin(
            spans.hashes[matches.words], self.lexicon.everyday
        )
        offsets = spans.starts[matches.words[is_valid]]
        lengths = spans.lengths[matches.words[is_valid]]
        start_indices, end_indices = np.searchsorted(
            words.starts, [offsets, offsets + lengths]
        )
        return (
            Matches(start_indices, matches.terms[is_valid], matches.edits[is_valid]),
            end_indices,
        )


def group_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample and add each example's near-duplicate ``group`` and its member counts by label.

    Examples without a near-duplicate get group 0 and member counts of 0.
    """
    deduplicated = save(
        first_per_key(
            sample.withColumn("digest", sha2("text", 256)),
            ["digest", "label"],
            ["doc_id"],
        )
    )
    tokenized = with_arrow_column(
        deduplicated, "text", "string", _to_space_separated, "text"
    )
    components = (
        JaccardJoin().components(save(tokenized)).select("doc_id", "component_id")
    )
    labelled = deduplicated.select("doc_id", "label").join(components, "doc_id")
    groups = labelled.groupBy("component_id").agg(
        expr("count_if(label = 1) AS toxic_members"),
        expr("count_if(label = 0) AS clean_members"),
    )
    members = components.join(
        broadcast(groups.where("toxic_members + clean_members > 1")), "component_id"
    )
    grouped = deduplicated.join(
        broadcast(save(members.withColumnRenamed("component_id", "group"))),
        "doc_id",
        "left",
    )
    return grouped.drop("digest").fillna(0, _GROUP_COLUMNS)


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the terms significantly associated with toxic labels from the output of ``group_near_duplicates``.

    The significance threshold grows with the vocabulary size to correct for multiple testing. A term's misspellings
    may contribute up to half of the required evidence.
    """
    vocabulary = save(
        _aggregate_label_counts(
            map_batches(examples, _count_words, f"{_COUNTS_SCHEMA}, word string"),
            "word",
        )
    )
    toxic_total, clean_total, n_recurring = vocabulary.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
    ).first()
    if not toxic_total or not clean_total:
        return Lexicon.of([])
    # Long documents contain more words by chance, so the base rate uses word counts rather than document counts.
    base_rate = round(toxic_total / (toxic_total + clean_total), 12)
    min_llr = math.log(n_recurring + 2)
    n_toxic_docs, n_clean_docs = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    # Filter out boilerplate: it is equally frequent in both classes, even if only the clean texts are near-duplicates.
    overrepresented = vocabulary.where(
        f"toxic > clean AND toxic_texts / {n_toxic_docs} > 2 * clean_texts / {n_clean_docs}"
    )
    candidates = map_batches(
        overrepresented,
        partial(_filter_significant_words, base_rate, min_llr / 2),
        overrepresented.schema.toDDL(),
    )
    terms = _drop_fragments(dict(candidates.select("word", "toxic").collect()))

    common_words = vocabulary.where(
        f"clean >= {_COMMON_WORD_MIN_DOCS} AND clean > toxic"
    ).select("word")
    fuzzy_matches = map_batches(
        common_words, partial(_filter_fuzzy_matches, LexiconTrie(terms)), "word string"
    )
    candidate_lexicon = Lexicon.of(terms, fuzzy_matches.toArrow()["word"].to_pylist())

    match_counts = map_batches(
        examples,
        partial(_count_matches, TermFinder(candidate_lexicon)),
        f"{_COUNTS_SCHEMA}, match long",
    )
    doc_counts = np.zeros((2, len(terms), MAX_EDITS + 1))
    for row in _aggregate_label_counts(match_counts, "match").collect():
        doc_counts[:, *divmod(row.match, MAX_EDITS + 1)] = row.clean, row.toxic
    is_significant = (
        _log_likelihood_ratio(*doc_counts.cumsum(axis=2), base_rate).max(axis=1)
        >= min_llr
    )
    weights = _match_weights(*doc_counts[:, is_significant], base_rate)
    terms = list(compress(terms, is_significant))
    is_ambiguous = (doc_counts[0, is_significant] * weights).any(axis=1)
    return Lexicon(
        terms,
        weights,
        candidate_lexicon.everyday,
        frozenset(compress(terms, is_ambiguous)),
    )


def _aggregate_label_counts(counts: DataFrame, feature_col: str) -> DataFrame:
    """Aggregate each feature's weighted (``toxic``, ``clean``) and raw (``*_texts``) document counts.

    A near-duplicate group counts as a single example if at least half of its members of each label have the feature.
    """
    groups = counts.groupBy(feature_col, *_GROUP_COLUMNS).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    is_shared = "toxic_members + clean_members > 0 AND 2 * toxic >= toxic_members AND 2 * clean >= clean_members"
    labels = ("toxic", "clean")
    return groups.groupBy(feature_col).agg(
        *(
            expr(
                f"round(sum({label} / if({is_shared}, toxic + clean, 1)), 9) AS {label}"
            )
            for label in labels
        ),
        *(F.sum(label).alias(f"{label}_texts") for label in labels),
    )


def _log_likelihood_ratio(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, chance: float
) -> np.ndarray:
    """Compute the log-likelihood ratio against the toxic base rate ``chance``.

    The result is 0 unless the observed toxic share exceeds both 0.5 and the base rate.
    """
    totals = np.maximum(clean_counts + toxic_counts, 1)
    toxic_llr = toxic_counts * np.log(
        np.maximum(toxic_counts, 1e-9) / (totals * chance)
    )
    clean_llr = clean_counts * np.log(
        np.maximum(clean_counts, 1e-9) / (totals * (1 - chance))
    )
    return np.where(
        toxic_counts > np.maximum(clean_counts, totals * chance),
        toxic_llr + clean_llr,
        0,
    )


def _filter_significant_words(
    chance: float, least: float, words: pa.RecordBatch
) -> pa.RecordBatch:
    return words.filter(
        _log_likelihood_ratio(
            words["clean"].to_numpy(), words["toxic"].to_numpy(), chance
        )
        >= least
    )


def _drop_fragments(toxic_counts: dict[str, float]) -> list[str]:
    lengths = tokenize_for_lexicon(pa.array(list(toxic_counts), pa.string())).counts
    ngrams = (
        term for term, length in zip(toxic_counts, lengths, strict=True) if length > 1
    )
    substrings = (
        (part, toxic_counts[ngram])
        for ngram in ngrams
        for part in (ngram[1:], ngram[:-1])
    )
    fragments = {
        part
        for part, count in substrings
        if count >= _FRAGMENT_SHARE * toxic_counts.get(part, 0)
    }
    return sorted(toxic_counts.keys() - fragments)


def _filter_fuzzy_matches(trie: LexiconTrie, words: pa.RecordBatch) -> pa.RecordBatch:
    return words.take(np.unique(trie.match(words["word"]).words))


def _match_weights(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, chance: float
) -> np.ndarray:
    """Compute the smoothed toxic-to-clean log ratio for each term and edit distance, in nats, floored at 0."""
    pseudocounts = toxic_counts[:, :1] * np.append(
        0, _MISSPELLING_RATE ** np.arange(1, MAX_EDITS + 1)
    )
    ratios = (
        (toxic_counts + pseudocounts) / chance / ((clean_counts + 0.5) / (1 - chance))
    )
    return np.log(np.maximum(ratios, 1))


def _to_space_separated(texts: pa.Array) -> pa.Array:
    words = tokenize_for_lexicon(texts)
    return pc.binary_join(
        build_list_array(words.spelled(np.arange(len(words.starts))), words.bounds), " "
    )


def _count_words(examples: pa.RecordBatch) -> pa.RecordBatch:
    spans = with_character_ngrams(
        tokenize_for_lexicon(examples["text"]), _CHAR_NGRAM_SCRIPTS, _MAX_NGRAM_CHARS
    )
    counts, first_indices = _count_features(examples, spans.owners, spans.hashes)
    return counts.append_column("word", spans.spelled(first_indices))


def _count_matches(finder: TermFinder, examples: pa.RecordBatch) -> pa.RecordBatch:
    """Count examples by term and edit distance, using each example's closest match to the term."""
    words = tokenize_for_lexicon(examples["text"])
    matches, _ = finder.find(words)
    hits = pd.DataFrame(
        {
            "text": words.owners[matches.words],
            "term": matches.terms,
            "edits": matches.edits,
        }
    )
    closest = hits.groupby(["text", "term"], as_index=False).min()
    match_keys = (closest.term * (MAX_EDITS + 1) + closest.edits).to_numpy()
    counts, first_indices = _count_features(
        examples, closest.text.to_numpy(), match_keys
    )
    return counts.append_column("match", pa.array(match_keys[first_indices]))


def _count_features(
    examples: pa.RecordBatch, texts: np.ndarray, features: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the document counts by label and the index of the first occurrence, for each group and feature."""
    occurrences = (
        pd.DataFrame({"feature": features, "text": texts})
        .drop_duplicates()
        .reset_index()
    )
    occurrences["toxic"] = (
        examples["label"].to_numpy().astype(np.int64)[occurrences.text]
    )
    occurrences["group"] = (
        examples.select(_GROUP_COLUMNS)
        .to_pandas()
        .groupby(_GROUP_COLUMNS)
        .ngroup()
        .to_numpy()[occurrences.text]
    )
    by_feature = occurrences.groupby(["feature", "group"], sort=False)
    stats = by_feature.agg(
        at=("index", "first"), toxic=("toxic", "sum"), seen=("toxic", "size")
    )
    first_indices, toxic_counts, totals = (
        stats[name].to_numpy() for name in ("at", "toxic", "seen")
    )
    groups = {
        name: examples[name].take(texts[first_indices]) for name in _GROUP_COLUMNS
    }
    return (
        pa.record_batch(
            groups | {"toxic": toxic_counts, "clean": totals - toxic_counts}
        ),
        first_indices,
    )
