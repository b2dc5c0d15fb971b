"""Score documents for toxicity using a learned lexicon with fuzzy matching and context weighting.

The lexicon contains terms that are significantly overrepresented in toxic documents. Each term has one weight per
edit distance, so a term that closely resembles common words counts only on an exact match. A window's evidence is
the sum of its match weights, each scaled by its context. Sliding windows double in width from a few hundred words
up to the whole text, and a logistic regression converts the top-scoring window's evidence into a probability.

A long text has many windows in which ambiguous terms can co-occur by chance, while a short text has less than one.
To correct for length, the log of the window count is subtracted from the evidence, capped at the contribution of
the ambiguous terms. An unambiguously abusive passage is therefore never diluted by surrounding text, while a passage
of ambiguous terms needs one more nat of evidence each time the text length grows by a factor of e.

The score depends only on the text. NULL is treated as an empty text with no evidence, and an empty input returns no
rows. Rows are scored independently regardless of id, and other columns are ignored. Ties between windows go to the
narrowest, then the earliest. A worker needs roughly 20 times the size of the longest text in memory.
"""

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from factorloom.llm.arrays import build_struct_lists
from factorloom.llm.fitting import fit_logistic, sample_labelled_docs, sigmoid_column
from factorloom.llm.frames import valid_utf8_text, with_arrow_column
from factorloom.llm.toxic_context import context_scores
from factorloom.llm.toxic_terms import (
    Lexicon,
    TermFinder,
    group_near_duplicates,
    learn_lexicon,
    tokenize_for_lexicon,
)
from factorloom.scratch import scratch_scope

_MATCHES_TYPE = "struct<hits: array<struct<term: string, uses: long, abuse: double>>, chance: double>"
_EVIDENCE_EXPR = (
    "log1p(aggregate(hits, -chance, (total, hit) -> total + hit.abuse) / 4)"
)
# A near-duplicate group whose members all have the same label gets a total sample weight of 1.
_SAMPLE_WEIGHT_EXPR = "if(toxic_members * clean_members > 0, 1D, 1 / greatest(toxic_members + clean_members, 1))"
# Cap on a match's weight in nats, so high-confidence terms count equally regardless of their training frequency.
_MAX_WEIGHT = 5.0
# Base window width. Wider windows contain proportionally more chance matches, so their match weights are penalized.
_TYPICAL_WINDOW_WORDS = 300
# Lower bound on text length in the length correction, so a lone ambiguous word isn't scored as clearly toxic.
_MIN_WINDOW_WORDS = 30


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_examples`` documents, the only limit on examples or terms.

    The regression scores a single window. Toxic documents use their top-scoring window, since it accounts for the
    label. Clean documents use the whole text, since the label applies to all of it and the top window would overstate
    the evidence typical of clean text. With no labelled documents, every score is 0.5. Warns if there are toxic
    examples but no terms are learned.
    """
    with scratch_scope():
        sample = group_near_duplicates(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
        )
        lexicon = learn_lexicon(sample)
        toxic_df = with_lexicon_hits(sample.where("label = 1"), lexicon)
        clean_df = with_lexicon_hits(sample.where("label = 0"), lexicon, sliding=False)
        examples = (
            toxic_df.union(clean_df)
            .selectExpr("doc_id", "label", _EVIDENCE_EXPR, _SAMPLE_WEIGHT_EXPR)
            .toArrow()
            .sort_by("doc_id")
        )
    _, targets, evidence, sample_weights = (
        column.to_numpy() for column in examples.columns
    )
    if targets.any() and not lexicon.terms:
        warnings.warn(
            "No term sets the toxic examples apart, so all texts will score alike",
            stacklevel=2,
        )
    intercept, (slope,) = fit_logistic(
        evidence[:, None],
        targets,
        lasso=0,
        ridge=0.03,
        counts=sample_weights,
        max_steps=2000,
    )
    return ToxicityModel(lexicon, intercept, float(slope))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` with the underlying ``hits`` and ``chance``, without a shuffle."""
    score = sigmoid_column(model.intercept + model.slope * expr(_EVIDENCE_EXPR))
    hits_df = with_lexicon_hits(docs.select("doc_id", valid_utf8_text()), model.lexicon)
    return hits_df.select("doc_id", score.alias("score"), "hits", "chance")


def with_lexicon_hits(
    docs: DataFrame, lexicon: Lexicon, sliding: bool = True
) -> DataFrame:
    """Add or replace the ``hits`` and ``chance`` columns.

    ``hits`` lists each ``term`` matched anywhere in the text, its occurrence count (``uses``) and its contribution
    to the top-scoring window's evidence in nats (``abuse``). If ``sliding`` is False, the whole text is one window.
    ``chance`` is the length correction: the evidence attributable to text length, which is negative for short texts.
    """
    hits_df = with_arrow_column(
        docs,
        "hits",
        _MATCHES_TYPE,
        partial(_find_lexicon_hits, TermFinder(lexicon), sliding),
        "text",
    )
    return hits_df.withColumns({"hits": col("hits.hits"), "chance": col("hits.chance")})


def _find_lexicon_hits(finder: TermFinder, sliding: bool, texts: pa.Array) -> pa.Array:
    words = tokenize_for_lexicon(texts)
    lexicon = finder.lexicon
    matches, ends = finder.find(words)
    text_indices = np.searchsorted(words.bounds, matches.words, "right") - 1
    weights = lexicon.weights[matches.terms, matches.edits]
    hits = pd.DataFrame(
        {
            "text": text_indices,
            "word": matches.words,
            "end": ends,
            "term": matches.terms,
            "weight": weights,
        }
    )
    hits = hits.assign(
        place=matches.words - words.bounds[text_indices],
        length=words.counts[text_indices],
    )[weights > 0]
    # Overlapping matches belong to the same expression, so keep only the one with the highest weight.
    hits = hits.assign(
        expression=(hits.word >= hits.end.cummax().shift(fill_value=0)).cumsum()
    )
    hits = hits.sort_values("weight", ascending=False, kind="stable").drop_duplicates(
        "expression"
    )
    hits["context"] = context_scores(words, hits.word.to_numpy())
    hits["abuse"] = _hit_weights_in_top_windows(
        hits, _TYPICAL_WINDOW_WORDS if sliding else len(words.hashes), len(texts)
    )
    term_stats = (
        hits.groupby(["text", "term"]).abuse.agg(["size", "count", "sum"]).reset_index()
    )
    fields = {
        "term": pa.array(lexicon.terms, pa.string()).take(
            term_stats["term"].to_numpy()
        ),
        "uses": term_stats["size"].to_numpy(),
        "abuse": _dampen_repeated_terms(
            term_stats["sum"], term_stats["count"]
        ).to_numpy(),
    }
    is_ambiguous = np.array([term in lexicon.ambiguous for term in lexicon.terms], bool)
    is_low_confidence = (is_ambiguous & (lexicon.weights[:, 0] < _MAX_WEIGHT))[
        term_stats["term"]
    ]
    max_correction = np.bincount(
        term_stats["text"], fields["abuse"] * is_low_confidence, len(texts)
    )
    length_correction = np.log(
        np.maximum(words.counts, _MIN_WINDOW_WORDS) / _TYPICAL_WINDOW_WORDS
    ).clip(-max_correction, max_correction)
    return pa.StructArray.from_arrays(
        [build_struct_lists(term_stats["text"], len(texts), fields), length_correction],
        ["hits", "chance"],
    )


def _dampen_repeated_terms(total_weights: pd.Series, counts: pd.Series) -> pd.Series:
    """Scale term weights sublinearly, since repeating one term is weaker evidence than using several distinct ones."""
    return total_weights / np.sqrt(np.maximum(counts, 1))


def _hit_weights_in_top_windows(
    hits: pd.DataFrame, width: int, texts: int
) -> pd.Series:
    """Return each hit's weight in its text's top window of ``width`` or more words, or NaN if it doesn't contribute."""
    weights = pd.Series(np.nan, hits.index)
    max_evidence = np.zeros(texts)
    text_indices = hits.text.to_numpy()
    while len(hits):
        width_penalty = np.log(
            np.maximum(np.minimum(hits.length, width) / _TYPICAL_WINDOW_WORDS, 1)
        )
        hits = hits.assign(
            abuse=np.minimum(hits.weight - width_penalty, _MAX_WEIGHT) * hits.context
        )
        hits = hits[hits.abuse > 0]
        evidence, starts = _find_top_windows(hits, width, texts)
        improved = evidence > max_evidence
        window_hits = hits[
            improved[hits.text] & (hits.place - starts[hits.text]).between(0, width - 1)
        ]
        weights[improved[text_indices]] = np.nan
        weights.loc[window_hits.index] = window_hits.abuse
        hits = hits[hits.length > width]
        max_evidence = np.maximum(max_evidence, evidence)
        width = 2 * width
    return weights


def _find_top_windows(
    hits: pd.DataFrame, width: int, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the evidence and start position of each text's top-scoring window of ``width`` words.

    A sliding window's evidence changes only when a hit enters or leaves it, so only those positions are evaluated.
    """
    enter_events = hits.assign(start=np.maximum(hits.place - width + 1, 0), uses=1)
    exit_events = hits.assign(start=hits.place + 1, uses=-1, abuse=-hits.abuse)[
        hits.place + width < hits.length
    ]
    events = pd.concat([enter_events, exit_events]).sort_values(
        ["text", "start", "place"], ignore_index=True
    )
    cumulative = events.groupby(["text", "term"])[["abuse", "uses"]].cumsum()
    deltas = _dampen_repeated_terms(
        cumulative.abuse, cumulative.uses
    ) - _dampen_repeated_terms(
        cumulative.abuse - events.abuse, cumulative.uses - events.uses
    )
    events["evidence"] = deltas.groupby(events.text).cumsum().round(9)
    windows = events.drop_duplicates(["text", "start"], keep="last")
    top_windows = windows.loc[windows.groupby("text").evidence.idxmax()]
    evidence = np.zeros(texts)
    starts = np.zeros(texts, np.int64)
    evidence[top_windows.text], starts[top_windows.text] = (
        top_windows.evidence,
        top_windows.start,
    )
    return evidence, starts
