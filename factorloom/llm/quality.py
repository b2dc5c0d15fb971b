"""Score document quality with a sparse rule ensemble over text statistics.

The text is the only input. NULL is treated as empty text and scored normally. Rows are scored independently,
regardless of id, and other columns are never modified. Empty input returns no rows. A worker needs memory of
about 20x the longest text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from factorloom.llm.fitting import sample_labelled_docs
from factorloom.llm.rule_ensemble import RuleEnsemble
from factorloom.llm.text_statistics import STATISTICS, with_statistics
from factorloom.scratch import scratch_scope

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a model to ``labels.quality`` on at most ``max_examples`` documents. With no examples, all scores are 0.5."""
    with scratch_scope():
        sample = with_statistics(
            sample_labelled_docs(docs, labels, "quality", max_examples), "text"
        )
        examples = (
            sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
        )
    return RuleEnsemble.fit(
        {name: examples[name].to_numpy() for name in STATISTICS},
        examples["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``statistics`` and ``score`` (probability of good quality), without a shuffle."""
    docs_with_stats = with_statistics(docs.select("doc_id", "text"), "text")
    return docs_with_stats.select(
        "doc_id", "statistics", model.score(col("statistics")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``."""
    docs_with_stats = with_statistics(docs.select(struct("*").alias("row")), "row.text")
    return docs_with_stats.filter(model.score(col("statistics")) >= min_score).select(
        "row.*"
    )
