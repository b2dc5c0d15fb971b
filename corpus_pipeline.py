"""Training corpus pipeline: quality filtering, document and substring deduplication, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and preserves the input columns
unless noted. Empty input produces empty output. Rows are identified by id and text, so NULL or duplicate ids are
allowed. Each text is loaded in full, so a worker needs memory of roughly 20 times the size of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from factorloom.llm.decontamination import Decontamination
from factorloom.llm.jaccard_join import JaccardJoin
from factorloom.llm.quality import fit_quality, filter_by_quality
from factorloom.llm.queries import TRAINING_MIX, read_table
from factorloom.llm.substring_dedup import without_repeats
from factorloom.scratch import scratch_scope


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and filter by them. Without labels, no documents are dropped.

    NULL text is scored as empty text, duplicate rows get the same result, and a score equal to the threshold passes.
    """
    return filter_by_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are reduced to one, and ties on id are broken by a hash of the text. NULL and blank texts never match.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and drop documents that become empty as a result.

    Every passage in a duplicate row counts as repeated. ``n_chars`` is added or overwritten with the remaining length.
    """
    return _with_char_count(without_repeats(docs, min_bytes=200))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of the item's words.

    NULL and empty texts are kept, duplicate rows get the same result, and an empty benchmark drops nothing.
    """
    return Decontamination().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight.

    Adds or overwrites ``epoch`` (the repetition index) and ``n_chars`` (the sampled text's length). NULL and blank
    texts are never sampled, a NULL source is treated as its own source, and duplicate rows count separately.
    """
    return _with_char_count(TRAINING_MIX.sample(docs))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
