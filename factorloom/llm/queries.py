"""Queries that apply the corpus operators to the tables in a directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from factorloom.llm.collocations import PhraseMining, top_collocations
from factorloom.llm.decontamination import Decontamination
from factorloom.llm.digests import with_hashed_field, with_round_trip
from factorloom.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from factorloom.llm.jaccard_join import JaccardJoin
from factorloom.llm.mixing import Mixture, cyclic_weights
from factorloom.llm.page_outcomes import JunkPageDetector
from factorloom.llm.pieces import PieceModel, encode_pieces
from factorloom.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from factorloom.llm.substring_dedup import remove_repeats
from factorloom.llm.token_alignment import TokenAlignment, with_pair_support
from factorloom.llm.toxicity import fit_toxicity, score_toxicity
from factorloom.llm.url_filter import UrlFilter, UrlRule
from factorloom.llm.vocabularies import ByteLevelBpe, resolve_vocabulary_path
from factorloom.sources.files import Location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
TRAINING_MIX = Mixture(cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# A Parquet file of up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), CollisionSearch(threshold=0.9)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _with_prediction(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _with_prediction(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's URL rules, falling back to its host's junk page rate."""
    return UrlFilter(URL_RULES).judge(
        read_table(spark, data_dir, "pages"), JunkPageDetector().outcome()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return TRAINING_MIX.allocate(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count, and closest item with its word edit distance.

    Ties are broken by the lowest item id. Very short items and partial matches are counted separately.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontamination().report(docs, benchmark)
    closest = "array_min(transform(leaks, leak -> struct(leak.edits, leak.item_id)))"
    return report.selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        f"{closest}.item_id AS item_id",
        f"{closest}.edits AS edits",
        "size(tiny_leaks) AS n_tiny_items",
        "size(partial_copies) AS n_partial_items",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    miner = PhraseMining(min_count=100, max_words=5)
    return top_collocations(
        miner.collocations(_read_repartitioned_documents(spark, data_dir)),
        per_lang=2000,
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus support of its token pairs."""
    byte_level = ByteLevelBpe.read(
        resolve_vocabulary_path(BYTE_VOCABULARY, vocab_dir), prefix=" "
    )
    alignment = TokenAlignment(
        byte_level,
        PieceModel.read(resolve_vocabulary_path(PIECE_VOCABULARY, vocab_dir)),
        "end",
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = alignment.align(
        _read_repartitioned_documents(spark, data_dir),
        [*count_cols, "pairs", "notation"],
    )
    hashed = with_hashed_field(aligned, "alignment", "notation").select(
        "doc_id", "alignment.*"
    )
    return with_pair_support(hashed, "pairs").selectExpr(
        "doc_id",
        *count_cols,
        "n_best",
        "count_sum",
        "if(n_groups = 0, '', notation) AS groups_sha256",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, digests of the ids and decoded text, and bytes spanned."""
    model = PieceModel.read(resolve_vocabulary_path(PIECE_VOCABULARY, vocab_dir))
    encoded = encode_pieces(_read_repartitioned_documents(spark, data_dir), model)
    return with_round_trip(encoded, model).select("doc_id", "round_trip.*")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a few small files.

    Intended for work that costs far more than the shuffle.
    """
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(docs.inputFiles())
    needs_repartition = (
        num_files < num_cores
        and Location(spark, f"{data_dir}/documents.parquet").size()
        <= num_files * _ROW_GROUP_BYTES
    )
    return docs.repartition(num_cores) if needs_repartition else docs


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
