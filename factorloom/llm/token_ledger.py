"""Incrementally maintained token totals for a changing corpus."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    expr,
    lit,
    shiftright,
)

from factorloom.llm.frames import map_partitions, valid_utf8_text, save, union
from factorloom.llm.token_counters import TokenCounter
from factorloom.operators.ranking import first_per_key
from factorloom.scratch import scratch_scope, create_small_df
from factorloom.sources.files import Location
from factorloom.stores.versioned import VersionedTable

DIMENSIONS = ["tokenizer", "source", "lang"]
MEASURES = ["n_docs", "n_tokens", "n_bytes"]

_ENTRIES_SCHEMA = """doc_id long, tokenizer string, source string, lang string, n_docs long, n_tokens long, n_bytes long,
    batch long"""
# Rows with a NULL doc_id form the totals partition, which every batch overwrites. All other rows form the journal.
_PARTITION = "int(doc_id IS NOT NULL)"
_TOTALS = ["part=0"]
_JOURNAL = ["part=1"]
# Approximate limit on the number of doc_id range predicates pushed down to the journal scan.
_ID_RANGES = 128


class TokenLedger:
    """Additive totals by tokenizer version, source and language, stored in ``folder`` with a per-document journal.

    An insert adds a document's counts, a delete subtracts them, and an update does both. Each batch tokenizes only
    its own texts and reads only the journal ranges covering its ids. The journal, totals and batch id are committed
    atomically, so applying a batch is idempotent: an interrupted or redelivered batch can safely be retried.

    Batches may arrive out of order; the totals are the same as if they were applied in ascending id order. To support
    this, the journal stores every document version with its batch id, and every delete as a tombstone (an entry with
    a NULL tokenizer).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = VersionedTable(
            Location(spark, folder), _PARTITION, gather=False, order=["doc_id"]
        )

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` for each non-empty combination of ``DIMENSIONS``. NULL is a valid dimension value."""
        return self._read(_TOTALS).select(*DIMENSIONS, *MEASURES)

    def document_counts(self) -> DataFrame:
        """Return the current counts for each non-NULL ``doc_id`` and each tokenizer version that has processed it."""
        flagged = self._read(_JOURNAL).withColumn("current", expr(_is_current("true")))
        return flagged.filter("current").select("doc_id", *DIMENSIONS, *MEASURES)

    def has_applied(self, batch_id: int) -> bool:
        return any(
            start <= batch_id <= end
            for start, end in self._table.notes.get("batches", ())
        )

    def apply(
        self,
        batch_id: int,
        tokenizers: Mapping[str, TokenCounter],
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of changes and return True, or return False if ``batch_id`` was already applied.

        ``upserts`` has ``doc_id``, ``text``, ``source`` and ``lang``, and replaces those documents' counts for the
        given tokenizer versions. ``deletes`` has ``doc_id``, applies to all versions, and overrides an upsert.

        A NULL text counts as a document with zero tokens, and empty inputs leave the counts unchanged. Upserts are
        deduplicated by id, preferring the longest text, then the most tokens, then the first by source and language.
        A row with a NULL id is always inserted as a new document and cannot be updated. Other columns are ignored.
        Each text is tokenized in one piece, which needs roughly 50 times its size in worker memory.
        """
        if self.has_applied(batch_id):
            return False
        with scratch_scope():
            empty_df = self._read([]).drop("batch")
            upsert_entries = (
                empty_df if upserts is None else _build_entries(upserts, tokenizers)
            )
            tombstones = (
                (empty_df if deletes is None else deletes)
                .select(col("doc_id").cast("long"))
                .dropna()
                .distinct()
            )
            changes = empty_df.unionByName(upsert_entries).unionByName(
                tombstones, allowMissingColumns=True
            )
            changes = save(changes.withColumn("batch", lit(batch_id).cast("long")))
            entries = changes.filter("doc_id IS NOT NULL")

            history = self.journal_around(entries).join(
                entries.select("doc_id"), "doc_id", "left_semi"
            )
            sign = expr(
                f"int({_is_current('true')}) - int({_is_current(f'batch != {batch_id}')})"
            )
            signed = history.unionByName(entries).withColumn("sign", sign)
            deltas = signed.withColumns(
                {name: col(name) * col("sign") for name in MEASURES}
            ).drop("sign")
            totals = _net_totals(
                union([self._read(_TOTALS), changes.filter("doc_id IS NULL"), deltas])
            )
            output_df = entries.repartitionByRange("doc_id").unionByName(
                totals, allowMissingColumns=True
            )
            self._table.compact()
            self._table.commit(
                output_df,
                _TOTALS,
                batches=_add_to_ranges(self._table.notes.get("batches", []), batch_id),
            )
        return True

    def journal_around(self, ids: DataFrame) -> DataFrame:
        """Read the journal entries in a few narrow ``doc_id`` ranges covering ``ids``, skipping other data pages."""
        shifts = range(0, 64, 3)
        bucket_counts = ids.select(
            *(
                approx_count_distinct(shiftright("doc_id", shift), 0.2)
                for shift in shifts
            )
        ).first()
        shift = next(
            shift
            for shift, count in zip(shifts, bucket_counts, strict=True)
            if count <= _ID_RANGES
        )
        id_ranges = (
            ids.groupBy(shiftright("doc_id", shift))
            .agg(F.min("doc_id"), F.max("doc_id"))
            .dropna()
            .collect()
        )
        predicate = " OR ".join(
            f"doc_id >= {min_id} AND doc_id <= {max_id}"
            for _, min_id, max_id in id_ranges
        )
        return self._read(_JOURNAL).filter(predicate or "false")

    def _read(self, partitions: list[str]) -> DataFrame:
        return (
            self._table.read(partitions)
            if self._table.exists
            else create_small_df(self._spark, [], _ENTRIES_SCHEMA)
        )


def _build_entries(
    docs: DataFrame, tokenizers: Mapping[str, TokenCounter]
) -> DataFrame:
    """Build one entry per ``doc_id`` and tokenizer. Rows with a NULL id are aggregated by ``DIMENSIONS`` instead."""
    metadata_cols = [
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
    ]
    texts = docs.select(*metadata_cols, valid_utf8_text()).fillna("", "text")
    texts = texts.selectExpr(
        "*", "1L AS n_docs", "bigint(octet_length(text)) AS n_bytes"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, tokenizer string, n_tokens long"
    entries = save(
        map_partitions(texts, partial(_count_tokens, dict(tokenizers)), schema)
    )
    longest_first = [desc("n_bytes"), desc("n_tokens"), "source", "lang"]
    deduplicated = first_per_key(
        entries.filter("doc_id IS NOT NULL"), ["doc_id", "tokenizer"], longest_first
    )
    return deduplicated.unionByName(
        _net_totals(entries.filter("doc_id IS NULL")), allowMissingColumns=True
    )


def _count_tokens(
    tokenizers: Mapping[str, TokenCounter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = {}
    for batch in batches:
        counters = counters or {
            version: counter.load() for version, counter in tokenizers.items()
        }
        texts = batch["text"].to_pylist()
        for version, count_fn in counters.items():
            metadata = batch.drop_columns("text").append_column(
                "tokenizer", pa.repeat(version, len(texts))
            )
            yield metadata.append_column(
                "n_tokens", pa.array(map(count_fn, texts), pa.int64())
            )


def _is_current(predicate: str) -> str:
    """Build a SQL condition for whether an entry is current, considering only the entries matching ``predicate``."""
    latest_batch = (
        f"max(if({predicate}, batch, NULL)) OVER (PARTITION BY doc_id, tokenizer)"
    )
    tombstone_batch = f"max(if({predicate} AND tokenizer IS NULL, batch, NULL)) OVER (PARTITION BY doc_id)"
    return f"coalesce(batch > {tombstone_batch}, true) AND batch <=> {latest_batch} AND tokenizer IS NOT NULL"


def _net_totals(entries: DataFrame) -> DataFrame:
    """Sum the ``MEASURES`` by ``DIMENSIONS`` and drop groups whose measures all net to zero."""
    sums = entries.groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


def _add_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add ``batch_id`` to a set stored as inclusive ranges, merging consecutive ids to keep it compact."""
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [batch_id, batch_id]]):
        if merged and start == merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
