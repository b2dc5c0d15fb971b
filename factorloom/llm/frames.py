"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from factorloom.llm.arrays import change_mask, runs
from factorloom.operators.groups import max_group_rows
from factorloom.scratch import materialize, create_small_df
from factorloom.session import configured

# Rows are keyed by id and content hash, so different texts stay distinct even with NULL or duplicate ids.
ROW_KEY = ["doc", "variant"]
# Replaces a NULL id and sorts after all real ids.
NULL_ID_SENTINEL = 2**63 - 1

# Java regex for a word: any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FILTER_WORDS, _FILTER_PROBES = 2**20, 3
_MAX_HOT_KEYS = 10_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def row_key(id_column: str = "doc_id", content_column: str = "text") -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    doc = coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL))
    return [doc.alias("doc"), xxhash64(content_column).alias("variant")]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with malformed UTF-8 replaced, for character-level processing."""
    return make_valid_utf8("text").alias("text")


def save(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame in the shared scratch directory and clean up its shuffle files."""
    with configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``ROW_KEY`` may be in ``keys`` and rows whose key is not.

    Only the former need to be shuffled for a join. Membership is tested with a fixed-size Bloom filter: too many
    keys raise the false-positive rate, but never cause false negatives.
    """
    word = f"pmod(xxhash64(doc, variant), {_FILTER_WORDS})"
    bits = " | ".join(
        f"shiftleft(1L, hash({probe}, doc, variant))" for probe in range(_FILTER_PROBES)
    )
    bloom = broadcast(
        keys.groupBy(expr(f"{word} AS word")).agg(expr(f"bit_or({bits}) AS bits"))
    )
    might_contain = expr(f"{word} = word AND ({bits}) & ~bits = 0")
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting skewed keys that have too many ``left`` rows for one task.

    Matching ``right`` rows are replicated for each salt value. ``left`` is read twice. Only the hottest keys are
    salted; any key beyond that cap accounts for less than ``1 / _MAX_HOT_KEYS`` of the rows.
    """
    spark, key = left.sparkSession, xxhash64(*keys)
    max_rows = max_group_rows(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = (
        left.groupBy(key)
        .count()
        .filter(col("count") > max_rows)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not sizes:
        return left.join(right, list(keys), how)
    salt_counts = [
        (key_hash, min(math.ceil(size / max_rows), num_partitions))
        for key_hash, size in sizes
    ]
    hot = broadcast(create_small_df(spark, salt_counts, "_hot long, _ways int"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot, key == col("_hot"), "left")
            .fillna(1, "_ways")
            .select(*df.columns, salt.alias("_salt"))
        )

    salted = add_salt(left, pmod(F.hash(*left.columns), "_ways"))
    return salted.join(
        add_salt(right, expr("explode(sequence(0, _ways - 1))")), [*keys, "_salt"], how
    ).drop("_salt")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    A worker's intermediate arrays are roughly twenty times the size of its input text.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def with_arrow_column(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    source: Column | str,
) -> DataFrame:
    """Add or replace a column of type ``return_type`` by applying ``func`` to Arrow batches of column ``source``."""

    def apply_func(values: pa.Array) -> pa.Array:
        return func(values)

    return _limit_arrow_batch_size(df).withColumn(
        name, arrow_udf(apply_func, return_type)(source)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    return _limit_arrow_batch_size(df).mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer: list[pa.RecordBatch] = []
    remaining_bytes = target_bytes
    for batch in batches:
        buffer.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes <= 0:
            yield pa.concat_batches(buffer)
            buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer keys. The caller must bound group size.

    Unlike ``applyInArrow``, this avoids a Python round trip per group, which matters with millions of tiny groups.
    """

    def align_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            if last_group_start := _group_runs(combined, keys)[0][-1]:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
        yield from pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_to_groups(batches):
            if results := list(func(batch)):
                yield pa.concat_batches(results)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def map_each_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_group_batches``, but call ``func`` once per group."""

    def apply_per_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            func(batch.slice(start, size))
            for start, size in zip(*_group_runs(batch, keys), strict=True)
        )

    return map_group_batches(df, keys, apply_per_group, schema)


def _group_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    return runs(
        np.logical_or.reduce([change_mask(batch[key].to_numpy()) for key in keys])
    )
