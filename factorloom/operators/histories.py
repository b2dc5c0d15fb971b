"""Partition symbol histories so that task size doesn't grow with the market.

Spark sizes a stage by its compressed shuffle data, capped at the session's shuffle partition count.
Windows then make each row many times wider, so with default partitioning their sorts exceed task memory and spill.
"""

import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from factorloom.sources.files import Location

TASK_BYTES_SETTING = "spark.factorloom.storedBytesPerHistoryTask"

# Task counts are multiples of this, so that a task's symbols all fall into one bucket of a per-symbol table.
SYMBOL_BUCKETS = 8
_MAX_SAMPLED_FILES = 32


def estimate_history_tasks(bars: DataFrame) -> int:
    """Estimate the required task count from the size of the input files. Return 0 if there are none."""
    spark = bars.sparkSession
    files = sorted(bars.inputFiles())
    if not files:
        return 0
    sizes = (
        Location(spark, unquote(file)).size()
        for file in files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    )
    return math.ceil(
        fmean(sizes)
        * len(files)
        / int(spark.conf.get(TASK_BYTES_SETTING, str(8 * 2**20)))
    )


def repartition_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition bars by symbol. Spark skips the shuffle if this function has already partitioned them."""
    n_partitions = _explicit_partition_count(bars)
    return (
        bars.repartition(n_partitions, "symbol")
        if n_partitions
        else bars.repartition("symbol")
    )


def copartition_with_bars(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Partition ``df`` to match ``repartition_by_symbol(bars)``, so that a join on symbol doesn't reshuffle the bars.

    When join sides are partitioned differently, Spark shuffles the one with fewer partitions, however wide it is.
    """
    n_partitions = _explicit_partition_count(bars)
    return df.repartition(n_partitions, "symbol") if n_partitions else df


def _explicit_partition_count(bars: DataFrame) -> int | None:
    """Return the partition count to request, or None if the input is small enough to let Spark decide."""
    n_tasks = estimate_history_tasks(bars)
    if n_tasks <= SYMBOL_BUCKETS:
        return None
    n_tasks = max(n_tasks, bars.sparkSession.sparkContext.defaultParallelism)
    return SYMBOL_BUCKETS * math.ceil(n_tasks / SYMBOL_BUCKETS)
