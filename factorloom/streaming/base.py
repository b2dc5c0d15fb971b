"""Shared infrastructure for streaming jobs: file sources, checkpoints and triggers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorloom.functions.dates import year_month, utc_date
from factorloom.operators.columns import with_sql
from factorloom.scratch import create_scratch_dir, pin, create_small_df
from factorloom.sources.files import Location
from factorloom.stores.versioned import KeyedTable, VersionedTable

MAX_FILES_PER_BATCH = 1000
_FILES_PER_REPLAYED_BATCH = 4


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, reading at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(archive: Location, schema: StructType, num_batches: int = 3) -> DataFrame:
    """Replay an archived Parquet table's rows unchanged as a stream, to rebuild a job's tables.

    Produces roughly ``num_batches`` micro-batches, or more if they would exceed the file limit. The archive
    is only copied into smaller files first if it has fewer than ``num_batches`` files.
    """
    spark = archive.spark
    df = spark.read.schema(schema).parquet(archive.path)
    folder = archive.path
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        folder = create_scratch_dir(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (num_batches * _FILES_PER_REPLAYED_BATCH)
        )
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        num_files = len(Location(spark, folder).names("part-*"))
    return read_parquet_stream(
        spark,
        folder,
        schema,
        min(math.ceil(num_files / num_batches), MAX_FILES_PER_BATCH),
    )


class StreamingJob(ABC):
    """Base class for jobs that update tables from a stream. The tables and checkpoint are stored under ``folder``.

    Spark redelivers a micro-batch if the job stops while publishing it. Every ``publish`` is
    idempotent, so a job resumes without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)

    @abstractmethod
    def publish(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        writer = stream.writeStream
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", (self.root / "checkpoint").path)
        return writer.foreachBatch(
            lambda batch, _: self.publish(self._in_own_session(batch))
        ).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _in_own_session(self, batch: DataFrame) -> DataFrame:
        """Rebind a micro-batch to the job's session, since Spark disables adaptive query execution in the stream's."""
        return create_small_df(self.root.spark, [], batch.schema).union(batch)


class WindowedJob(StreamingJob, ABC):
    """Base class for tumbling-window aggregations over fetch time that accept arbitrarily late events.

    Events are stored by month, and the windows affected by a micro-batch are recomputed from them. Executors
    therefore hold no state between batches, and reprocessing an event or batch is idempotent.
    """

    # The key columns of a result row, including ``window_column``, which holds the window start.
    keys: tuple[str, ...]
    window_column: str
    window_seconds: int
    # SQL aggregate expressions over the events, where ``fetched`` is the fetch time in microseconds.
    aggregates: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month_partition_expr = year_month(utc_date(self.window_column))
        self.events = VersionedTable(
            self.root / "events", month_partition_expr, order=["fetched"]
        )
        self.windows = KeyedTable(
            self.root / "windows", month_partition_expr, self.keys
        )

    @staticmethod
    @abstractmethod
    def events_of(batch: DataFrame) -> DataFrame:
        """Return the events to aggregate, with an ID, ``fetched_at`` and only the other columns the aggregates need."""

    @classmethod
    def windows_of(cls, df: DataFrame) -> DataFrame:
        """Compute the job's window aggregates for ``df`` in batch mode, without writing anything."""
        return cls._aggregated(cls._placed_events(df))

    def publish(self, batch: DataFrame) -> None:
        events = pin(self._placed_events(batch))
        window_micros = self.window_seconds * 10**6
        min_fetched, max_fetched = events.selectExpr(
            "nvl(min(fetched), 0)", "nvl(max(fetched), 0)"
        ).first()
        affected_months = self.events.append(events)
        candidate_events = self.events.read(affected_months).filter(
            col("fetched").between(
                min_fetched - window_micros, max_fetched + window_micros
            )
        )
        window_events = candidate_events.join(
            events.select(*self.keys).distinct(), list(self.keys), "left_semi"
        ).distinct()
        self.windows.upsert(self._aggregated(window_events))

    @classmethod
    def _placed_events(cls, df: DataFrame) -> DataFrame:
        events = cls.events_of(df).selectExpr(
            "* EXCEPT (fetched_at)", "unix_micros(fetched_at) AS fetched"
        )
        window_start_expr = (
            f"timestamp_micros(fetched - pmod(fetched, {cls.window_seconds * 10**6}))"
        )
        return with_sql(events, {cls.window_column: window_start_expr}).distinct()

    @classmethod
    def _aggregated(cls, events: DataFrame) -> DataFrame:
        return events.groupBy(*cls.keys).agg(
            *(expr(f"{sql} AS {name}") for name, sql in cls.aggregates.items())
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("revision")
