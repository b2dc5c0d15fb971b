"""Streaming jobs that process broker API responses."""

from functools import cached_property

from pyspark.sql import DataFrame

from factorloom.operators.candles import (
    classify_responses,
    decode_candles,
    distinct_responses,
)
from factorloom.operators.columns import with_sql
from factorloom.scratch import materialize, scratch_scope
from factorloom.stores.versioned import VersionedTable
from factorloom.streaming.base import StreamingJob, WindowedJob

_RUN_DATE_PARTITION_EXPR = "unix_date(run_date)"


class CandleIngest(StreamingJob):
    """Idempotently appends candles from valid responses and quarantines failed responses.

    Responses are deduplicated against the target tables. A redelivered response has the same run
    date, so only the IDs in that partition are checked and no state accumulates on the executors.
    """

    @cached_property
    def candles(self) -> VersionedTable:
        return VersionedTable(
            self.root / "candles", _RUN_DATE_PARTITION_EXPR, gather=False
        )

    @cached_property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(
            self.root / "quarantine", _RUN_DATE_PARTITION_EXPR, gather=False
        )

    def publish(self, batch: DataFrame) -> None:
        responses = classify_responses(distinct_responses(batch))
        with scratch_scope():
            responses = materialize(
                with_sql(responses, {"payload": "if(status = 'ok', NULL, payload)"})
            )
            partitions = self.candles.partitions_of(responses)
            failed = responses.filter("status != 'ok'").drop("candles", "n_candles")
            self.candles.append_new(
                decode_candles(responses), ["response_id"], partitions
            )
            self.quarantine.append_new(failed, ["response_id"], partitions)

    def result(self) -> DataFrame:
        return self.candles.read()


class CollectionMonitor(WindowedJob):
    """Counts responses and their candles by status, in ten-minute windows of fetch time."""

    keys = ("window_start", "status")
    window_column, window_seconds = "window_start", 600
    aggregates = {"n_responses": "count(*)", "n_candles": "sum(n_candles)"}

    @staticmethod
    def events_of(batch: DataFrame) -> DataFrame:
        return classify_responses(batch).select(
            "response_id", "fetched_at", "status", "n_candles"
        )
