"""Queries that replay the landing tables through each streaming job in micro-batches and return its output."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.queries.market_data import MarketData
from factorloom.schema import BAR_COLUMNS
from factorloom.scratch import materialize, create_scratch_dir
from factorloom.sources.landing import RAW_BAR_TABLE, RESPONSE_TABLE
from factorloom.streaming.bars import (
    BarUpsert,
    MinuteBars,
    SectorActivity,
    SelectionRefresh,
    SymbolFactors,
)
from factorloom.streaming.base import replay
from factorloom.streaming.responses import CandleIngest, CollectionMonitor


def _replay_responses(data: MarketData) -> DataFrame:
    return replay(data.place(RESPONSE_TABLE), data.responses().schema)


def _replay_raw_bars(data: MarketData) -> DataFrame:
    return replay(data.place(RAW_BAR_TABLE), data.raw_bars().schema)


def stream_candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles from all valid responses, deduplicated across redeliveries."""
    job = CandleIngest(spark, create_scratch_dir(spark, "stream"))
    return job.drain(_replay_responses(MarketData(spark, data_dir))).drop("fetched_at")


def stream_collect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and candles by status in ten-minute windows."""
    job = CollectionMonitor(spark, create_scratch_dir(spark, "stream"))
    return job.drain(_replay_responses(MarketData(spark, data_dir)))


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per symbol and date after upserting all polls and corrections."""
    job = BarUpsert(spark, create_scratch_dir(spark, "stream"))
    return job.drain(_replay_raw_bars(MarketData(spark, data_dir))).select(
        *BAR_COLUMNS, "bar_id"
    )


def stream_symbol_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest factor values for each symbol."""
    job = SymbolFactors(spark, create_scratch_dir(spark, "stream"))
    return job.drain(_replay_raw_bars(MarketData(spark, data_dir)))


def stream_sector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trading totals per sector."""
    data = MarketData(spark, data_dir)
    job = SectorActivity(
        spark,
        create_scratch_dir(spark, "stream"),
        materialize(data.master(flagged=False)),
    )
    return job.drain(_replay_raw_bars(data))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday snapshots of the daily candle into minute bars."""
    job = MinuteBars(spark, create_scratch_dir(spark, "stream"))
    return job.drain(_replay_raw_bars(MarketData(spark, data_dir)))


def stream_selection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio published after the final micro-batch of bars."""
    data = MarketData(spark, data_dir)
    job = SelectionRefresh(
        spark, create_scratch_dir(spark, "stream"), materialize(data.master())
    )
    return job.drain(_replay_raw_bars(data))
