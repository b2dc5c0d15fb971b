"""Streaming jobs over raw bars: intraday polls of the daily candle, final bars and late corrections."""

import zlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.dates import seconds_since_midnight
from factorloom.operators.columns import coerce_day, coerce_numbers, select_existing
from factorloom.operators.enrich import sector_activity
from factorloom.operators.factors import add_factors, get_latest_factors
from factorloom.plans.features import build_latest_features
from factorloom.plans.portfolio import (
    materialize_latest_cross_section,
    select_portfolio,
    selection_input_columns,
)
from factorloom.scratch import scratch_scope
from factorloom.settings import (
    DEFAULT_FEATURES,
    DEFAULT_SELECTION,
    FeatureSettings,
    SelectionSettings,
)
from factorloom.stores.bar_history import (
    MONTH_PARTITION_EXPR,
    BarHistory,
    PerBarTable,
    PerSymbolTable,
)
from factorloom.stores.versioned import VersionedTable
from factorloom.streaming.base import StreamingJob, WindowedJob

# The trading session runs from 00:00 to 06:30 UTC.
SESSION_SECONDS = 6 * 3600 + 30 * 60
LIVE_FACTORS = (
    "ret_60d",
    "ema_120",
    "momentum",
    "volatility_20d",
    "volatility_60d",
    "value_traded",
)
_POLL_STRUCT = "struct(fetched, bar_id, close, volume)"


class BarUpsert(StreamingJob):
    """Maintains the latest version of every bar.

    Corrections can arrive arbitrarily late, so state lives in the history table rather than executor memory.
    """

    @cached_property
    def history(self) -> BarHistory:
        return BarHistory(self.root / "bars")

    def publish(self, batch: DataFrame) -> None:
        self.history.merge(batch)

    def result(self) -> DataFrame:
        return self.history.read()


class SymbolFactors(BarUpsert):
    """Maintains each symbol's latest factors, recomputing only the symbols whose bars changed in a micro-batch."""

    @cached_property
    def factors(self) -> PerSymbolTable:
        columns = ("symbol", "date", "n_bars", "close", *LIVE_FACTORS)
        return PerSymbolTable(
            self.root / "factors",
            lambda bars: get_latest_factors(bars).select(*columns),
        )

    def publish(self, batch: DataFrame) -> None:
        self.history.merge(batch)
        self.factors.refresh(self.history)

    def result(self) -> DataFrame:
        return self.factors.read()


class SectorActivity(BarUpsert):
    """Maintains daily trading totals per sector, using a static symbol master.

    The month partitions affected by a micro-batch are recomputed from the current bars. Subtracting
    superseded bars from running totals would accumulate floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str, master: DataFrame):
        super().__init__(spark, folder)
        self.master = master
        self.totals = VersionedTable(self.root / "totals", MONTH_PARTITION_EXPR)

    def publish(self, batch: DataFrame) -> None:
        affected_months = self.history.merge(batch)
        self.totals.commit(
            sector_activity(self.history.read(affected_months), self.master),
            replacing=affected_months,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class SelectionRefresh(BarUpsert):
    """Republishes the full portfolio after every micro-batch.

    Any bar can shift the pooled clipping bounds and therefore every score, so the bounds and selection are
    fully recomputed. Unclipped factors are stored and recomputed only for the symbols whose bars changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: DataFrame,
        features: FeatureSettings = DEFAULT_FEATURES,
        selection: SelectionSettings = DEFAULT_SELECTION,
    ):
        super().__init__(spark, folder)
        self.master = master
        self.features = features
        self.selection = selection
        self.portfolio = VersionedTable(self.root / "portfolio")
        # Factors depend on the settings, so each configuration gets its own table.
        settings_hash = zlib.crc32(repr((features, selection.recipe.columns)).encode())
        self.factors = PerBarTable(
            self.root / f"factors-{settings_hash:08x}", self._factors
        )

    def _factors(self, bars: DataFrame) -> DataFrame:
        return select_existing(
            add_factors(bars, self.features),
            [*selection_input_columns(self.selection), "value"],
        )

    def publish(self, batch: DataFrame) -> None:
        self.history.merge(batch)
        self.factors.refresh(self.history)
        with scratch_scope():
            panel = build_latest_features(
                self.factors.read(),
                self.master,
                self.features,
                selection_input_columns(self.selection),
            )
            holdings = select_portfolio(
                *materialize_latest_cross_section(panel), self.selection
            )
            self.portfolio.commit(
                holdings.select(
                    "date", "symbol", "sector_key", "score", "rank", "weight"
                )
            )

    def result(self) -> DataFrame:
        return self.portfolio.read()


class MinuteBars(WindowedJob):
    """Aggregates intraday polls of the daily candle into minute bars.

    A poll is a row with a parseable close that was fetched during the trading session of its own date.
    """

    keys = ("symbol", "minute_start")
    window_column, window_seconds = "minute_start", 60
    aggregates = {
        "open": f"min({_POLL_STRUCT}).close",
        "high": "max(close)",
        "low": "min(close)",
        "close": f"max({_POLL_STRUCT}).close",
        "day_volume": f"max({_POLL_STRUCT}).volume",
        "n_polls": "count(*)",
    }

    @staticmethod
    def events_of(batch: DataFrame) -> DataFrame:
        df = coerce_day(
            batch.select("bar_id", "symbol", "date", "fetched_at", "close", "volume")
        )
        in_session_df = df.filter(
            f"{seconds_since_midnight('date', 'fetched_at')} BETWEEN 0 AND {SESSION_SECONDS - 1}"
        )
        return (
            coerce_numbers(in_session_df, ["close", "volume"])
            .filter("close IS NOT NULL")
            .drop("date")
        )
