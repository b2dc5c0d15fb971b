"""Shared input tables for the queries, derived from one landing directory with the default settings."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from factorloom.operators.bars import clean_bars, clean_histories
from factorloom.operators.candles import (
    decode_candles,
    get_latest_listed_responses,
    filter_to_lookback,
)
from factorloom.operators.groups import Groups
from factorloom.operators.master import master_snapshots
from factorloom.operators.scaling import with_zscores
from factorloom.plans.features import build_feature_panel, point_in_time_panel
from factorloom.plans.portfolio import (
    materialize_latest_cross_section,
    selection_input_columns,
)
from factorloom.schema import BAR_COLUMNS, INDEX_FLAGS, TIME_SERIES_FACTORS
from factorloom.scratch import pin
from factorloom.settings import DEFAULT_SCORE_CONFIG
from factorloom.sources.landing import LandingReader

Z_COLUMNS = tuple(f"z_{name}" for name in DEFAULT_SCORE_CONFIG.columns)

Columns = Collection[str] | None


class MarketData(LandingReader):
    """Typed tables over a landing directory. When ``columns`` is given, only the required inputs are read."""

    def bars(self) -> DataFrame:
        return clean_bars(self.raw_bars())

    def histories(self) -> DataFrame:
        """Return the cleaned bars, partitioned by symbol."""
        return clean_histories(self.raw_bars())

    def masters(self, flagged: bool = True) -> DataFrame:
        """Return the symbol master for every run date. Index membership is read only if ``flagged`` is true."""
        return master_snapshots(self.listings(), self.index_lists() if flagged else {})

    def master(self, flagged: bool = True) -> DataFrame:
        """Return the symbol master for the latest run date."""
        index_lists = self.index_lists(self._latest_run) if flagged else {}
        return master_snapshots(self.listings(self._latest_run), index_lists).drop(
            "run_date"
        )

    def latest_responses(self) -> DataFrame:
        return self.responses(self._latest_run)

    def collected_bars(self) -> DataFrame:
        """Return the candles collected by the latest run for the symbols in its master."""
        return filter_to_lookback(
            decode_candles(
                get_latest_listed_responses(
                    self.latest_responses(), self.master(flagged=False)
                )
            )
        )

    def panel(self, columns: Columns = None) -> DataFrame:
        master = (
            self.master(_requires_index_flags(columns))
            if _requires_master(columns)
            else None
        )
        return build_feature_panel(self.histories(), master, columns=columns)

    def market(self, *extra_columns: str) -> tuple[DataFrame, Groups]:
        """Return the panel's latest cross-section with the selection inputs and ``extra_columns``."""
        return materialize_latest_cross_section(
            self.panel([*selection_input_columns(), *extra_columns])
        )

    def history(
        self, columns: Columns = None, latest_only: bool = False
    ) -> tuple[DataFrame, Groups]:
        """Return the point-in-time panel and its date groups."""
        masters = (
            self.masters(_requires_index_flags(columns))
            if _requires_master(columns)
            else None
        )
        return point_in_time_panel(
            self.histories(), masters, columns=columns, latest_only=latest_only
        )

    def standardized_history(self, *extra_columns: str) -> DataFrame:
        """Return the point-in-time panel with market-wide z-scores of the scoring factors for each date."""
        panel, date_groups = self.history(
            [*DEFAULT_SCORE_CONFIG.columns, *extra_columns]
        )
        return with_zscores(panel, date_groups, DEFAULT_SCORE_CONFIG.columns)

    def factor_profiles(self) -> DataFrame:
        """Return each symbol's factor z-scores on the latest date as a ``point`` vector, filling NULLs with 0."""
        latest = with_zscores(
            *self.history(DEFAULT_SCORE_CONFIG.columns, latest_only=True),
            DEFAULT_SCORE_CONFIG.columns,
        )
        return pin(
            latest.selectExpr(
                "symbol",
                f"array({', '.join(f'nvl({column}, 0)' for column in Z_COLUMNS)}) AS point",
            )
        )

    @cached_property
    def _latest_run(self) -> date:
        return self.latest_run_date()


def _requires_master(columns: Columns) -> bool:
    return columns is None or not set(columns) <= {*BAR_COLUMNS, *TIME_SERIES_FACTORS}


def _requires_index_flags(columns: Columns) -> bool:
    return columns is None or not set(columns).isdisjoint(INDEX_FLAGS)
