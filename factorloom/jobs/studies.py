"""Jobs that replay portfolio selection on historical landing data and write the results.

Each job replaces its table atomically, so readers see the previous version until the new one is committed.
"""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs import Report
from factorloom.models.risk import forecast_risk
from factorloom.operators.bars import clean_histories
from factorloom.operators.master import master_snapshots
from factorloom.operators.scaling import with_zscores
from factorloom.plans.features import point_in_time_panel
from factorloom.plans.portfolio import (
    build_portfolio,
    score_universe,
    selection_input_columns,
)
from factorloom.plans.trading import trading_inputs
from factorloom.research.backtest import COST_RATE, backtest_report, position_journal
from factorloom.schema import BAR_COLUMNS, LABEL
from factorloom.scratch import materialize, scratch_scope
from factorloom.settings import (
    DEFAULT_FEATURES,
    DEFAULT_SELECTION,
    FeatureSettings,
    SelectionSettings,
)
from factorloom.sources.landing import LandingReader
from factorloom.stores.warehouse import Warehouse
from factorloom.streaming.bars import MinuteBars

log = logging.getLogger(__name__)


class Studies:
    """Study jobs sharing a landing directory and settings. Read the results by job name with ``Warehouse.study``."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        features: FeatureSettings = DEFAULT_FEATURES,
        selection: SelectionSettings = DEFAULT_SELECTION,
    ):
        self.landing = LandingReader(spark, input_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.features = features
        self.selection = selection

    def backtest_report(self, cost_rate: float = COST_RATE) -> Report:
        """Write the backtest's monthly, yearly and overall return, risk and drawdown against its universe."""
        return self._store(
            "backtest_report",
            lambda history: backtest_report(
                history.holdings, history.universe, history.bars, cost_rate
            ),
        )

    def position_journal(self, cost_rate: float = COST_RATE) -> Report:
        """Write every backtested position from entry to exit, with its return and its profit net of costs."""
        return self._store(
            "position_journal",
            lambda history: position_journal(history.holdings, history.bars, cost_rate),
        )

    def factor_risk_model(self) -> Report:
        """Write per-date forecasts of symbol risk, portfolio risk and each symbol's risk contribution."""

        def build_forecast(history: _Past) -> DataFrame:
            factors = [
                name
                for name in self.selection.recipe.columns
                if name in history.panel.columns
            ]
            standardized = with_zscores(history.panel, history.dates, factors)
            return forecast_risk(
                standardized,
                history.dates,
                [f"z_{name}" for name in factors],
                history.holdings,
            )

        return self._store("factor_risk_model", build_forecast)

    def trading_inputs(self) -> Report:
        """Write minute bars with the portfolio position, indicators and market sentiment from before each bar's date."""
        minute_bars = MinuteBars.windows_of(self.landing.raw_bars())
        return self._store(
            "trading_inputs",
            lambda history: trading_inputs(minute_bars, history.bars, history.holdings),
        )

    def _store(self, name: str, compute: Callable[["_Past"], DataFrame]) -> Report:
        table = self.warehouse.study(name)
        with scratch_scope():
            table.commit(compute(_Past(self.landing, self.features, self.selection)))
        report = {"rows": table.read().count(), "path": table.root.path}
        log.info("Stored %s: %s", name, report)
        return report


class _Past:
    """Historical study inputs: cleaned bars, the point-in-time panel, and each date's scored universe and holdings."""

    def __init__(
        self,
        landing: LandingReader,
        features: FeatureSettings,
        selection: SelectionSettings,
    ):
        self._selection = selection
        self.bars = materialize(
            clean_histories(landing.raw_bars()).select(*BAR_COLUMNS)
        )
        masters = master_snapshots(landing.listings(), landing.index_lists())
        columns = [*selection_input_columns(selection), LABEL]
        self.panel, self.dates = point_in_time_panel(
            self.bars, masters, features, columns
        )

    @cached_property
    def universe(self) -> DataFrame:
        return materialize(score_universe(self.panel, self.dates, self._selection))

    @property
    def holdings(self) -> DataFrame:
        return build_portfolio(self.universe, self.dates, self._selection)
