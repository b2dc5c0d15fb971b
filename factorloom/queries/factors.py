"""Queries for time-series factors and the feature panels built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom import schema
from factorloom.operators import enrich, factors, indicators, scaling, sketches
from factorloom.plans.features import build_unclipped_panel
from factorloom.queries.market_data import MarketData
from factorloom.scratch import materialize, scratch_scope
from factorloom.settings import DEFAULT_FEATURES, DEFAULT_SELECTION


def _select_factor_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return factors.with_factors(MarketData(spark, data_dir).bars()).select(
        *schema.BAR_KEY, *columns
    )


def _load_unclipped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return build_unclipped_panel(data.histories(), data.master(flagged=False)).select(
        *schema.CLIPPED_COLUMNS
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 1, 5, 20, 60 and 120 bars, forward-filling missing closes."""
    return _select_factor_columns(spark, data_dir, schema.RETURN_FACTORS)


def ema_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, and its relative distance from the longest one."""
    return _select_factor_columns(spark, data_dir, schema.TREND_FACTORS)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of daily returns over 20 and 60 bars."""
    return _select_factor_columns(spark, data_dir, schema.VOLATILITY_FACTORS)


def rolling_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of traded value and the log liquidity factor."""
    return _select_factor_columns(spark, data_dir, schema.LIQUIDITY_FACTORS)


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of volume and the ratio of the short average to the long one."""
    return _select_factor_columns(spark, data_dir, schema.VOLUME_FACTORS)


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's MACD, RSI, average true range and Bollinger bands."""
    return indicators.technical_indicators(MarketData(spark, data_dir).bars())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advances, new highs, trend and volatility."""
    return indicators.market_breadth(MarketData(spark, data_dir).histories())


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the return to the symbol's next bar."""
    return _select_factor_columns(spark, data_dir, [schema.LABEL])


def add_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of every symbol with enough history, with all eighteen time-series factors."""
    return factors.add_factors(MarketData(spark, data_dir).bars())


def enrich_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the current master and add the size and turnover factors."""
    data = MarketData(spark, data_dir)
    return enrich.with_master(
        data.bars().select(*schema.BAR_KEY, "value"), data.master()
    )


def enrich_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the master snapshot as of the bar's date."""
    data = MarketData(spark, data_dir)
    return enrich.with_master_as_of(
        data.bars().select(*schema.BAR_KEY, "value"), data.masters()
    )


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact winsorization bounds for each clipped column of the feature panel."""
    with scratch_scope():
        panel = materialize(_load_unclipped_features(spark, data_dir))
        return scaling.winsor_bounds(
            panel, schema.CLIPPED_COLUMNS, DEFAULT_FEATURES.tail
        )


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the winsorization bounds in a single pass, within a rank error of 0.001."""
    panel = _load_unclipped_features(spark, data_dir)
    return sketches.approx_winsor_bounds(
        panel, schema.CLIPPED_COLUMNS, DEFAULT_FEATURES.tail
    )


def approx_daily_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date's market-wide size and liquidity thresholds, within a rank error of 0.005."""
    data = MarketData(spark, data_dir)
    panel = enrich.with_master_as_of(
        factors.with_factors(data.bars()), data.masters(flagged=False)
    )
    probabilities = {
        "market_cap": DEFAULT_SELECTION.size_quantile,
        "value_traded": DEFAULT_SELECTION.liquidity_quantile,
    }
    return sketches.approx_daily_cuts(panel, probabilities)


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature panel without look-ahead bias, used for all research and model training."""
    panel, _ = MarketData(spark, data_dir).history()
    return panel
