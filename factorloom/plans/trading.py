"""Point-in-time inputs for the trading stage: minute bars enriched with daily data from earlier dates."""

from pyspark.sql import DataFrame

from factorloom.functions.dates import utc_date
from factorloom.operators.as_of import join_as_of
from factorloom.operators.columns import with_sql
from factorloom.operators.groups import broadcast_if_small
from factorloom.operators.indicators import market_breadth, technical_indicators
from factorloom.scratch import materialize, pin

_INDICATORS = ("macd", "macd_signal", "rsi_14", "atr_14", "band_upper", "band_lower")
_MARKET_REGIME_COLUMNS = ("trend_share", "market_volatility")


def trading_inputs(
    minute_bars: DataFrame, daily_bars: DataFrame, portfolio_history: DataFrame
) -> DataFrame:
    """Add per-minute ``volume``, portfolio position, technical indicators and market regime to each minute bar.

    Position, indicators and regime each come from the single latest row before the bar's date, avoiding look-ahead.
    A symbol missing from the latest portfolio has no rank, even if an older one held it. Lookups run once per symbol
    and date, and the window is partitioned by both, so a heavily polled symbol is not concentrated in one task.
    """
    preceding_window = "PARTITION BY symbol, date ORDER BY minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    minute_bars = materialize(with_sql(minute_bars, {"date": utc_date("minute_start")}))
    symbol_dates = pin(minute_bars.select("symbol", "date").distinct())
    holdings = pin(
        portfolio_history.selectExpr(
            "date AS portfolio_date", "symbol", "rank", "weight"
        )
    )

    portfolio_dates = holdings.selectExpr(
        "portfolio_date AS date", "portfolio_date"
    ).distinct()
    calendar = join_as_of(
        symbol_dates.select("date").distinct(), portfolio_dates, keys=[]
    )
    calendar = pin(
        join_as_of(
            calendar,
            market_breadth(daily_bars).select("date", *_MARKET_REGIME_COLUMNS),
            keys=[],
        )
    )
    indicators = technical_indicators(
        daily_bars.join(symbol_dates, "symbol", "left_semi")
    ).selectExpr("*", "date AS indicator_date")
    daily_features = (
        join_as_of(symbol_dates, indicators, ["symbol"])
        .join(broadcast_if_small(calendar, calendar.count()), "date")
        .join(
            broadcast_if_small(holdings, holdings.count()),
            ["portfolio_date", "symbol"],
            "left",
        )
    )
    return minute_bars.join(daily_features, ["symbol", "date"]).selectExpr(
        *("symbol", "minute_start", "open", "high", "low", "close"),
        f"day_volume - nvl(last(day_volume, true) OVER ({preceding_window}), 0) AS volume",
        *("portfolio_date", "rank", "weight", "indicator_date"),
        *_INDICATORS,
        *_MARKET_REGIME_COLUMNS,
    )
