"""Per-symbol technical indicators and market breadth metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numeric import double, finite_or_null
from factorloom.operators.columns import with_sql
from factorloom.operators.factors import with_factors
from factorloom.operators.groups import Groups
from factorloom.operators.histories import repartition_by_symbol
from factorloom.operators.quantiles import with_quantile
from factorloom.schema import BAR_KEY
from factorloom.scratch import materialize

FAST_WEIGHT = 2 / 13
SLOW_WEIGHT = 2 / 27
SIGNAL_WEIGHT = 0.2
WILDER_WEIGHT = 1 / 14
BAND_BARS, BAND_DEVIATIONS = 20, 2
HIGH_LOW_LOOKBACK_BARS = 120

_HISTORY_SPEC = "PARTITION BY symbol ORDER BY date"
# The EMA running sum restarts in each segment (``_era``) of this many bars. With the weights above, a segment's
# terms fit in a double. Each later segment carries over the decayed final sums of all earlier ones.
_SEGMENT_BARS = 1500
_SEGMENT_SPEC = "PARTITION BY symbol, _era ORDER BY date"
_CROSS_SEGMENT_SPEC = "PARTITION BY symbol ORDER BY _era, date"
_SHORT_FRAME = 12


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Compute MACD, its signal line, RSI, ATR and Bollinger Bands over each symbol's full history.

    Bars whose high, low and close aren't all positive are skipped.
    """
    band_window = f"OVER ({_HISTORY_SPEC} ROWS {BAND_BARS - 1} PRECEDING)"
    numbered = bars.filter("high > 0 AND low > 0 AND close > 0").selectExpr(
        *BAR_KEY,
        *("high", "low", "close"),
        f"row_number() OVER ({_HISTORY_SPEC}) AS bar_no",
        f"lag(close) OVER ({_HISTORY_SPEC}) AS previous",
        f"avg(close) {band_window} AS middle",
        f"{BAND_DEVIATIONS} * stddev_pop(close) {band_window} AS width",
    )
    ema_specs = {
        "fast": ("close", FAST_WEIGHT, 1),
        "slow": ("close", SLOW_WEIGHT, 1),
        "rise": ("greatest(close - previous, 0)", WILDER_WEIGHT, 2),
        "fall": ("greatest(previous - close, 0)", WILDER_WEIGHT, 2),
        "true_range": (
            "greatest(high, low, previous) - least(high, low, previous)",
            WILDER_WEIGHT,
            1,
        ),
    }
    smoothed = _with_emas(
        with_sql(numbered, {"_era": f"bar_no DIV {_SEGMENT_BARS}"}), ema_specs
    )
    rsi = "if(close = previous, NULL, try_divide(100 * rise, rise + fall))"
    indicators = {
        "macd": "fast - slow",
        "macd_signal": "signal",
        # Forward-fill RSI while the close is unchanged, even after the average gain and loss underflow to zero.
        "rsi_14": f"last({rsi}, true) OVER ({_CROSS_SEGMENT_SPEC} ROWS UNBOUNDED PRECEDING)",
        "atr_14": "true_range",
        "band_upper": f"if(bar_no >= {BAND_BARS}, middle + width, NULL)",
        "band_lower": f"if(bar_no >= {BAND_BARS}, middle - width, NULL)",
    }
    with_signal = _with_emas(smoothed, {"signal": ("fast - slow", SIGNAL_WEIGHT, 1)})
    return with_signal.selectExpr(
        *BAR_KEY,
        *(f"{finite_or_null(sql)} AS {name}" for name, sql in indicators.items()),
    )


def _with_emas(
    bars: DataFrame, ema_specs: Mapping[str, tuple[str, float, int]]
) -> DataFrame:
    """Add exponential moving averages, each specified as (SQL expression, smoothing factor, seed bar number)."""
    offset = f"(bar_no % {_SEGMENT_BARS})"
    sums, averages = {}, {}
    for name, (sql, alpha, seed_bar) in ema_specs.items():
        decay = double(1 - alpha)
        term = f"if(bar_no = {seed_bar}, 1, {double(alpha)}) * ({sql}) / pow({decay}, {offset})"
        sums[name] = f"sum({term}) OVER ({_SEGMENT_SPEC} ROWS UNBOUNDED PRECEDING)"
        carryover = f"aggregate(_closings, 0D, (left_over, era) -> (left_over + era.{name}) * pow({decay}, {_SEGMENT_BARS}))"
        averages[name] = f"({name} + {carryover}) * pow({decay}, {offset})"
    segment_totals = (
        f"if({offset} = {_SEGMENT_BARS - 1}, struct({', '.join(ema_specs)}), NULL)"
    )
    prior_totals = f"collect_list({segment_totals}) OVER ({_CROSS_SEGMENT_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return with_sql(
        with_sql(with_sql(bars, sums), {"_closings": prior_totals}), averages
    ).drop("_closings")


def market_breadth(bars: DataFrame) -> DataFrame:
    """Return daily counts of advancers, decliners, new highs and new lows, along with the median return.

    ``trend_share`` is the fraction of symbols above their 120-bar EMA, and ``market_volatility`` is the
    rolling standard deviation of the median return over 20 trading days.
    """
    row_funcs = {"max": "greatest", "min": "least"}
    block_window = (
        f"OVER ({_HISTORY_SPEC} ROWS BETWEEN {_SHORT_FRAME} PRECEDING AND 1 PRECEDING)"
    )
    with_extrema = with_sql(
        repartition_by_symbol(bars),
        {f"_{agg}": f"{agg}(close) {block_window}" for agg in row_funcs},
    )

    def build_extremum_expr(agg: str) -> str:
        blocks = (
            f"lag(_{agg}, {lag}) OVER ({_HISTORY_SPEC})"
            for lag in range(0, HIGH_LOW_LOOKBACK_BARS, _SHORT_FRAME)
        )
        return f"if(row_number() OVER ({_HISTORY_SPEC}) > {HIGH_LOW_LOOKBACK_BARS}, {row_funcs[agg]}({', '.join(blocks)}), NULL)"

    # Compute the rolling highs and lows before the EMAs to avoid an extra sort by date.
    flags = {
        "at_high": f"close > {build_extremum_expr('max')}",
        "at_low": f"close < {build_extremum_expr('min')}",
    }
    factors = with_factors(with_sql(with_extrema, flags), keep=list(flags))
    signals = materialize(
        factors.selectExpr("date", "ret_1d", *flags, "momentum > 1e-9 AS trending")
    )
    aggregates = {
        "n_symbols": "count(*)",
        "n_up": "count_if(ret_1d > 0)",
        "n_down": "count_if(ret_1d < 0)",
        "n_highs": "count_if(at_high)",
        "n_lows": "count_if(at_low)",
        "trend_share": "avg(int(trending))",
        "median_return": "max(median_return)",
    }
    with_median = with_quantile(
        signals, Groups.measure(signals, "date"), "ret_1d", 0.5, "median_return"
    )
    daily_stats = with_median.groupBy("date").agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    # An unpartitioned window is safe here because there is only one row per trading day.
    window_20d = "OVER (ORDER BY date ROWS 19 PRECEDING)"
    volatility = f"if(count(median_return) {window_20d} >= 10, stddev_samp(median_return) {window_20d}, NULL)"
    return with_sql(daily_stats, {"market_volatility": finite_or_null(volatility)})
