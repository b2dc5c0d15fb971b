"""Compute per-symbol time-series factors with window expressions.

Frames count bars, not calendar days. Some factors depend on other windows, so each factor family
declares which columns it adds at each step, and a step is evaluated for all families together. All
eighteen factors then share one shuffle and four window passes, the exponential moving averages (EMAs)
share one more sort and two passes, and Spark prunes unused columns. Intermediate columns start with an underscore.
"""

import math
from collections.abc import Sequence
from enum import Enum
from itertools import combinations

from pyspark.sql import DataFrame

from factorloom.functions.numeric import (
    double,
    finite_or_null,
    growth,
    safe_divide,
    total,
)
from factorloom.operators.columns import require_columns
from factorloom.operators.histories import repartition_by_symbol
from factorloom.schema import BAR_COLUMNS, LABEL, TIME_SERIES_FACTORS
from factorloom.settings import DEFAULT_FEATURES, FeatureSettings

RETURN_LAGS = (1, 5, 20, 60, 120)
EMA_SPANS = (20, 60, 120)
# Maps each rolling frame length to the minimum number of non-NULL values required for a result.
ROLLING_FRAMES = {20: 10, 60: 20}

_HISTORY_SPEC = "PARTITION BY symbol ORDER BY date"
_OVER_HISTORY = f"OVER ({_HISTORY_SPEC})"
_OVER_CUMULATIVE = f"OVER ({_HISTORY_SPEC} ROWS UNBOUNDED PRECEDING)"
_OVER_PRECEDING = (
    f"OVER ({_HISTORY_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_FULL_HISTORY = (
    f"OVER ({_HISTORY_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)

# Spark recomputes a sliding frame for every row. Sliding only one short block and assembling
# longer frames from lagged blocks takes a quarter of the work.
_BLOCK_SIZE = math.gcd(*ROLLING_FRAMES)
_OVER_BLOCK = f"OVER ({_HISTORY_SPEC} ROWS {_BLOCK_SIZE - 1} PRECEDING)"

# exp(300) easily fits in a double. Bands increase with date, so both band windows share one sort.
_BAND_WIDTH = 300
_BAND_SPEC = "PARTITION BY symbol, _band ORDER BY date"
_OVER_PRECEDING_BY_BAND = "OVER (PARTITION BY symbol ORDER BY _band, date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
# After a gap with this much decay, the previous EMA's contribution is below double precision.
_TOTAL_DECAY = 100


class _Step(Enum):
    """Evaluation steps, in order. Each step may reference columns added by earlier ones."""

    POSITIONS = "window: number the bars and carry the last close forward"
    LAGS = "window: compare each close with earlier and later ones"
    DECAYS = "per row: how much each close ages the exponential averages"
    BLOCKS = "window: aggregate the newest block of each rolling frame"
    BLOCK_TERMS = "per row: turn a block's aggregates into terms that can be combined"
    CARRY = (
        "window: fetch the earlier blocks, and the ages at which the current band began"
    )
    FRAMES = "per row: combine the blocks into rolling factors, so that the next sort needn't hold them"
    BANDS = "window: sum the aged moves within each band"
    BAND_TOTALS = "window: fetch the totals of the earlier bands"
    RESULTS = "per row: combine the bands into exponential averages"


Steps = dict[_Step, dict[str, str]]


def with_factors(
    bars: DataFrame, fill_gaps: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Add all factors, ``bar_no`` and the symbol's ``n_bars`` to cleaned bars of any history length.

    Extra input columns are dropped unless listed in ``keep``.
    """
    require_columns(bars, BAR_COLUMNS, "the bars")
    families = [
        _history_steps(),
        _return_steps("_last_close" if fill_gaps else "close"),
        *(_ema_steps(span) for span in EMA_SPANS),
        _band_steps(min(EMA_SPANS)),
        _volatility_steps(),
        _moving_average_steps("value", "val_ma"),
        _moving_average_steps("volume", "vol_ma"),
    ]
    panel = repartition_by_symbol(bars.select(*BAR_COLUMNS, *keep))
    for step in _Step:
        step_exprs = (
            f"{sql} AS {name}"
            for family in families
            for name, sql in family.get(step, {}).items()
        )
        panel = panel.selectExpr("*", *step_exprs)
    derived = {
        "momentum": growth("close", "ema_120"),
        "value_traded": "log1p(val_ma20)",
        "volume_mean_ratio": safe_divide("vol_ma20", "vol_ma60"),
    }
    factors = [
        f"{derived[name]} AS {name}" if name in derived else name
        for name in TIME_SERIES_FACTORS
    ]
    return panel.selectExpr(*BAR_COLUMNS, *factors, "bar_no", "n_bars", *keep)


def add_factors(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Return the full history, with factors, of every symbol that has at least ``min_bars`` bars."""
    return (
        with_factors(bars, settings.fill_gaps)
        .filter(f"n_bars >= {settings.min_bars}")
        .drop("bar_no", "n_bars")
    )


def with_factors_after_warmup(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Return bars with factors from the date each symbol reaches ``min_bars``, avoiding look-ahead bias."""
    return (
        with_factors(bars, settings.fill_gaps)
        .filter(f"bar_no >= {settings.min_bars}")
        .drop("bar_no", "n_bars")
    )


def get_latest_factors(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its factors and ``n_bars``."""
    return with_factors(bars).filter("bar_no = n_bars").drop("bar_no")


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add only ``ret_1d``, keeping all other columns."""
    filled = bars.selectExpr(
        "*", f"last(close, true) {_OVER_CUMULATIVE} AS _last_close"
    )
    return filled.selectExpr(
        *bars.columns,
        f"{growth('_last_close', f'lag(_last_close) {_OVER_HISTORY}')} AS ret_1d",
    )


def _history_steps() -> Steps:
    return {
        _Step.POSITIONS: {
            "bar_no": f"row_number() {_OVER_HISTORY}",
            "n_bars": f"count(*) {_OVER_FULL_HISTORY}",
            "_last_close": f"last(close, true) {_OVER_CUMULATIVE}",
        },
        _Step.LAGS: {
            "_close_move": f"close - lag(_last_close) {_OVER_HISTORY}",
            "_bars_since_close": f"bar_no - max(if(close IS NULL, NULL, bar_no)) {_OVER_PRECEDING}",
        },
    }


def _return_steps(close: str) -> Steps:
    """Build steps for trailing returns of ``close`` and the next-bar return, which never uses forward-filled closes."""
    returns = {
        f"ret_{lag}d": growth(close, f"lag({close}, {lag}) {_OVER_HISTORY}")
        for lag in RETURN_LAGS
    }
    return {
        _Step.LAGS: returns | {LABEL: growth(f"lead(close) {_OVER_HISTORY}", "close")}
    }


def _ema_steps(span: int) -> Steps:
    """Build steps for the EMA of the close, seeded with the first close.

    With ``a = 2 / (span + 1)``, a close ``g`` bars after the previous one has weight ``a``, against
    ``(1 - a)^g`` for the previous EMA. Each close therefore adds its price change ``delta`` to the residual
    ``close - ema`` and then scales that residual by ``exp(-decay)``, where ``decay = ln(1 + a / (1 - a)^g)``.
    With ``cum_decay`` the cumulative decay, the recurrence unrolls into a running sum::

        close - ema = exp(-cum_decay) * sum(delta * exp(cum_decay - decay))

    Long histories would overflow ``exp(cum_decay)``, so they are split into bands of a few thousand bars. Each
    band restarts the sum and measures decay from its ``origin``; earlier bands contribute their decayed totals.
    A constant price has zero deltas and equals its EMA exactly.
    """
    alpha = 2 / (span + 1)
    decay_per_bar = -math.log1p(-alpha)
    decay, cum_decay, origin, delta_sum, totals = (
        f"_{name}_{span}" for name in ("decay", "age", "origin", "moves", "totals")
    )
    gap_decay = f"least(log1p({double(alpha)} * exp({double(decay_per_bar)} * _bars_since_close)), {_TOTAL_DECAY})"
    decay_cases = f"CASE WHEN _close_move IS NULL THEN 0 WHEN _bars_since_close = 1 THEN {double(decay_per_bar)}"
    scaled_delta = f"nvl(_close_move, 0) * exp({cum_decay} - {origin} - {decay})"
    band_total = f"if(_next_in_band IS NULL, struct({delta_sum} AS moves, {origin} AS origin), NULL)"
    band_residual = f"{delta_sum} * exp({origin} - {cum_decay})"
    residual = f"aggregate({totals}, {band_residual}, (so_far, band) -> so_far + band.moves * exp(band.origin - {cum_decay}))"
    return {
        _Step.DECAYS: {decay: f"{decay_cases} ELSE {gap_decay} END"},
        _Step.BLOCKS: {cum_decay: f"sum({decay}) {_OVER_CUMULATIVE}"},
        _Step.CARRY: {
            origin: f"max(if(_opens_band, {cum_decay}, 0)) {_OVER_CUMULATIVE}"
        },
        _Step.BANDS: {
            delta_sum: f"sum({scaled_delta}) OVER ({_BAND_SPEC} ROWS UNBOUNDED PRECEDING)"
        },
        _Step.BAND_TOTALS: {
            totals: f"collect_list({band_total}) {_OVER_PRECEDING_BY_BAND}"
        },
        _Step.RESULTS: {f"ema_{span}": finite_or_null(f"_last_close - {residual}")},
    }


def _band_steps(span: int) -> Steps:
    """Split the history into bands by the shortest EMA's cumulative decay. Slower EMAs then can't overflow either."""
    return {
        _Step.BLOCKS: {"_age_before": f"sum(_decay_{span}) {_OVER_PRECEDING}"},
        _Step.BLOCK_TERMS: {
            "_band": f"floor(_age_{span} / {_BAND_WIDTH})",
            "_opens_band": f"floor(_age_{span} / {_BAND_WIDTH}) > floor(_age_before / {_BAND_WIDTH})",
        },
        _Step.BANDS: {"_next_in_band": f"lead(bar_no) OVER ({_BAND_SPEC})"},
    }


def _blocks(length: int) -> range:
    """Return a frame's block indices, counting back from block 0, which ends at the current bar."""
    return range(length // _BLOCK_SIZE)


def _lag_block_stats(*statistics: str) -> dict[str, str]:
    """Lag ``<statistic>_0`` to get each earlier block's value. Blocks before the first bar default to 0."""
    return {
        f"{statistic}_{block}": f"lag({statistic}_0, {block * _BLOCK_SIZE}, 0) {_OVER_HISTORY}"
        for statistic in statistics
        for block in _blocks(max(ROLLING_FRAMES))[1:]
    }


def _moving_average_steps(column: str, prefix: str) -> Steps:
    count_stat = f"_n_{column}"
    sum_stat = f"_sum_{column}"
    averages = {}
    for length, min_periods in ROLLING_FRAMES.items():
        n = total(f"{count_stat}_{block}" for block in _blocks(length))
        mean = safe_divide(total(f"{sum_stat}_{block}" for block in _blocks(length)), n)
        averages[f"{prefix}{length}"] = f"if({n} >= {min_periods}, {mean}, NULL)"
    current_block = {
        f"{count_stat}_0": f"double(count({column}) {_OVER_BLOCK})",
        f"{sum_stat}_0": f"nvl(sum({column}) {_OVER_BLOCK}, 0)",
    }
    return {
        _Step.BLOCKS: current_block,
        _Step.CARRY: _lag_block_stats(count_stat, sum_stat),
        _Step.FRAMES: averages,
    }


def _volatility_steps() -> Steps:
    """Build steps for the sample standard deviation of daily returns, from within- and between-block sums of squares.

    Nothing is subtracted from a running total, so an outlier that exits the frame leaves no rounding error.
    A block of identical returns uses that exact value as its mean, so constant returns give exactly 0.
    """
    volatilities = {}
    for length, min_periods in ROLLING_FRAMES.items():
        n = total(f"_n_ret_{block}" for block in _blocks(length))
        within = total(f"_spread_ret_{block}" for block in _blocks(length))
        between = total(
            f"_n_ret_{a} * _n_ret_{b} * (_mean_ret_{a} - _mean_ret_{b}) * (_mean_ret_{a} - _mean_ret_{b})"
            for a, b in combinations(_blocks(length), 2)
        )
        variance = safe_divide(f"{within} + try_divide({between}, {n})", f"{n} - 1")
        volatilities[f"volatility_{length}d"] = (
            f"if({n} >= {min_periods}, sqrt({variance}), NULL)"
        )
    current_block = {
        f"_{name}_ret": f"{name}(ret_1d) {_OVER_BLOCK}"
        for name in ("count", "sum", "max", "var_pop")
    }
    return {
        _Step.BLOCKS: current_block,
        _Step.BLOCK_TERMS: {
            "_n_ret_0": "double(_count_ret)",
            "_mean_ret_0": "nvl(if(_var_pop_ret = 0, _max_ret, try_divide(_sum_ret, _count_ret)), 0)",
            "_spread_ret_0": "nvl(_count_ret * _var_pop_ret, 0)",
        },
        _Step.CARRY: _lag_block_stats("_n_ret", "_mean_ret", "_spread_ret"),
        _Step.FRAMES: volatilities,
    }
