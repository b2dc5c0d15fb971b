"""DuckDB SQL reference implementations of the ``factors`` queries.

The CTEs read a ``bars`` table and partition by its ``run_date``, so they work with any source of bars.
"""

from factorloom.queries.ingest_sql import (
    BAR_CTES,
    LATEST_RUN,
    MASTER_CTES,
    NUMERIC_COLUMN_LIST,
)

LAGS = (1, 5, 20, 60, 120)
SPANS = (20, 60, 120)
RETURN_LIST = ", ".join(f"ret_{lag}d" for lag in LAGS)
FACTOR_LIST = f"""{RETURN_LIST}, ema_20, ema_60, ema_120, momentum, volatility_20d, volatility_60d,
    val_ma20, val_ma60, value_traded, vol_ma20, vol_ma60, volume_mean_ratio, target_ret_1d"""
CLIPPED_COLUMNS = (
    *(f"ret_{lag}d" for lag in LAGS),
    *(
        "momentum",
        "volatility_20d",
        "volatility_60d",
        "volume_mean_ratio",
        "value_traded",
        "target_ret_1d",
    ),
    *("log_mcap", "turnover", "per", "pbr", "eps", "bps"),
)
SIZE_FACTORS = """CASE WHEN market_cap > -1 THEN ln(1 + market_cap) END AS log_mcap,
    value / nullif(market_cap, 0) AS turnover"""


def _next_ema_sql(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    previous_ema = f"previous.ema_{span}"
    decay = f"pow(1 - {alpha}, previous.skipped + 1)"
    return f"coalesce(({decay} * {previous_ema} + {alpha} * bar.close) / ({decay} + {alpha}), {previous_ema}, bar.close)"


def _rolling_sql(function: str, column: str, window_size: int, min_periods: int) -> str:
    frame = f"OVER (history ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} >= {min_periods} THEN {function}({column}) {frame} END"


def winsorize_sql(table: str, group_key: str) -> str:
    """Build SQL that winsorizes ``table`` at the 1% and 99% quantiles within each ``group_key`` group."""
    bounds = ", ".join(
        f"quantile_cont({name}, [0.01::DOUBLE, 0.99::DOUBLE]) AS {name}"
        for name in CLIPPED_COLUMNS
    )
    clipped_values = ", ".join(
        f"if(t.{name} IS NULL, NULL, least(greatest(t.{name}, b.{name}[1]), b.{name}[2])) AS {name}"
        for name in CLIPPED_COLUMNS
    )
    return f"""
    SELECT t.* REPLACE ({clipped_values})
    FROM {table} t JOIN (SELECT {group_key}, {bounds} FROM {table} GROUP BY {group_key}) b
         ON t.{group_key} IS NOT DISTINCT FROM b.{group_key}"""


_RETURNS = ", ".join(
    f"filled / nullif(lag(filled, {lag}) OVER history, 0) - 1 AS ret_{lag}d"
    for lag in LAGS
)
_HISTORY_WINDOW = "WINDOW history AS (PARTITION BY run_date, symbol ORDER BY date)"

LANDED_BAR_CTES = f"""{BAR_CTES},
bars AS (SELECT {LATEST_RUN} AS run_date, symbol, date, {NUMERIC_COLUMN_LIST} FROM current_bars)"""

FACTOR_CTES = f"""
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY run_date, symbol) AS series, row_number() OVER history AS bar_no,
           count(*) OVER (PARTITION BY run_date, symbol) AS n_bars,
           last_value(close IGNORE NULLS) OVER history AS filled
    FROM bars {_HISTORY_WINDOW}),
averages (series, bar_no, skipped, ema_20, ema_60, ema_120) AS (
    SELECT series, bar_no, 0, close, close, close FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT bar.series, bar.bar_no, if(bar.close IS NULL, previous.skipped + 1, 0),
           {", ".join(_next_ema_sql(span) for span in SPANS)}
    FROM averages previous JOIN numbered bar ON bar.series = previous.series AND bar.bar_no = previous.bar_no + 1),
returned AS (
    SELECT *, {_RETURNS}, lead(close) OVER history / nullif(close, 0) - 1 AS target_ret_1d
    FROM numbered {_HISTORY_WINDOW}),
rolled AS (
    SELECT *, {_rolling_sql("stddev_samp", "ret_1d", 20, 10)} AS volatility_20d,
           {_rolling_sql("stddev_samp", "ret_1d", 60, 20)} AS volatility_60d,
           {_rolling_sql("avg", "value", 20, 10)} AS val_ma20, {_rolling_sql("avg", "value", 60, 20)} AS val_ma60,
           {_rolling_sql("avg", "volume", 20, 10)} AS vol_ma20, {_rolling_sql("avg", "volume", 60, 20)} AS vol_ma60
    FROM returned {_HISTORY_WINDOW}),
factors AS (
    SELECT *, close / nullif(ema_120, 0) - 1 AS momentum,
           CASE WHEN val_ma20 > -1 THEN ln(1 + val_ma20) END AS value_traded,
           vol_ma20 / nullif(vol_ma60, 0) AS volume_mean_ratio
    FROM rolled JOIN averages USING (series, bar_no)),
long_histories AS (SELECT run_date, symbol, date, {NUMERIC_COLUMN_LIST}, {FACTOR_LIST} FROM factors WHERE n_bars >= 120)"""


def build_panel_ctes(history_table: str = "long_histories") -> str:
    return f"""{FACTOR_CTES},
unclipped AS (SELECT *, {SIZE_FACTORS} FROM {history_table} LEFT JOIN masters USING (run_date, symbol)),
panel AS ({winsorize_sql("unclipped", "run_date")})"""


PANEL_CTES = build_panel_ctes()

WITH_FACTORS = f"WITH RECURSIVE {LANDED_BAR_CTES}, {FACTOR_CTES}"

WITH_PANEL = f"WITH RECURSIVE {MASTER_CTES}, {LANDED_BAR_CTES}, {PANEL_CTES}"

WITH_HISTORY = f"""{WITH_FACTORS}, {MASTER_CTES},
known AS (
    SELECT f.*, m.* EXCLUDE (run_date, symbol), {SIZE_FACTORS}
    FROM (SELECT symbol, date, {NUMERIC_COLUMN_LIST}, {FACTOR_LIST} FROM factors WHERE bar_no >= 120) f
         ASOF LEFT JOIN masters m ON f.symbol = m.symbol AND f.date >= m.run_date),
past AS ({winsorize_sql("known", "date")})"""

TRAILING_RETURNS_SQL = f"{WITH_FACTORS} SELECT symbol, date, {RETURN_LIST} FROM factors"

EMA_MOMENTUM_SQL = f"{WITH_FACTORS} SELECT symbol, date, ema_20, ema_60, ema_120, momentum FROM factors"

ROLLING_VOLATILITY_SQL = (
    f"{WITH_FACTORS} SELECT symbol, date, volatility_20d, volatility_60d FROM factors"
)

ROLLING_LIQUIDITY_SQL = (
    f"{WITH_FACTORS} SELECT symbol, date, val_ma20, val_ma60, value_traded FROM factors"
)

ROLLING_VOLUME_SQL = f"{WITH_FACTORS} SELECT symbol, date, vol_ma20, vol_ma60, volume_mean_ratio FROM factors"

FORWARD_RETURN_SQL = f"{WITH_FACTORS} SELECT symbol, date, target_ret_1d FROM factors"

TECHNICAL_INDICATORS_SQL = f"""
WITH RECURSIVE {BAR_CTES},
priced AS MATERIALIZED (
    SELECT symbol, date, close, row_number() OVER history AS bar_no, close - lag(close) OVER history AS move,
           greatest(high, low, lag(close) OVER history) - least(high, low, lag(close) OVER history) AS true_range,
           avg(close) OVER recent AS middle, 2 * stddev_pop(close) OVER recent AS width
    FROM current_bars WHERE high > 0 AND low > 0 AND close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date), recent AS (history ROWS 19 PRECEDING)),
smoothed (symbol, bar_no, fast, slow, signal, rise, fall, atr) AS (
    SELECT symbol, bar_no, close, close, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, true_range FROM priced WHERE bar_no = 1
    UNION ALL
    SELECT bar.symbol, bar.bar_no, fast + (close - fast) * 2 / 13 AS next_fast,
           slow + (close - slow) * 2 / 27 AS next_slow, 0.8 * signal + 0.2 * (next_fast - next_slow),
           coalesce((13 * rise + greatest(move, 0)) / 14, greatest(move, 0)),
           coalesce((13 * fall + greatest(-move, 0)) / 14, greatest(-move, 0)), (13 * atr + true_range) / 14
    FROM smoothed previous JOIN priced bar ON bar.symbol = previous.symbol AND bar.bar_no = previous.bar_no + 1)
SELECT symbol, date, fast - slow AS macd, signal AS macd_signal, 100 * rise / nullif(rise + fall, 0) AS rsi_14,
       atr AS atr_14, if(bar_no >= 20, middle + width, NULL) AS band_upper,
       if(bar_no >= 20, middle - width, NULL) AS band_lower
FROM priced JOIN smoothed USING (symbol, bar_no)"""

MARKET_BREADTH_SQL = f"""{WITH_FACTORS},
extremes AS (
    SELECT *, bar_no > 120 AND close > max(close) OVER earlier AS at_high,
           bar_no > 120 AND close < min(close) OVER earlier AS at_low
    FROM factors WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING)),
days AS (
    SELECT date, count(*) AS n_symbols, count(*) FILTER (ret_1d > 0) AS n_up, count(*) FILTER (ret_1d < 0) AS n_down,
           count(*) FILTER (at_high) AS n_highs, count(*) FILTER (at_low) AS n_lows,
           avg((momentum > 1e-9)::INT) AS trend_share, median(ret_1d) AS median_return
    FROM extremes GROUP BY date)
SELECT *, if(count(median_return) OVER recent >= 10, stddev_samp(median_return) OVER recent, NULL) AS market_volatility
FROM days WINDOW recent AS (ORDER BY date ROWS 19 PRECEDING)"""

ADD_FACTORS_SQL = f"{WITH_FACTORS} SELECT * EXCLUDE (run_date) FROM long_histories"

ENRICH_MASTER_SQL = f"""
WITH {MASTER_CTES}, {BAR_CTES}
SELECT *, {SIZE_FACTORS} FROM (SELECT symbol, date, value FROM current_bars) LEFT JOIN master USING (symbol)"""

ENRICH_POINT_IN_TIME_SQL = f"""
WITH {MASTER_CTES}, {BAR_CTES}
SELECT b.symbol, date, value, run_date AS master_date, m.* EXCLUDE (run_date, symbol), {SIZE_FACTORS}
FROM current_bars b ASOF LEFT JOIN masters m ON b.symbol = m.symbol AND b.date >= m.run_date"""

_PANEL_VALUES = f"""(SELECT unnest({list(CLIPPED_COLUMNS)}) AS factor)
     LEFT JOIN (FROM unclipped UNPIVOT (x FOR factor IN ({", ".join(CLIPPED_COLUMNS)}))) USING (factor)"""

WINSOR_BOUNDS_SQL = f"""{WITH_PANEL}
SELECT factor, count(x) AS n, quantile_cont(x, 0.01::DOUBLE) AS lower_bound,
       quantile_cont(x, 0.99::DOUBLE) AS upper_bound
FROM {_PANEL_VALUES} GROUP BY factor"""

FEATURES_POINT_IN_TIME_SQL = f"{WITH_HISTORY} SELECT * FROM past"

# Sorted reference values for validating the estimates of ``approx_winsor_bounds`` and ``approx_daily_cuts``.
SORTED_PANEL_VALUES_SQL = f"""{WITH_PANEL}
SELECT factor, list_sort(list(x) FILTER (x IS NOT NULL)) AS sorted_values
FROM {_PANEL_VALUES} GROUP BY factor"""

SORTED_DAILY_VALUES_SQL = f"""{WITH_FACTORS}, {MASTER_CTES}
SELECT date, factor, list_sort(list(x) FILTER (x IS NOT NULL)) AS sorted_values
FROM (SELECT date, market_cap, value_traded
      FROM factors f ASOF LEFT JOIN masters m ON f.symbol = m.symbol AND f.date >= m.run_date)
     UNPIVOT INCLUDE NULLS (x FOR factor IN (market_cap, value_traded))
GROUP BY date, factor"""
