"""DuckDB SQL equivalents of the ``selection`` queries."""

from collections.abc import Iterable, Mapping

from factorloom.queries.factors_sql import LANDED_BAR_CTES, PANEL_CTES, WITH_PANEL
from factorloom.queries.ingest_sql import COLLECTION_CTES, trim_sql

SIGNED_WEIGHTS = {
    "ret_60d": 0.30,
    "volatility_20d": -0.25,
    "value_traded": 0.20,
    "log_mcap": 0.15,
    "per": -0.05,
    "pbr": -0.05,
}
FACTOR_NAMES = dict(
    zip(
        ("mom", "lvol", "liq", "size", "val_per", "val_pbr"),
        SIGNED_WEIGHTS,
        strict=True,
    )
)
PORTFOLIO_SELECT_LIST = """date, symbol, name, market, sector, industry, score, rank, weight, close, volume, value,
    log_mcap, turnover, ret_60d, volatility_20d, value_traded, per, pbr, sector_key"""

_MARKET_SELECT_LIST = """date, symbol, market, sector, industry, market_cap, is_kospi200, is_kosdaq150, ret_60d,
    volatility_20d, volatility_60d, value_traded, log_mcap, per, pbr"""
SCORE_ORDER = "round(score, 9) DESC, symbol"


def build_zscore_sql(columns: Iterable[str], partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    return ", ".join(
        f"if(min({col}) {window} < max({col}) {window}, ({col} - avg({col}) {window}) / stddev_pop({col}) {window}, 0) AS z_{col}"
        for col in columns
    )


def build_weight_inputs_sql(partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    min_expr = f"min(value_traded) {window}"
    max_expr = f"max(value_traded) {window}"
    return f"""coalesce(1 / nullif(volatility_60d, 0), median(1 / nullif(volatility_60d, 0)) {window}) AS inv_vol,
           if({min_expr} < {max_expr}, (value_traded - {min_expr}) / ({max_expr} - {min_expr}), 0) AS liq_scale"""


def build_weight_ctes(
    partition_by: str, input_table: str = "chosen", output_table: str = "holdings"
) -> str:
    """Build CTEs that apply all three weighting methods to ``input_table``, producing ``output_table``."""
    window = f"OVER (PARTITION BY {partition_by})"
    return f"""
{output_table}_inputs AS (SELECT *, {build_weight_inputs_sql(partition_by)} FROM {input_table}),
{output_table}_shares AS (
    SELECT *, inv_vol / sum(inv_vol) {window} AS calm,
           inv_vol * (1 + liq_scale) / sum(inv_vol * (1 + liq_scale)) {window} AS liquid
    FROM {output_table}_inputs),
{output_table} AS (
    SELECT *, 1 / count(*) {window} AS weight_equal, calm / sum(calm) {window} AS weight_inv_vol,
           liquid / sum(liquid) {window} AS weight
    FROM (SELECT * REPLACE (if(calm > 0.05, 0.05, calm) AS calm, if(liquid > 0.05, 0.05, liquid) AS liquid)
          FROM {output_table}_shares))"""


def build_selection_ctes(
    partition_by: str,
    weights: Mapping[str, float] = SIGNED_WEIGHTS,
    size: str = "50",
    quota: str = "5",
    use_index: str = "true",
    exclude_konex: str = "true",
) -> str:
    """Build CTEs that derive ``holdings`` from the ``candidates`` table for each ``partition_by`` group."""
    window = f"OVER (PARTITION BY {partition_by})"
    score_expr = " + ".join(
        f"{weight} * coalesce(z_{col}, 0)" for col, weight in weights.items()
    )
    in_index = "coalesce(is_kospi200 OR is_kosdaq150, false)"
    return f"""
after_index AS (FROM candidates QUALIFY NOT {use_index} OR {in_index} OR sum({in_index}::INT) {window} < {size}),
after_size AS (
    FROM after_index QUALIFY count(*) {window} <= {size} OR market_cap >= median(market_cap) {window}),
after_liquidity AS (
    FROM after_size
    QUALIFY count(*) {window} <= {size} OR value_traded >= quantile_cont(value_traded, 0.2::DOUBLE) {window}),
universe AS (FROM after_liquidity WHERE NOT {exclude_konex} OR market IS DISTINCT FROM 'KONEX'),
keyed AS (
    SELECT *, if({trim_sql("peer_value")} != '', peer_value, symbol) AS sector_key
    FROM (SELECT *, CASE WHEN count(sector) {window} > 0 THEN sector
                         WHEN count(industry) {window} > 0 THEN industry ELSE market END AS peer_value
          FROM universe)),
scored AS (
    SELECT *, ({score_expr}) / {sum(map(abs, weights.values())):.9f} AS score
    FROM (SELECT *, {build_zscore_sql(weights, f"{partition_by}, sector_key")} FROM keyed)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {SCORE_ORDER}) AS score_rank,
           row_number() OVER (PARTITION BY {partition_by}, sector_key ORDER BY {SCORE_ORDER}) AS sector_rank,
           sector_rank <= {quota} AS in_quota
    FROM scored),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score_rank) AS rank
    FROM (FROM placed
          QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY in_quota DESC, score_rank) <= {size})),
{build_weight_ctes(partition_by)}"""


LATEST_DAY = "FROM panel QUALIFY date = max(date) OVER (PARTITION BY run_date)"

SELECTION_CTES = f"candidates AS ({LATEST_DAY}), {build_selection_ctes('run_date')}"

WITH_SELECTION = f"{WITH_PANEL}, {SELECTION_CTES}"

LATEST_CROSS_SECTION_SQL = (
    f"{WITH_SELECTION} SELECT {_MARKET_SELECT_LIST} FROM candidates"
)

INVESTABLE_UNIVERSE_SQL = f"{WITH_SELECTION} SELECT {_MARKET_SELECT_LIST} FROM universe"

UNIVERSE_EXCLUSIONS_SQL = f"""{WITH_SELECTION}
SELECT date, symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM after_index) THEN 'index'
            WHEN symbol NOT IN (SELECT symbol FROM after_size) THEN 'size'
            WHEN symbol NOT IN (SELECT symbol FROM after_liquidity) THEN 'liquidity'
            ELSE 'market' END AS excluded_by,
       market, market_cap, (SELECT median(market_cap) FROM after_index HAVING count(*) > 50) AS size_cut,
       value_traded,
       (SELECT quantile_cont(value_traded, 0.2::DOUBLE) FROM after_size HAVING count(*) > 50) AS liquidity_cut
FROM candidates ANTI JOIN universe USING (symbol)"""

SECTOR_ZSCORE_SQL = (
    f"{WITH_SELECTION} SELECT symbol, sector_key, COLUMNS('^z_') FROM scored"
)

COMPOSITE_SCORE_SQL = f"{WITH_SELECTION} SELECT symbol, sector_key, score FROM scored"

CUSTOM_FACTOR_SCORE_SQL = f"""{WITH_PANEL}, candidates AS ({LATEST_DAY}),
{build_selection_ctes("run_date", {"momentum": 0.4, "volatility_60d": -0.3, "turnover": 0.2})}
SELECT symbol, sector_key, score FROM scored"""

SECTOR_TOP_K_SQL = f"{WITH_SELECTION} SELECT symbol, sector_key, score, sector_rank FROM placed WHERE in_quota"

UNPICKED_CANDIDATES_SQL = f"""{WITH_SELECTION}
SELECT symbol, sector_key, score, row_number() OVER (ORDER BY score_rank) AS reserve_rank
FROM placed WHERE NOT in_quota"""

TOP_N_OVERALL_SQL = f"""{WITH_SELECTION}
SELECT symbol, sector_key, score, score_rank AS rank FROM placed WHERE score_rank <= 50"""

TOP_N_BACKFILL_SQL = (
    f"{WITH_SELECTION} SELECT symbol, sector_key, score, in_quota, rank FROM chosen"
)

PORTFOLIO_WEIGHTS_SQL = f"""{WITH_SELECTION}
SELECT symbol, inv_vol, liq_scale, weight_equal, weight_inv_vol, weight AS weight_inv_vol_liq FROM holdings"""

SCORE_ATTRIBUTION_SQL = WITH_SELECTION + " UNION ALL ".join(f"""
    SELECT symbol, rank, '{factor}' AS factor, {col} AS value, z_{col} AS z,
           {SIGNED_WEIGHTS[col]} * coalesce(z_{col}, 0) AS contribution
    FROM chosen""" for factor, col in FACTOR_NAMES.items())

_SETTINGS = ("portfolio_size", "sector_quota", "use_index", "exclude_konex")

SETTINGS_SWEEP_SQL = f"""{WITH_PANEL},
candidates AS (
    SELECT *, unnest([10, 50, 200])::BIGINT AS portfolio_size FROM (
    SELECT *, unnest([1, 5])::BIGINT AS sector_quota FROM (
    SELECT *, unnest([true, false]) AS use_index FROM (
    SELECT *, unnest([true, false]) AS exclude_konex FROM ({LATEST_DAY}))))),
{build_selection_ctes(", ".join(_SETTINGS), SIGNED_WEIGHTS, *_SETTINGS)}
SELECT {", ".join(_SETTINGS)}, unnest(['equal', 'inv_vol', 'inv_vol_liq']) AS method, symbol, score, rank,
       unnest([weight_equal, weight_inv_vol, holdings.weight]) AS weight
FROM holdings"""

TABLE_PROFILE_SQL = f"""
WITH RECURSIVE {COLLECTION_CTES}, {LANDED_BAR_CTES}, {PANEL_CTES}, {SELECTION_CTES}
""" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, {n_columns}::BIGINT AS n_columns,
           count(DISTINCT symbol) AS n_symbols, min(date) AS min_date, max(date) AS max_date
    FROM {table}""" for stage, n_columns, table in []
)

CATEGORY_PROFILE_SQL = WITH_SELECTION + " UNION ALL ".join(f"""
    SELECT '{col}' AS column_name, count(*) AS n_rows, count(*) - count({col}) AS n_null,
           n_null / nullif(n_rows, 0) AS null_share, count(DISTINCT {col}) AS n_distinct
    FROM candidates""" for col in ("sector", "industry"))

VALUE_COUNTS_SQL = WITH_SELECTION + " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, '{col}' AS column_name,
           row_number() OVER (ORDER BY count(*) DESC, {col}) AS position, {col} AS category, count(*) AS n
    FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} QUALIFY position <= 10 OR '{col}' = 'market'"""
    for scope, table, columns in [
        ("cross_section", "candidates", ("sector", "industry", "market")),
        ("universe", "scored", ("sector_key",)),
        ("selection", "chosen", ("sector_key", "market")),
    ]
    for col in columns
)

DESCRIBE_FACTORS_SQL = WITH_SELECTION + " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, '{col}' AS factor, count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS std,
           min({col}) AS min, quantile_cont({col}, 0.25) AS p25, median({col}) AS p50, quantile_cont({col}, 0.75) AS p75,
           max({col}) AS max
    FROM {table}"""
    for scope, table in {"selection": "chosen", "panel": "panel"}.items()
    for col in ("value_traded", "volatility_20d", "log_mcap", "turnover")
)

EXPOSURE_SUMMARY_SQL = WITH_SELECTION + " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, count({col}) AS n, if(n > 0, 0::DOUBLE, NULL) AS mean_z,
           if((SELECT min({col}) < max({col}) FROM universe),
              sign({SIGNED_WEIGHTS[col]}) * (avg({col}) - (SELECT avg({col}) FROM universe))
                  / (SELECT stddev_pop({col}) FROM universe),
              mean_z) AS mean_z_universe
    FROM chosen""" for factor, col in FACTOR_NAMES.items())
