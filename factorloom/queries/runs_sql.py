"""DuckDB reference SQL for the expected output of the jobs behind the ``runs`` queries."""

from factorloom.queries.factors_sql import (
    FACTOR_LIST,
    FACTOR_CTES,
    PANEL_CTES,
    WITH_PANEL,
    build_panel_ctes,
)
from factorloom.queries.ingest_sql import (
    BAR_CTES,
    COLLECTION_CTES,
    LATEST_RUN,
    MASTER_CTES,
    NUMERIC_COLUMN_LIST,
    RESPONSE_CTES,
)
from factorloom.queries.selection_sql import (
    PORTFOLIO_SELECT_LIST,
    SELECTION_CTES,
    WITH_SELECTION,
)


def build_merged_bar_ctes(lookback_days: int) -> str:
    return f"""{BAR_CTES}, {RESPONSE_CTES},
recent_candles AS (FROM candles WHERE date BETWEEN run_date - {lookback_days} AND run_date),
merged AS (
    FROM (SELECT *, 'stored' AS source FROM current_bars
          UNION ALL BY NAME
          SELECT *, 'response' AS source FROM recent_candles)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, source, response_id DESC, position DESC) = 1)"""


MERGED_BAR_CTES = build_merged_bar_ctes(365)

_ADJUSTMENT_CTES = """
ratios AS (
    SELECT response_id, fresh.close / stored.close AS ratio, median(ratio) OVER (PARTITION BY response_id) AS usual
    FROM (FROM recent_candles QUALIFY position = max(position) OVER (PARTITION BY response_id, date)) fresh
         JOIN current_bars stored USING (symbol, date)
    WHERE fresh.close > 0 AND stored.close > 0),
measured AS (
    SELECT response_id, if(usual BETWEEN 0.98 AND 1.02, 1, usual) AS own_scale FROM ratios GROUP BY response_id, usual
    HAVING count(*) >= 20 AND 2 * count(*) FILTER (ratio / usual BETWEEN 0.98 AND 1.02) > count(*)),
scales AS (
    SELECT symbol, response_id, coalesce(last_value(own_scale IGNORE NULLS) OVER in_order, 1) AS scale,
           lead(response_id) OVER in_order IS NULL AS is_last
    FROM statuses LEFT JOIN measured USING (response_id)
    WINDOW in_order AS (PARTITION BY symbol ORDER BY fetched_at, response_id)),
adjusted AS (
    SELECT symbol, date, open * price_factor AS open, high * price_factor AS high, low * price_factor AS low,
           close * price_factor AS close, volume / price_factor AS volume, value, source, price_factor
    FROM (SELECT merged.*, coalesce(latest.scale, 1) / coalesce(own.scale, 1) AS price_factor
          FROM merged LEFT JOIN scales own USING (response_id)
               LEFT JOIN (FROM scales WHERE is_last) latest ON latest.symbol = merged.symbol))"""

_MERGED_BARS = (
    f"SELECT {LATEST_RUN} AS run_date, symbol, date, {NUMERIC_COLUMN_LIST} FROM merged"
)

WITH_DAILY_RUNS = f"""
WITH RECURSIVE {COLLECTION_CTES},
bars AS (SELECT run_date, symbol, date, {NUMERIC_COLUMN_LIST} FROM collected_once),
{PANEL_CTES}, {SELECTION_CTES}"""

SYMBOL_MASTER_SQL = f"WITH {MASTER_CTES} SELECT * FROM master"

COLLECT_DAILY_SQL = f"""
WITH {COLLECTION_CTES} SELECT run_date, symbol, date, {NUMERIC_COLUMN_LIST} FROM collected WHERE run_date = {LATEST_RUN}"""

BUILD_FEATURES_SQL = f"{WITH_PANEL} SELECT * EXCLUDE (run_date) FROM panel"

BUILD_FEATURES_NO_MASTER_SQL = f"""{WITH_PANEL}
SELECT symbol, date, {NUMERIC_COLUMN_LIST}, {FACTOR_LIST}, NULL::DOUBLE AS log_mcap, NULL::DOUBLE AS turnover FROM panel"""

SELECT_PORTFOLIO_SQL = f"{WITH_SELECTION} SELECT {PORTFOLIO_SELECT_LIST} FROM holdings"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({column}, '') AS {column}"
    for column in ("symbol", "name", "market", "sector", "industry", "sector_key")
)

SELECTION_CSV_EXPORT_SQL = f"""{WITH_SELECTION}
SELECT rank AS record_no, * REPLACE ({_EMPTY_AS_NULL}) FROM (SELECT {PORTFOLIO_SELECT_LIST} FROM holdings)"""

SYMBOL_LIST_EXPORT_SQL = (
    f"{WITH_SELECTION} SELECT rank AS line_no, symbol FROM holdings"
)

DAILY_RUN_SQL = f"{WITH_DAILY_RUNS} SELECT run_date, {PORTFOLIO_SELECT_LIST} FROM holdings WHERE run_date = {LATEST_RUN}"

RUN_BACKFILL_SQL = f"{WITH_DAILY_RUNS} SELECT run_date, date, symbol, sector_key, score, rank, weight FROM holdings"

INCREMENTAL_DAILY_RUN_SQL = f"""
WITH RECURSIVE {MASTER_CTES}, {MERGED_BAR_CTES},
bars AS ({_MERGED_BARS} WHERE {LATEST_RUN} - date BETWEEN 0 AND 365),
{PANEL_CTES}, {SELECTION_CTES}
SELECT run_date, {PORTFOLIO_SELECT_LIST} FROM holdings"""

LONG_HISTORY_RUN_SQL = f"""
WITH RECURSIVE {MASTER_CTES}, {build_merged_bar_ctes(400)}, {_ADJUSTMENT_CTES},
bars AS (
    SELECT {LATEST_RUN} AS run_date, symbol, date, {NUMERIC_COLUMN_LIST} FROM adjusted
    WHERE {LATEST_RUN} - date BETWEEN 0 AND 400),
{build_panel_ctes("(FROM long_histories QUALIFY count(*) OVER (PARTITION BY symbol) >= 252)")}, {SELECTION_CTES}
SELECT run_date, {PORTFOLIO_SELECT_LIST} FROM holdings"""

SPLIT_ADJUSTED_HISTORY_SQL = f"""
WITH {MERGED_BAR_CTES}, {_ADJUSTMENT_CTES}
SELECT * EXCLUDE (filled), filled / nullif(lag(filled) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret_1d
FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS filled FROM adjusted)"""

BAR_STORE_UPSERT_SQL = f"WITH {MERGED_BAR_CTES} SELECT symbol, date, {NUMERIC_COLUMN_LIST}, source FROM merged"

FACTOR_STORE_REFRESH_SQL = f"""
WITH RECURSIVE {MERGED_BAR_CTES}, bars AS ({_MERGED_BARS}), {FACTOR_CTES}
SELECT * EXCLUDE (run_date) FROM long_histories"""

MASTER_UPSERT_SQL = f"""
WITH {MASTER_CTES}
SELECT * EXCLUDE (run_date), last_seen = {LATEST_RUN} AS is_listed
FROM masters JOIN (SELECT symbol, min(run_date) AS first_seen, max(run_date) AS last_seen
                   FROM masters GROUP BY symbol) USING (symbol)
WHERE run_date = last_seen"""
