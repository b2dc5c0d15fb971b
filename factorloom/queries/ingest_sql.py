"""DuckDB reference SQL for the ``ingest`` queries, run against views named after the landing tables.

The ``*_CTES`` constants are comma-separated common table expressions reused by later statements.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume", "value")
NUMERIC_COLUMN_LIST = ", ".join(NUMERIC_COLUMNS)
LISTING_NUMERIC_COLUMNS = {
    "marcap": "market_cap",
    "stocks": "shares",
    "per": "per",
    "pbr": "pbr",
    "eps": "eps",
    "bps": "bps",
}
LATEST_RUN = "(SELECT max(run_date) FROM listings)"

_CANDLE_FIELDS = (
    "stck_oprc",
    "stck_hgpr",
    "stck_lwpr",
    "stck_clpr",
    "acml_vol",
    "acml_tr_pbmn",
)


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    cleaned = trim_sql(f"replace({expr}, ',', '')")
    value = rf"try_cast(regexp_extract({cleaned}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def day(expr: str) -> str:
    digits = rf"replace(regexp_extract({trim_sql(expr)}, '^(\d{{8}}|\d{{4}}-\d\d-\d\d)$'), '-', '')"
    return f"try_strptime({digits}, '%Y%m%d')::DATE"


def _padded(code: str) -> str:
    return f"repeat('0', greatest(6 - length({code}), 0)) || {code}"


LISTING_NUMERIC_CASTS = ", ".join(
    f"{number(raw_name)} AS {name}"
    for raw_name, name in LISTING_NUMERIC_COLUMNS.items()
)
_BAR_NUMERIC_CASTS = ", ".join(f"{number(name)} AS {name}" for name in NUMERIC_COLUMNS)
_CANDLE_NUMERIC_CASTS = ", ".join(
    number(f"(candle ->> '{field}')") + f" AS {name}"
    for field, name in zip(_CANDLE_FIELDS, NUMERIC_COLUMNS, strict=True)
)

MASTER_CTES = f"""
masters AS (
    SELECT run_date, code AS symbol, name, market, sector, industry, {LISTING_NUMERIC_CASTS},
           EXISTS (FROM kospi200_members m
                   WHERE m.run_date = l.run_date AND {_padded("m.code")} = {_padded("l.code")}) AS is_kospi200,
           EXISTS (FROM kosdaq150_members m
                   WHERE m.run_date = l.run_date AND {_padded("m.symbol")} = {_padded("l.code")}) AS is_kosdaq150
    FROM listings l
    WHERE seq IN (SELECT min(seq) FROM listings WHERE code IS NOT NULL GROUP BY run_date, code)),
master AS (SELECT * EXCLUDE (run_date) FROM masters WHERE run_date = {LATEST_RUN})"""

RESPONSE_CTES = f"""
answers AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body
    FROM (SELECT DISTINCT * FROM candle_responses)),
elements AS (
    SELECT *, candle ->> 'stck_bsop_date' AS day_text
    FROM (SELECT response_id, unnest(items) AS candle, generate_subscripts(items, 1)::BIGINT AS position
          FROM (SELECT response_id, json_extract(body, '$.output2[*]') AS items FROM answers))),
statuses AS (
    SELECT response_id, symbol, run_date, fetched_at,
           CASE WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR stray
                     OR json_type(body, '$.output2') NOT IN ('ARRAY', 'NULL') THEN 'bad_json'
                WHEN json_type(body, '$.output2') IS DISTINCT FROM 'ARRAY' THEN 'no_output'
                WHEN n IS NULL THEN 'empty'
                WHEN misdated THEN 'bad_date'
                ELSE 'ok' END AS status,
           if(status = 'ok', n, 0) AS n_candles
    FROM answers LEFT JOIN (
        SELECT response_id, count(*) AS n, bool_or(json_type(candle) IS DISTINCT FROM 'OBJECT') AS stray,
               bool_or({trim_sql("day_text")} != '' AND {day("day_text")} IS NULL) AS misdated
        FROM elements GROUP BY ALL) USING (response_id)),
candles AS (
    SELECT response_id, position, symbol, run_date, fetched_at, {day("day_text")} AS date, {_CANDLE_NUMERIC_CASTS}
    FROM elements JOIN statuses USING (response_id) WHERE status = 'ok')"""

COLLECTION_CTES = f"""{MASTER_CTES}, {RESPONSE_CTES},
final_answers AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, symbol) AS n_attempts FROM statuses
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY fetched_at DESC, response_id DESC) = 1),
collected AS (
    FROM candles SEMI JOIN final_answers USING (response_id) SEMI JOIN masters USING (run_date, symbol)
    WHERE date BETWEEN run_date - 365 AND run_date),
collected_once AS (
    FROM collected QUALIFY position = max(position) OVER (PARTITION BY run_date, symbol, date))"""

BAR_CTES = f"""
typed AS (SELECT symbol, {day("date")} AS date, {_BAR_NUMERIC_CASTS}, bar_id, fetched_at FROM daily_bars),
current_bars AS (
    FROM typed WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_id DESC) = 1)"""

MASTER_SNAPSHOTS_SQL = f"WITH {MASTER_CTES} SELECT * FROM masters"

MASTER_HISTORY_SQL = f"""
WITH {MASTER_CTES},
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM listings GROUP BY run_date),
stretches AS (
    SELECT symbol, name, market, sector, industry, is_kospi200, is_kosdaq150, island,
           min(run_date) AS valid_from, max(run_no) + 1 AS run_no
    FROM (SELECT *, run_no - row_number() OVER (
                 PARTITION BY symbol, name, market, sector, industry, is_kospi200, is_kosdaq150
                 ORDER BY run_no) AS island
          FROM masters JOIN runs USING (run_date))
    GROUP BY ALL)
SELECT symbol, valid_from, run_date AS valid_to, name, market, sector, industry, is_kospi200, is_kosdaq150
FROM stretches LEFT JOIN runs USING (run_no)"""

_CONFLICTS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in (
        "name",
        "market",
        "sector",
        "industry",
        *LISTING_NUMERIC_COLUMNS.values(),
    )
)

REPEATED_LISTINGS_SQL = f"""
SELECT run_date, code AS symbol, count(*) AS n_rows, min(seq) AS kept_seq,
       concat_ws(',', {_CONFLICTS}) AS conflicting_columns
FROM (SELECT run_date, code, seq, name, market, sector, industry, {LISTING_NUMERIC_CASTS} FROM listings)
WHERE code IS NOT NULL GROUP BY run_date, code HAVING n_rows > 1"""

UNMATCHED_INDEX_MEMBERS_SQL = f"""
SELECT run_date, flag, code
FROM (SELECT run_date, 'is_kospi200' AS flag, {_padded("code")} AS code FROM kospi200_members
      UNION SELECT run_date, 'is_kosdaq150', {_padded("symbol")} FROM kosdaq150_members) m
WHERE code IS NOT NULL
  AND NOT EXISTS (FROM listings l WHERE l.run_date = m.run_date AND {_padded("l.code")} = m.code)"""

SYMBOL_COVERAGE_SQL = f"""
WITH {MASTER_CTES}, asked AS (SELECT symbol FROM candle_responses WHERE run_date = {LATEST_RUN})
FROM (SELECT symbol, symbol IN (SELECT symbol FROM master) AS in_master, symbol IN (FROM asked) AS in_answers,
             symbol IN (SELECT symbol FROM daily_bars) AS in_bars
      FROM (SELECT symbol FROM master UNION FROM asked UNION SELECT symbol FROM daily_bars))
WHERE NOT (in_master AND in_answers AND in_bars)"""

RESPONSE_STATUS_SQL = (
    f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (fetched_at) FROM statuses"
)

CANDLE_DECODE_SQL = f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (fetched_at) FROM candles"

COLLECT_FAILURES_SQL = f"""
WITH {COLLECTION_CTES}
SELECT symbol, coalesce(status, 'no_response') AS status, response_id,
       coalesce(n_attempts, 0) AS n_attempts, coalesce(n_candles, 0) AS n_candles
FROM masters LEFT JOIN final_answers USING (run_date, symbol) WHERE run_date = {LATEST_RUN}"""

CLEAN_BARS_SQL = f"WITH {BAR_CTES} SELECT * EXCLUDE (fetched_at) FROM current_bars"

BAR_COUNTS_SQL = f"""
WITH {BAR_CTES}
SELECT symbol, count(*) AS n_rows, count(date) AS n_dated, count(DISTINCT date) AS n_days,
       min(date) AS first_date, max(date) AS last_date, n_days >= 120 AS has_120, n_days >= 252 AS has_252
FROM typed GROUP BY symbol"""

COERCION_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(*) FILTER ({trim_sql(column)} = '') AS n_blank,
           count({day(column) if column == "date" else number(column)}) AS n_readable,
           n_rows - n_null - n_blank - n_readable AS n_unreadable
    FROM {table}"""
    for table, columns in {
        "daily_bars": ("date", *NUMERIC_COLUMNS),
        "listings": LISTING_NUMERIC_COLUMNS,
    }.items()
    for column in columns
)

IMPLAUSIBLE_BARS_SQL = f"""
WITH {BAR_CTES}
SELECT symbol, date, 'missing_number' AS problem, bar_id FROM current_bars
WHERE open + high + low + close + volume + value IS NULL
UNION ALL SELECT symbol, date, 'nonpositive_price', bar_id FROM current_bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, date, 'negative_amount', bar_id FROM current_bars WHERE volume < 0 OR value < 0
UNION ALL SELECT symbol, date, 'range_broken', bar_id FROM current_bars
WHERE high < low OR open > high OR close > high OR open < low OR close < low"""

BAR_GAPS_SQL = f"""
WITH {BAR_CTES},
steps AS (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM current_bars)
SELECT symbol, min(missed) AS gap_start, max(missed) AS gap_end, count(*) AS n_missing
FROM steps JOIN (SELECT DISTINCT date AS missed FROM current_bars) ON missed > date AND missed < next_date
GROUP BY symbol, date"""

_DIFFERENCES = ", ".join(
    f"if(fresh.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in NUMERIC_COLUMNS
)

BAR_REVISIONS_SQL = f"""
WITH {COLLECTION_CTES}, {BAR_CTES}
SELECT symbol, date, if(bar_id IS NULL, 'new', 'revised') AS change,
       if(bar_id IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS changed_columns,
       kept.close AS old_close, fresh.close AS new_close
FROM collected_once fresh LEFT JOIN current_bars kept USING (symbol, date)
WHERE run_date = {LATEST_RUN} AND (bar_id IS NULL OR changed_columns != '')"""

RESTATED_HISTORIES_SQL = f"""
WITH {COLLECTION_CTES}, {BAR_CTES},
ratios AS (
    SELECT symbol, date, fresh.close / stored.close AS ratio, median(ratio) OVER (PARTITION BY symbol) AS price_ratio,
           count(*) OVER (PARTITION BY symbol) AS n_matches
    FROM collected_once fresh JOIN current_bars stored USING (symbol, date)
    WHERE run_date = {LATEST_RUN} AND fresh.close > 0 AND stored.close > 0)
SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date, price_ratio FROM ratios
WHERE abs(ratio / price_ratio - 1) <= 0.02 AND abs(price_ratio - 1) > 0.02 AND n_matches >= 20
GROUP BY symbol, price_ratio, n_matches HAVING 2 * n_bars > n_matches"""

UNION_BATCHES_SQL = f"""
WITH {COLLECTION_CTES}, {BAR_CTES}
SELECT 'stored' AS batch, symbol, date, {NUMERIC_COLUMN_LIST}, bar_id, NULL::DATE AS run_date FROM current_bars
UNION ALL
SELECT 'collected', symbol, date, {NUMERIC_COLUMN_LIST}, NULL, run_date FROM collected WHERE run_date = {LATEST_RUN}"""

SORTED_HISTORY_EXPORT_SQL = f"""
WITH {BAR_CTES}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS position, date, {NUMERIC_COLUMN_LIST}
FROM current_bars WHERE {LATEST_RUN} - date BETWEEN 0 AND 365"""

# The exact counts that ``approx_active_symbols`` estimates.
EXACT_ACTIVE_SYMBOLS_SQL = f"""
WITH {BAR_CTES}
SELECT period, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
FROM (SELECT symbol, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
      FROM typed WHERE date IS NOT NULL AND volume > 0)
GROUP BY period"""
