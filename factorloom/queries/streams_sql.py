"""DuckDB SQL for the expected final output of each streaming job."""

from factorloom.queries.factors_sql import WITH_FACTORS
from factorloom.queries.ingest_sql import (
    BAR_CTES,
    CANDLE_DECODE_SQL,
    CLEAN_BARS_SQL,
    MASTER_CTES,
    RESPONSE_CTES,
)
from factorloom.queries.selection_sql import WITH_SELECTION

STREAM_CANDLE_INGEST_SQL = CANDLE_DECODE_SQL

STREAM_BAR_UPSERT_SQL = CLEAN_BARS_SQL

STREAM_COLLECT_MONITOR_SQL = f"""
WITH {RESPONSE_CTES}
SELECT time_bucket(INTERVAL 10 MINUTES, make_timestamp(epoch_us(fetched_at))) AS window_start, status,
       count(*) AS n_responses, sum(n_candles)::BIGINT AS n_candles
FROM statuses GROUP BY window_start, status"""

STREAM_SYMBOL_FACTORS_SQL = f"""{WITH_FACTORS}
SELECT symbol, date, n_bars, close, ret_60d, ema_120, momentum, volatility_20d, volatility_60d, value_traded
FROM factors WHERE bar_no = n_bars"""

STREAM_SECTOR_ACTIVITY_SQL = f"""
WITH {MASTER_CTES}, {BAR_CTES}
SELECT date, sector, count(*) AS n_symbols, sum(volume) AS total_volume, sum(value) AS total_value
FROM current_bars LEFT JOIN master USING (symbol) GROUP BY date, sector"""

STREAM_MINUTE_BARS_SQL = f"""
WITH {BAR_CTES},
polls AS (
    SELECT DISTINCT bar_id, symbol, close AS price, volume, make_timestamp(epoch_us(fetched_at)) AS fetched
    FROM typed WHERE close IS NOT NULL AND fetched::DATE = date AND fetched::TIME < TIME '06:30:00')
SELECT symbol, date_trunc('minute', fetched) AS minute_start, first(price ORDER BY fetched, bar_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY fetched, bar_id) AS close,
       last(volume ORDER BY fetched, bar_id) AS day_volume, count(*) AS n_polls
FROM polls GROUP BY symbol, minute_start"""

STREAM_SELECTION_REFRESH_SQL = f"{WITH_SELECTION} SELECT date, symbol, sector_key, score, rank, weight FROM holdings"
