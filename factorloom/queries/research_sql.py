"""DuckDB reference SQL for the ``research`` queries expressible in SQL, and for the inputs of the rest."""

from itertools import combinations

from factorloom.queries.factors_sql import (
    CLIPPED_COLUMNS,
    MARKET_BREADTH_SQL,
    TECHNICAL_INDICATORS_SQL,
    WITH_FACTORS,
    WITH_HISTORY,
    WITH_PANEL,
)
from factorloom.queries.ingest_sql import trim_sql
from factorloom.queries.selection_sql import (
    SIGNED_WEIGHTS,
    WITH_SELECTION,
    build_selection_ctes,
    build_weight_inputs_sql,
    build_zscore_sql,
)
from factorloom.queries.streams_sql import STREAM_MINUTE_BARS_SQL

WITH_PAST_SELECTIONS = (
    f"{WITH_HISTORY}, candidates AS (FROM past), {build_selection_ctes('date')}"
)

_NONZERO_VARIANCE_CONDITION = (
    "min(a.ret_1d) < max(a.ret_1d) AND min(b.ret_1d) < max(b.ret_1d)"
)

UNIVERSE_FUNNEL_SQL = f"""{WITH_PAST_SELECTIONS}
SELECT date, count(*) AS n_start, count(*) FILTER (is_kospi200 OR is_kosdaq150) AS n_members,
       (SELECT count(*) FROM after_index WHERE date = c.date) AS n_after_index,
       (SELECT count(*) FROM after_size WHERE date = c.date) AS n_after_size,
       (SELECT count(*) FROM after_liquidity WHERE date = c.date) AS n_after_liquidity,
       (SELECT count(*) FROM universe WHERE date = c.date) AS n_final,
       (SELECT median(market_cap) FROM after_index WHERE date = c.date HAVING count(*) > 50) AS size_cut,
       (SELECT quantile_cont(value_traded, 0.2::DOUBLE) FROM after_size
        WHERE date = c.date HAVING count(*) > 50) AS liquidity_cut
FROM candidates c GROUP BY date"""

DAILY_ZSCORE_SQL = f"{WITH_HISTORY} SELECT date, symbol, {build_zscore_sql(SIGNED_WEIGHTS, 'date')} FROM past"

DAILY_IMPUTE_SCALE_SQL = f"""{WITH_FACTORS}
SELECT date, symbol, inv_vol, coalesce(volatility_60d, 0) = 0 AS imputed, liq_scale
FROM (SELECT *, {build_weight_inputs_sql("date")} FROM long_histories)"""

SCORE_HISTORY_SQL = f"{WITH_PAST_SELECTIONS} SELECT date, symbol, sector_key, score, score_rank FROM placed"

PORTFOLIO_HISTORY_SQL = f"{WITH_PAST_SELECTIONS} SELECT date, symbol, sector_key, score, rank, weight FROM holdings"

WITH_BACKTEST = f"""{WITH_PAST_SELECTIONS},
prices AS (SELECT symbol, date AS day, close FROM current_bars WHERE close > 0),
held AS (
    SELECT date, symbol, coalesce(weight, 0) AS weight, next_date
    FROM holdings JOIN (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM holdings GROUP BY date)
         USING (date)),
carried AS (
    SELECT next_date AS date, held.symbol, weight AS old_weight, coalesce(sold.close / bought.close - 1, 0) AS gain
    FROM (FROM held WHERE next_date IS NOT NULL) held
         ASOF LEFT JOIN prices bought ON bought.symbol = held.symbol AND held.date >= bought.day
         ASOF LEFT JOIN prices sold ON sold.symbol = held.symbol AND next_date >= sold.day),
positions AS (
    SELECT date, symbol, weight IS NOT NULL AS is_held, coalesce(old_weight * gain, 0) AS earned,
           coalesce(weight, 0) AS new_weight, coalesce(old_weight * (1 + gain), 0) AS worth,
           coalesce(sum(old_weight * gain) OVER (PARTITION BY date), 0) AS gross_return
    FROM held FULL JOIN carried USING (date, symbol)),
net AS (
    SELECT *, product(1 + net_return) OVER (ORDER BY date) AS net_growth
    FROM (SELECT date, gross_return, sum(abs(new_weight - worth / (1 + gross_return))) AS traded_weight,
                 traded_weight * 0.001 AS cost, (1 + gross_return) * (1 - cost) - 1 AS net_return
          FROM positions GROUP BY date, gross_return))"""

PORTFOLIO_NET_RETURNS_SQL = f"{WITH_BACKTEST} SELECT * FROM net"

BACKTEST_REPORT_SQL = f"""{WITH_BACKTEST},
steps AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM net QUALIFY next_date IS NOT NULL),
market_returns AS (
    SELECT next_date AS date, avg(coalesce(sold.close / bought.close - 1, 0)) AS mean_return
    FROM (SELECT date, symbol, next_date FROM placed JOIN steps USING (date)) member
         ASOF LEFT JOIN prices bought ON bought.symbol = member.symbol AND member.date >= bought.day
         ASOF LEFT JOIN prices sold ON sold.symbol = member.symbol AND next_date >= sold.day
    GROUP BY next_date),
periods AS (
    SELECT *, product(1 + net_return) OVER (PARTITION BY period ORDER BY date) AS worth
    FROM (SELECT net.*, coalesce(mean_return, 0) AS market_return,
                 unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
          FROM net LEFT JOIN market_returns USING (date)))
SELECT period, count(*) AS n_dates, arg_max(worth, date) - 1 AS total_return,
       product(1 + market_return) - 1 AS benchmark_return, sqrt(252) * stddev_samp(net_return) AS volatility,
       sqrt(252) * stddev_samp(net_return - market_return) AS tracking_error,
       if(volatility >= 1e-9, 252 * avg(net_return) / volatility, NULL) AS sharpe,
       max(1 - worth / greatest(peak, 1)) AS max_drawdown, sum(traded_weight) AS traded_weight
FROM (SELECT *, max(worth) OVER (PARTITION BY period ORDER BY date) AS peak FROM periods) GROUP BY period"""

POSITION_JOURNAL_SQL = f"""{WITH_BACKTEST},
days AS (
    SELECT date, row_number() OVER in_time AS day_no, lead(date) OVER in_time AS next_date,
           lag(net_growth, 1, 1) OVER in_time AS capital
    FROM net WINDOW in_time AS (ORDER BY date)),
stays AS (
    SELECT symbol, min(date) AS entry_date, last(next_date ORDER BY date) AS exit_date, count(*) AS n_dates
    FROM (SELECT symbol, date, next_date, day_no - row_number() OVER (PARTITION BY symbol ORDER BY date) AS stay
          FROM holdings JOIN days USING (date))
    GROUP BY symbol, stay),
steps AS (
    SELECT stays.*, date,
           capital * (earned - (1 + gross_return) * abs(new_weight - worth / (1 + gross_return)) * 0.001) AS profit
    FROM stays JOIN positions USING (symbol) JOIN days USING (date)
    WHERE date BETWEEN entry_date AND coalesce(exit_date, date))
SELECT steps.symbol, entry_date, exit_date, n_dates, bought.close AS entry_price,
       last(valued.close ORDER BY date) AS end_price, end_price / entry_price - 1 AS position_return,
       max(valued.close) / entry_price - 1 AS best_return, min(valued.close) / entry_price - 1 AS worst_return,
       sum(profit) AS profit
FROM steps ASOF LEFT JOIN prices bought ON bought.symbol = steps.symbol AND entry_date >= bought.day
           ASOF LEFT JOIN prices valued ON valued.symbol = steps.symbol AND date >= valued.day
GROUP BY steps.symbol, entry_date, exit_date, n_dates, bought.close"""

TRADING_INPUTS_SQL = f"""
WITH minutes AS MATERIALIZED (
    SELECT *, DATE '1970-01-01' + (epoch(minute_start)::BIGINT // 86400)::INT AS day FROM ({STREAM_MINUTE_BARS_SQL})),
portfolios AS MATERIALIZED ({PORTFOLIO_HISTORY_SQL}),
charts AS MATERIALIZED ({TECHNICAL_INDICATORS_SQL}),
moods AS MATERIALIZED ({MARKET_BREADTH_SQL})
SELECT m.symbol, minute_start, open, high, low, close,
       day_volume - coalesce(lag(day_volume IGNORE NULLS) OVER (PARTITION BY m.symbol, day ORDER BY minute_start), 0)
           AS volume,
       latest.date AS portfolio_date, rank, weight, charts.date AS indicator_date, charts.* EXCLUDE (symbol, date),
       trend_share, market_volatility
FROM minutes m
     ASOF LEFT JOIN (SELECT DISTINCT date FROM portfolios) latest ON day > latest.date
     LEFT JOIN portfolios ON portfolios.date = latest.date AND portfolios.symbol = m.symbol
     ASOF LEFT JOIN charts ON charts.symbol = m.symbol AND day > charts.date
     ASOF LEFT JOIN moods ON day > moods.date"""

WITH_TRADES = f"""{WITH_PAST_SELECTIONS},
steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous_date FROM holdings GROUP BY date
    QUALIFY previous_date IS NOT NULL),
trades AS (
    SELECT date, previous_date, symbol,
           CASE WHEN earlier.rank IS NULL THEN 'enter' WHEN later.rank IS NULL THEN 'leave' ELSE 'keep' END AS action,
           coalesce(later.weight, 0) - coalesce(earlier.weight, 0) AS weight_change
    FROM (SELECT steps.*, symbol, rank, weight FROM steps JOIN holdings USING (date)) later
         FULL JOIN (SELECT steps.*, symbol, rank, weight
                    FROM steps JOIN holdings ON holdings.date = previous_date) earlier
         USING (date, previous_date, symbol))"""

REBALANCE_TRADES_SQL = f"{WITH_TRADES} SELECT * FROM trades"

PORTFOLIO_TURNOVER_SQL = f"""{WITH_TRADES}
SELECT date, previous_date, count(*) FILTER (action = 'enter') AS n_entered,
       count(*) FILTER (action = 'leave') AS n_left, count(*) FILTER (action = 'keep') AS n_kept,
       sum(abs(weight_change)) / 2 AS weight_turnover
FROM trades GROUP BY date, previous_date"""

PORTFOLIO_FORWARD_RETURNS_SQL = f"""{WITH_PAST_SELECTIONS}
SELECT *, product(1 + coalesce(portfolio_return, 0)) OVER (ORDER BY date) AS growth
FROM (SELECT date, count(weight + target_ret_1d) AS n_labelled, sum(weight * target_ret_1d) AS portfolio_return
      FROM holdings GROUP BY date)
     JOIN (SELECT date, avg(target_ret_1d) AS universe_return FROM universe GROUP BY date) USING (date)"""

SCORE_QUINTILE_RETURNS_SQL = f"""{WITH_PAST_SELECTIONS}
SELECT date, quintile, count(*) AS n_symbols, count(target_ret_1d) AS n_labelled, avg(score) AS mean_score,
       avg(target_ret_1d) AS mean_return
FROM (SELECT *, 1 + (5 * (score_rank - 1)) // count(*) OVER (PARTITION BY date) AS quintile FROM placed)
GROUP BY date, quintile"""

FACTOR_RANK_IC_SQL = f"""{WITH_HISTORY},
pairs AS (
    SELECT date, factor, round(x, 9) AS x, round(target_ret_1d, 9) AS y
    FROM past UNPIVOT INCLUDE NULLS (x FOR factor IN ({", ".join(SIGNED_WEIGHTS)}))),
ranks AS (
    SELECT date, factor,
           rank() OVER (PARTITION BY date, factor ORDER BY x)
               + (count(*) OVER (PARTITION BY date, factor, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY date, factor ORDER BY y)
               + (count(*) OVER (PARTITION BY date, factor, y) - 1) / 2 AS rank_y
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT date, factor, count(rank_x) AS n,
       if(n >= 3 AND min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y), corr(rank_x, rank_y), NULL) AS rank_ic
FROM (SELECT DISTINCT date, factor FROM pairs) LEFT JOIN ranks USING (date, factor) GROUP BY date, factor"""

SECTOR_INDEX_RETURNS_SQL = f"""{WITH_HISTORY}
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM (SELECT sector, date, count(*) AS n_symbols, sum(ret_1d * market_cap) / sum(market_cap) AS index_return
      FROM past WHERE {trim_sql("sector")} != '' AND market_cap > 0 AND ret_1d IS NOT NULL GROUP BY sector, date)"""

WEIGHT_CAP_CONVERGED_SQL = f"""{WITH_PAST_SELECTIONS},
attempts (date, cap_bp, symbol, raw, capped, attempt) AS (
    SELECT date, unnest([500, 250])::BIGINT, symbol, inv_vol * (1 + liq_scale), false, 0 FROM holdings
    UNION ALL
    SELECT date, cap_bp, symbol, raw,
           capped OR (raw * (1 - sum(capped::INT) OVER one * cap_bp / 10000)
                      / sum(if(capped, 0, raw)) OVER one > cap_bp / 10000) IS TRUE,
           attempt + 1
    FROM attempts WHERE attempt < 50 WINDOW one AS (PARTITION BY date, cap_bp))
SELECT date, cap_bp, symbol,
       CASE WHEN raw IS NULL THEN NULL
            WHEN count(raw) OVER one * cap_bp <= 10000 THEN 1 / count(raw) OVER one
            WHEN capped THEN cap_bp / 10000
            ELSE raw * (1 - sum(capped::INT) OVER one * cap_bp / 10000) / sum(if(capped, 0, raw)) OVER one
       END AS weight
FROM attempts WHERE attempt = 50 WINDOW one AS (PARTITION BY date, cap_bp)"""

_PAIR_STATISTICS = ", ".join(
    f"""{{factor_a: '{a}', factor_b: '{b}', n: count({a} + {b}),
         correlation: if(min({a} + 0 * {b}) < max({a} + 0 * {b}) AND min({b} + 0 * {a}) < max({b} + 0 * {a}),
                         corr({a}, {b}), NULL)}}"""
    for a, b in combinations(sorted(CLIPPED_COLUMNS), 2)
)

FACTOR_CORRELATIONS_SQL = f"""{WITH_PANEL}
SELECT unnest(pairs, recursive := true) FROM (SELECT [{_PAIR_STATISTICS}] AS pairs FROM panel)"""

CORRELATED_PEERS_SQL = f"""{WITH_SELECTION},
moves AS (SELECT symbol, date, ret_1d FROM panel WHERE ret_1d IS NOT NULL)
SELECT symbol, peer, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS peer_rank,
       n_days, correlation
FROM (SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, corr(a.ret_1d, b.ret_1d) AS correlation
      FROM (FROM moves SEMI JOIN chosen USING (symbol)) a JOIN moves b ON a.date = b.date AND a.symbol != b.symbol
      GROUP BY a.symbol, b.symbol HAVING n_days >= 60 AND {_NONZERO_VARIANCE_CONDITION})
QUALIFY peer_rank <= 5"""

COMOVEMENT_GROUPS_SQL = f"""{WITH_PANEL},
moves AS (SELECT symbol, industry, date, ret_1d FROM panel WHERE ret_1d IS NOT NULL AND {trim_sql("industry")} != ''),
links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other
    FROM moves a JOIN moves b ON a.industry = b.industry AND a.date = b.date AND a.symbol != b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 60 AND {_NONZERO_VARIANCE_CONDITION} AND corr(a.ret_1d, b.ret_1d) >= 0.5),
reachable (symbol, other) AS (
    SELECT symbol, symbol FROM panel
    UNION
    SELECT reachable.symbol, links.other FROM reachable JOIN links ON reachable.other = links.symbol)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol"""
