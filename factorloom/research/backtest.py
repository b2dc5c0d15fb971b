"""Backtest historical portfolios and report performance by date, position and calendar period.

The backtest starts in cash, rebalances at each portfolio date's close, and pays ``cost_rate`` on every trade.
Weights drift with prices between rebalances. Prices are forward-filled from the latest positive close; a symbol with
no price has zero return. A NULL weight is treated as 0, but the symbol still counts as held.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, product

from factorloom.functions.numeric import double, growth
from factorloom.operators.as_of import join_as_of
from factorloom.operators.calendar import build_calendar
from factorloom.operators.columns import with_sql
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.research.performance import cumulative_growth
from factorloom.scratch import pin

COST_RATE = 0.001
TRADING_DAYS_PER_YEAR = 252

_SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY date"


def compute_net_returns(
    history_df: DataFrame, bars_df: DataFrame, cost_rate: float = COST_RATE
) -> DataFrame:
    """Compute gross and net returns, traded weight and compounded ``net_growth`` for each date."""
    return _aggregate_daily_returns(_compute_rebalances(history_df, bars_df), cost_rate)


def position_journal(
    history_df: DataFrame, bars_df: DataFrame, cost_rate: float = COST_RATE
) -> DataFrame:
    """Return one row per position, defined as consecutive portfolio dates on which a symbol is held.

    A position ends on ``exit_date``, or on the last date if it is still open. Returns over that period are relative to
    the entry price. ``profit`` is net of the position's transaction costs and expressed as a fraction of initial
    capital, so position profits sum to the backtest's total profit.
    """
    rebalances_df = pin(_compute_rebalances(history_df, bars_df))
    daily_df = _aggregate_daily_returns(rebalances_df, cost_rate)
    capital_df = daily_df.selectExpr(
        "date", "lag(net_growth, 1, 1D) OVER (ORDER BY date) AS capital"
    )
    entry_expr = f"last(if(was_held, NULL, struct(date, price)), true) OVER ({_SYMBOL_DATE_WINDOW}) AS entry"
    changes_df = rebalances_df.join(capital_df, "date").selectExpr("*", entry_expr)
    return_since_entry = growth("price", "entry.price")
    aggregations = {
        "exit_date": "max(date) FILTER (WHERE NOT held)",
        "n_dates": "count_if(held)",
        "entry_price": "max(entry.price)",
        "end_price": "max_by(price, date)",
        "position_return": f"max_by({return_since_entry}, date)",
        "best_return": f"max({return_since_entry})",
        "worst_return": f"min({return_since_entry})",
        "profit": f"sum(capital * (old_weight * gain - (1 + gross_return) * traded * {double(cost_rate)}))",
    }
    by_position = changes_df.groupBy("symbol", F.expr("entry.date AS entry_date"))
    return by_position.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def backtest_report(
    history_df: DataFrame,
    universe_df: DataFrame,
    bars_df: DataFrame,
    cost_rate: float = COST_RATE,
) -> DataFrame:
    """Report return, annualized risk and drawdown against a benchmark by month, by year and overall (``all``).

    The benchmark is an equal-weighted portfolio of the previous date's full universe, with no transaction costs.
    """
    constituents_df = _build_position_changes(
        universe_df.withColumn("weight", lit(0.0)), bars_df
    ).filter("was_held")
    benchmark_df = constituents_df.groupBy("date").agg(avg("gain").alias("market"))
    daily_df = compute_net_returns(history_df, bars_df, cost_rate).join(
        benchmark_df, "date", "left"
    )
    period_expr = (
        "explode(array(left(string(date), 7), left(string(date), 4), 'all')) AS period"
    )
    daily_df = (
        daily_df.fillna(0.0, "market")
        .selectExpr("*", period_expr)
        .withColumn("value", cumulative_growth("net_return", "period"))
    )
    daily_df = with_sql(
        daily_df,
        {"peak": "greatest(max(value) OVER (PARTITION BY period ORDER BY date), 1)"},
    )

    def annualized_stddev(expr: str) -> str:
        return f"sqrt({TRADING_DAYS_PER_YEAR}) * stddev_samp({expr})"

    volatility = annualized_stddev("net_return")
    return daily_df.groupBy("period").agg(
        F.expr("count(*) AS n_dates"),
        (product(1 + col("net_return")) - 1).alias("total_return"),
        (product(1 + col("market")) - 1).alias("benchmark_return"),
        F.expr(f"{volatility} AS volatility"),
        F.expr(f"{annualized_stddev('net_return - market')} AS tracking_error"),
        F.expr(
            f"if({volatility} >= 1e-9, {TRADING_DAYS_PER_YEAR} * avg(net_return) / ({volatility}), NULL) AS sharpe"
        ),
        F.expr("max(1 - value / peak) AS max_drawdown"),
        F.expr("sum(traded_weight) AS traded_weight"),
    )


def _build_position_changes(history_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return one row per date for each symbol held on that date (``held``) or the previous one (``was_held``).

    Each row includes ``weight``, ``old_weight``, ``price`` and ``gain``, the price return since the previous date.
    """
    history_df = pin(
        history_df.selectExpr("date", "symbol", "nvl(weight, 0) AS weight")
    )
    stack_expr = "stack(2, date, weight, NULL, next_day, NULL, weight) AS (date, weight, old_weight)"
    stacked_df = (
        history_df.join(build_calendar(history_df), "date")
        .selectExpr("symbol", stack_expr)
        .filter("date IS NOT NULL")
    )
    changes_df = stacked_df.groupBy("symbol", "date").agg(
        F.expr("count(weight) > 0 AS held"),
        F.expr("count(old_weight) > 0 AS was_held"),
        F.expr("nvl(sum(weight), 0) AS weight"),
        F.expr("nvl(sum(old_weight), 0) AS old_weight"),
    )
    prices_df = (
        bars_df.filter("close > 0")
        .join(history_df, "symbol", "left_semi")
        .selectExpr("symbol", "date", "close AS price")
    )
    priced_df = join_as_of(changes_df, prices_df, ["symbol"], same_day=True)
    priced_df = with_sql(
        priced_df,
        {"old_price": f"if(was_held, lag(price) OVER ({_SYMBOL_DATE_WINDOW}), NULL)"},
    )
    return with_sql(priced_df, {"gain": f"nvl({growth('price', 'old_price')}, 0)"})


def _compute_rebalances(history_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return position changes with each date's ``gross_return`` and each position's ``traded`` weight."""
    changes_df = with_group_stats(
        _build_position_changes(history_df, bars_df),
        Groups.bounded("date"),
        {"gross_return": "sum(old_weight * gain)"},
    )
    return with_sql(
        changes_df,
        {
            "traded": "abs(weight - nvl(try_divide(old_weight * (1 + gain), 1 + gross_return), 0))"
        },
    )


def _aggregate_daily_returns(rebalances_df: DataFrame, cost_rate: float) -> DataFrame:
    daily_df = rebalances_df.groupBy("date", "gross_return").agg(
        F.sum("traded").alias("traded_weight")
    )
    daily_df = daily_df.withColumn("cost", col("traded_weight") * cost_rate)
    daily_df = with_sql(daily_df, {"net_return": "(1 + gross_return) * (1 - cost) - 1"})
    return daily_df.withColumn("net_growth", cumulative_growth("net_return"))
