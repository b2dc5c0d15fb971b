"""Forward return and turnover metrics for historical scores and portfolios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, product

from factorloom.functions.text import has_text
from factorloom.operators.calendar import build_calendar
from factorloom.operators.columns import unpivot_records
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.ranking import (
    with_average_rank,
    with_average_ranks,
    with_row_number,
)
from factorloom.operators.scoring import score_order
from factorloom.schema import LABEL
from factorloom.scratch import materialize, pin


def with_score_rank(scored: DataFrame, date_groups: Groups) -> DataFrame:
    """Add ``score_rank``, the 1-based row number in score order across each date's whole universe."""
    return with_row_number(scored, date_groups, score_order(), "score_rank")


def rebalance_trades(history: DataFrame) -> DataFrame:
    """Compute the rebalancing trades between consecutive portfolios, ignoring price drift.

    Returns one row per symbol held on either date. ``action`` is ``enter``, ``leave`` or ``keep``, and a
    missing or NULL weight counts as 0 in ``weight_change``.
    """
    history = pin(history.select("date", "symbol", "weight"))
    side_exprs = {
        "after": {
            "date": "date",
            "previous_date": "previous_day",
            "held": "1",
            "change": "nvl(weight, 0)",
        },
        "before": {
            "date": "next_day",
            "previous_date": "date",
            "held": "-1",
            "change": "-nvl(weight, 0)",
        },
    }
    return (
        unpivot_records(
            history.join(build_calendar(history), "date"), "side", side_exprs, "symbol"
        )
        .filter("date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy("date", "previous_date", "symbol")
        .agg(
            expr(
                "CASE sum(held) WHEN 1 THEN 'enter' WHEN -1 THEN 'leave' ELSE 'keep' END AS action"
            ),
            expr("sum(change) AS weight_change"),
        )
    )


def portfolio_turnover(history: DataFrame) -> DataFrame:
    """Compute weight turnover and counts of added, removed and retained symbols for each date after the first."""
    return (
        rebalance_trades(history)
        .groupBy("date", "previous_date")
        .agg(
            expr("count_if(action = 'enter') AS n_entered"),
            expr("count_if(action = 'leave') AS n_left"),
            expr("count_if(action = 'keep') AS n_kept"),
            expr("sum(abs(weight_change)) / 2 AS weight_turnover"),
        )
    )


def forward_returns(history: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each date's next-bar portfolio return, equal-weighted universe return and cumulative ``growth``."""
    portfolio_returns = history.groupBy("date").agg(
        expr(f"count(weight * {LABEL}) AS n_labelled"),
        expr(f"sum(weight * {LABEL}) AS portfolio_return"),
    )
    universe_returns = universe.groupBy("date").agg(
        expr(f"avg({LABEL}) AS universe_return")
    )
    return portfolio_returns.join(universe_returns, "date").withColumn(
        "growth", cumulative_growth("portfolio_return")
    )


def quintile_returns(scored: DataFrame, date_groups: Groups) -> DataFrame:
    """Compute the mean score and forward return per date and score quintile; quintile 1 has the best scores."""
    ranked = with_score_rank(
        scored.select("date", "symbol", "score", LABEL), date_groups
    )
    return (
        with_group_stats(ranked, date_groups, {"n": "count(*)"})
        .groupBy("date", expr("1 + (5 * (score_rank - 1)) DIV n AS quintile"))
        .agg(
            expr("count(*) AS n_symbols"),
            expr(f"count({LABEL}) AS n_labelled"),
            expr("avg(score) AS mean_score"),
            expr(f"avg({LABEL}) AS mean_return"),
        )
    )


def rank_ic(panel: DataFrame, date_groups: Groups, factors: Sequence[str]) -> DataFrame:
    """Compute each factor's rank IC (Spearman correlation with the forward return) per date.

    Values equal to nine decimals are ties. Rows missing either value are retained as NULLs, so a date with no
    complete pairs still appears in the output. NULLs sort first and shift the factor's other ranks by a constant,
    which does not affect the correlation. Returns are ranked for all factors in one sort, before unpivoting.
    """
    round_exprs = (f"round({name}, 9) AS {name}" for name in (*factors, LABEL))
    rounded = panel.selectExpr("date", "symbol", *round_exprs)
    rounded = rounded if date_groups.small else materialize(rounded)
    label_ranks = with_average_ranks(
        rounded,
        date_groups,
        LABEL,
        {f"_y_{name}": f"{name} IS NOT NULL" for name in factors},
    )
    factor_exprs = {name: {"x": f"nvl2({LABEL}, {name}, NULL)"} for name in factors}
    pair_exprs = {
        name: exprs | {"y": f"_y_{name}"} for name, exprs in factor_exprs.items()
    }
    pairs = unpivot_records(label_ranks, "factor", pair_exprs, "date", "symbol")
    factor_values = unpivot_records(rounded, "factor", factor_exprs, "date")
    ranked = with_average_rank(
        pairs, date_groups.within("factor"), "x", "rank_x", census=factor_values
    )
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        ranked.selectExpr(
            "date", "factor", "nvl2(x, rank_x, NULL) AS x", "nvl2(x, y, NULL) AS y"
        )
        .groupBy("date", "factor")
        .agg(
            expr("count(x) AS n"),
            expr(
                f"if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), {correlation}, NULL) AS rank_ic"
            ),
        )
    )


def sector_indexes(panel: DataFrame) -> DataFrame:
    """Compute each sector's daily market-cap-weighted return and index level (base 100)."""
    return (
        panel.filter(f"{has_text('sector')} AND market_cap > 0 AND ret_1d IS NOT NULL")
        .groupBy("sector", "date")
        .agg(
            expr("count(*) AS n_symbols"),
            expr("sum(ret_1d * market_cap) / sum(market_cap) AS index_return"),
        )
        .withColumn("index_level", 100 * cumulative_growth("index_return", "sector"))
    )


def cumulative_growth(return_col: str, *partition_cols: str) -> Column:
    """Return the cumulative product of 1 + return. Expects one row per date in each window partition."""
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return product(expr(f"1 + nvl({return_col}, 0)")).over(cumulative_window)
