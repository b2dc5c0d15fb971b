"""Adjust stored price history to a consistent scale when the broker restates part of it after a stock split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from factorloom.functions.numeric import finite_or_null, safe_divide
from factorloom.operators.bars import clean_bars, filter_by_symbols
from factorloom.operators.columns import with_sql
from factorloom.operators.groups import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
)
from factorloom.operators.histories import copartition_with_bars
from factorloom.operators.ranking import first_per_key
from factorloom.schema import BAR_KEY, PRICE_COLUMNS
from factorloom.scratch import materialize, pin

# Minimum matched closes for a reliable ratio, and the relative tolerance for treating ratios as equal.
MIN_MATCHES = 20
TOLERANCE = 0.02

RESPONSE_KEY = ["symbol", "fetched_at", "response_id"]


def estimate_price_ratios(
    incoming: DataFrame, stored: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Estimate the ``price_ratio`` of incoming to stored closes for each series where most ratios agree.

    The estimate is the median ratio, or 1 if that is within tolerance of 1. ``n_bars``, ``first_date`` and
    ``last_date`` describe the bars that match the median. A series must have at most one incoming bar per day.
    """
    stored_closes = stored.selectExpr(*BAR_KEY, "close AS stored_close")
    matched = incoming.join(stored_closes, list(BAR_KEY)).filter(
        "close > 0 AND stored_close > 0"
    )
    ratios = matched.selectExpr(*series_keys, "date", "close / stored_close AS ratio")
    within_tolerance = (
        f"try_divide(ratio, usual) BETWEEN 1 - {TOLERANCE} AND 1 + {TOLERANCE}"
    )
    agg_exprs = {
        "n_matches": "count(*)",
        "n_bars": f"count_if({within_tolerance})",
        "first_date": f"min(date) FILTER (WHERE {within_tolerance})",
        "last_date": f"max(date) FILTER (WHERE {within_tolerance})",
        "price_ratio": f"max(if(usual BETWEEN 1 - {TOLERANCE} AND 1 + {TOLERANCE}, 1, usual))",
    }
    return (
        ratios.selectExpr(
            "*", f"median(ratio) OVER (PARTITION BY {', '.join(series_keys)}) AS usual"
        )
        .groupBy(*series_keys)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        .filter(f"n_matches >= {MIN_MATCHES} AND 2 * n_bars > n_matches")
        .drop("n_matches")
    )


def estimate_response_scales(candles: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Estimate each response's ``price_ratio`` to the raw bars, omitting responses without a reliable ratio.

    Most responses have too few candles to qualify, so raw bars are typically cleaned for only a few symbols.
    """
    closes = materialize(candles.select(*RESPONSE_KEY, "date", "position", "close"))
    eligible_responses = pin(
        closes.groupBy("symbol", "response_id")
        .count()
        .filter(f"count >= {MIN_MATCHES}")
    )
    response_ids = broadcast_if_small(
        eligible_responses.select("response_id"), eligible_responses.count()
    )
    # Deduplicating to each response's last candle per day shares this shuffle with the join to the stored bars.
    partitioned = join_null_safe(
        closes, response_ids, ["response_id"], "left_semi"
    ).repartition(*BAR_KEY)
    daily_closes = first_per_key(
        partitioned, [*BAR_KEY, "response_id"], [desc("position")]
    )
    symbols = pin(eligible_responses.select("symbol").distinct())
    # Filter only if the symbols can be broadcast: a shuffle join would send all polls of a symbol to one task.
    stored = clean_bars(
        filter_by_symbols(raw_bars, symbols)
        if fits_broadcast(symbols, symbols.count())
        else raw_bars
    )
    return estimate_price_ratios(daily_closes, stored, RESPONSE_KEY).select(
        *RESPONSE_KEY, "price_ratio"
    )


def adjust_for_splits(
    history: DataFrame, scales: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Adjust each bar in a merged history to the price scale of its symbol's latest response.

    Raw bars have scale 1, and a response with no ratio in ``scales`` inherits the previous response's ratio.
    Prices are multiplied by ``price_factor`` and volumes are divided by it. If the history is deduplicated from
    stored ``versions``, pass them to avoid recomputing it when looking up the bars' source responses.
    """
    known_scales = scales.filter("price_ratio IS NOT NULL")
    scales = known_scales.selectExpr(
        "symbol", "struct(fetched_at, response_id) AS since", "price_ratio"
    )
    restated_symbols = pin(
        known_scales.filter("price_ratio != 1").select("symbol").distinct()
    )
    versions = history if versions is None else versions
    affected_bars = versions.join(
        broadcast_if_small(restated_symbols, restated_symbols.count()),
        "symbol",
        "left_semi",
    )

    # A history has one bar per day, so a symbol needs factors for at most as many responses as it has days.
    source_expr = expr(
        "if(response_id IS NULL, NULL, struct(fetched_at, response_id)) AS origin"
    )
    sources = (
        affected_bars.select("symbol", source_expr).distinct().join(scales, "symbol")
    )
    source_scale = "nvl(max_by(price_ratio, since) FILTER (WHERE since <= origin), 1)"
    factors = sources.groupBy(
        "symbol", expr("nvl(string(origin.response_id), '') AS answer")
    ).agg(
        expr(
            f"{safe_divide('max_by(price_ratio, since)', source_scale)} AS price_factor"
        )
    )
    # Use symbol as the only join key to avoid reshuffling the bars.
    factor_map = expr(
        "map_from_entries(collect_list(struct(answer, price_factor))) AS _factors"
    )
    joined = history.join(
        copartition_with_bars(factors.groupBy("symbol").agg(factor_map), history),
        "symbol",
        "left",
    )
    factor_expr = "nvl(try_element_at(_factors, nvl(string(response_id), '')), 1D) AS price_factor"
    adjustments = {
        name: finite_or_null(f"{name} * price_factor") for name in PRICE_COLUMNS
    } | {"volume": safe_divide("volume", "price_factor")}
    return with_sql(joined.select(*history.columns, expr(factor_expr)), adjustments)
