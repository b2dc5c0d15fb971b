"""Industry and market neutralization of a factor (two-way fixed effects)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from factorloom.operators.columns import with_sql
from factorloom.operators.components import connected_components
from factorloom.operators.groups import (
    GROUP_ROWS,
    Groups,
    join_group_stats,
    broadcast_if_small,
    join_null_safe,
    with_group_stats,
)
from factorloom.scratch import pin

_CELL_KEY = ("date", "industry", "market")
# Maximum absolute mean residual per market, relative to the date's largest absolute cell mean.
_CONVERGENCE_TOLERANCE = 1e-12


def with_residual(
    panel: DataFrame, column: str, block_markets: int = 2000, max_steps: int = 500
) -> DataFrame:
    """Add the ``residual`` of a per-date least-squares regression of ``column`` on industry and market effects.

    Rows where the column is NULL are dropped; a NULL industry or market is treated as its own category.

    The fit uses only the count and mean of each (industry, market) cell, so no task loads a whole date or
    industry. Industry effects are removed by demeaning, and market effects by the conjugate gradient method,
    for all dates at once. Each iteration solves blocks of markets exactly. Markets connected through shared
    industries are in the same block, so the solver converges in one or two iterations unless a connected
    component exceeds ``block_markets`` and has to be split.

    Raises:
        ArithmeticError: if the solver does not converge within ``max_steps``. No approximate result is returned.
    """
    non_null_df = panel.where(f"{column} IS NOT NULL")
    cells = pin(
        non_null_df.groupBy(*_CELL_KEY).agg(
            expr("double(count(*)) AS n"), expr(f"avg({column}) AS mean")
        )
    )
    date_groups = Groups.measure(cells, "date")
    market_counts = cells.select("date", "market").distinct().groupBy("date").count()
    max_markets_per_date, num_market_dates = market_counts.selectExpr(
        "nvl(max(count), 1)", "nvl(sum(count), 0)"
    ).first()

    cells = (
        _assign_blocks(cells, block_markets)
        if max_markets_per_date > block_markets
        else with_sql(cells, {"block": "0L"})
    )
    cells = with_group_stats(cells, date_groups, {"scale": "max(abs(mean))"})
    cells = with_group_stats(
        cells,
        date_groups.within("industry"),
        {"size": "sum(n)", "total": "sum(n * mean)"},
    )
    initial_state = {
        "error": "nvl(try_divide(mean - total / size, scale), 0)",
        "direction": "0D",
    }
    cells = pin(with_sql(cells, initial_state))
    steps = 0
    while not _has_converged(cells):
        if (steps := steps + 1) > max_steps:
            raise ArithmeticError(
                f"Market effects didn't settle in {max_steps} steps; raise block_markets"
            )
        cells = pin(_run_solver_step(cells, date_groups, num_market_dates))

    fitted = cells.selectExpr(
        *_CELL_KEY, "mean - error * scale AS _fitted", f"bigint(n) AS {GROUP_ROWS}"
    )
    return with_sql(
        join_group_stats(non_null_df, fitted, _CELL_KEY),
        {"residual": f"{column} - _fitted"},
    ).drop("_fitted")


def _assign_blocks(cells: DataFrame, block_markets: int) -> DataFrame:
    """Assign each market a ``block`` by connected component, hash-partitioning components that are too large."""
    cells = with_sql(cells, {"node": "concat_ws(' ', 'market', market)"})
    components = connected_components(
        cells.selectExpr("node", "concat_ws(' ', 'industry', industry)").distinct()
    )
    markets = pin(
        cells.groupBy("node").agg(count("*").alias("cells")).join(components, "node")
    )
    markets = with_group_stats(
        markets, Groups.measure(markets, "root"), {"markets": "count(*)"}
    )
    block_expr = f"xxhash64(root, pmod(xxhash64(node), ceil(markets / {block_markets}))) AS block"
    return pin(
        join_group_stats(
            cells,
            markets.selectExpr("node", block_expr, f"cells AS {GROUP_ROWS}"),
            ["node"],
        ).drop("node")
    )


def _has_converged(cells: DataFrame) -> bool:
    exceeds_tolerance = expr(
        f"nanvl(abs(sum(n * error) / sum(n)), 0) > {_CONVERGENCE_TOLERANCE} AS biased"
    )
    return (
        cells.groupBy("date", "market").agg(exceeds_tolerance).where("biased").isEmpty()
    )


def _run_solver_step(
    cells: DataFrame, date_groups: Groups, num_market_dates: int
) -> DataFrame:
    """Run one conjugate gradient iteration to reduce each date's squared ``error``.

    The search direction is the block solution, orthogonalized against the previous ``direction``.
    """
    blocks = _build_normal_equations(cells).groupBy("date", "block")
    effects = pin(
        blocks.applyInPandas(_solve_block, "date date, market string, effect double")
    )
    updated = join_null_safe(
        cells, broadcast_if_small(effects, num_market_dates), ["date", "market"]
    )
    updated = with_group_stats(
        updated, date_groups.within("industry"), {"absorbed": "sum(n * effect)"}
    )
    updated = with_sql(updated, {"effect": "effect - absorbed / size"})
    inner_products = {
        "own": "sum(n * effect * effect)",
        "across": "sum(n * effect * direction)",
        "earlier": "sum(n * direction * direction)",
        "gain": "sum(n * effect * error)",
    }
    updated = with_group_stats(updated, date_groups, inner_products)
    # Restart the search if the directions are nearly parallel: orthogonalizing would leave only rounding error.
    projection_coef = (
        "if(pow(across, 2) < (1 - 1e-9) * own * earlier, across / earlier, 0)"
    )
    updated = with_sql(
        updated,
        {
            "direction": f"effect - {projection_coef} * direction",
            "own": f"own - {projection_coef} * across",
        },
    )
    return with_sql(
        updated, {"error": "error - nvl(try_divide(gain, own), 0) * direction"}
    ).select(*cells.columns)


def _build_normal_equations(cells: DataFrame) -> DataFrame:
    """Build the normal equations for each block's market effects, after demeaning by industry."""
    industries = cells.groupBy("date", "block", "industry", "size")
    return (
        industries.agg(expr("collect_list(struct(market, n, error)) AS cells"))
        .selectExpr("*", "explode(cells) AS a")
        .selectExpr("*", "explode(cells) AS b")
        .groupBy("date", "block", expr("a.market AS market"), expr("b.market AS other"))
        .agg(
            expr(
                "sum(a.n * (if(a.market <=> b.market, size, 0) - b.n) / size) AS coefficient"
            ),
            expr("sum(if(a.market <=> b.market, a.n * a.error, 0)) AS excess"),
            expr("sum(a.n) AS n"),
        )
    )


def _solve_block(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one (date, block) group.

    Effects may be identified only up to a constant; any solution gives the same fit.
    """
    market_index = {
        market: i for i, market in enumerate(dict.fromkeys(equations["market"]))
    }
    row_idx, col_idx = (
        [market_index[market] for market in equations[column]]
        for column in ("market", "other")
    )
    matrix = np.zeros((len(market_index), len(market_index)))
    matrix[row_idx, col_idx] = equations["coefficient"]
    # A converged block gets zero effects while other dates keep iterating.
    needs_update = (
        equations["excess"].abs() > _CONVERGENCE_TOLERANCE / 2 * equations["n"]
    ).any()
    effect, *_ = np.linalg.lstsq(
        matrix, np.bincount(row_idx, equations["excess"]) * needs_update, rcond=1e-13
    )
    return pd.DataFrame(
        {
            "date": equations["date"].iloc[0],
            "market": list(market_index),
            "effect": effect,
        }
    )
