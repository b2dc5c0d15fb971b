"""Build ranked, weighted portfolios from cross-sections.

Each group of rows produces its own portfolio, so the same plan handles the latest date, all
historical dates at once, and parameter sweeps.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from factorloom.operators.columns import unpivot_records, select_existing
from factorloom.operators.groups import Groups, max_group_rows
from factorloom.operators.scoring import PEER_COLUMNS, with_score
from factorloom.operators.selection import cap_per_sector, top_n_with_backfill
from factorloom.operators.universe import (
    SCREEN_COLUMNS,
    investable_universe,
    latest_cross_section,
)
from factorloom.operators.weights import (
    RAW_WEIGHTS,
    RISK_COLUMNS,
    with_all_weights,
    with_weight,
)
from factorloom.schema import BAR_KEY
from factorloom.scratch import materialize, pin
from factorloom.settings import DEFAULT_SELECTION, SelectionSettings


def selection_input_columns(
    settings: SelectionSettings = DEFAULT_SELECTION,
) -> tuple[str, ...]:
    """Return the panel columns used by screening, scoring and weighting."""
    return (
        *BAR_KEY,
        *SCREEN_COLUMNS,
        *PEER_COLUMNS,
        *settings.recipe.columns,
        *RISK_COLUMNS,
    )


def materialize_latest_cross_section(
    panel: DataFrame, latest_date: date | None = None
) -> tuple[DataFrame, Groups]:
    """Return the latest cross-section with its lineage truncated, and its date group with its size measured.

    If ``latest_date`` is given, only that date is read.
    """
    panel = panel if latest_date is None else latest_cross_section(panel, latest_date)
    latest_date, symbol_count = panel.groupBy("date").count().orderBy(
        desc("date")
    ).first() or (None, 0)
    groups = Groups(("date",), small=symbol_count <= max_group_rows(panel.sparkSession))
    rows = latest_cross_section(panel, latest_date)
    # Each partition of a large panel holds few rows for any one date, so rebalance into fewer partitions.
    return pin(rows if groups.small else rows.hint("rebalance")), groups


def score_universe(
    rows: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Screen each group and score the remaining rows."""
    universe = investable_universe(rows, groups, settings)
    # Scoring large groups takes several passes, so materialize to avoid recomputing the screens.
    return with_score(
        universe if groups.small else materialize(universe), groups, settings.recipe
    )


def choose_holdings(
    scored: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Select and rank each group's holdings."""
    holdings = top_n_with_backfill(scored, groups, settings.size, settings.sector_quota)
    return (
        holdings
        if settings.sector_cap is None
        else cap_per_sector(holdings, groups, settings.sector_cap)
    )


def build_portfolio(
    scored: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Select, rank and weight each group's holdings."""
    return with_weight(
        choose_holdings(scored, groups, settings),
        groups,
        settings.method,
        settings.weight_cap,
    )


def select_portfolio(
    rows: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Run the full selection pipeline: screen, score, select, rank and weight."""
    return build_portfolio(score_universe(rows, groups, settings), groups, settings)


def sweep_settings(
    rows: DataFrame,
    groups: Groups,
    sizes: Sequence[int],
    quotas: Sequence[int],
    base_settings: SelectionSettings = DEFAULT_SELECTION,
) -> DataFrame:
    """Build portfolios for every combination of size, sector quota, optional screens and weighting method.

    Settings become columns, and rows are exploded only at the first stage that uses each setting, so scores
    are reused across quotas and holdings are reused across methods.
    """
    settings = replace(
        base_settings,
        size="portfolio_size",
        sector_quota="sector_quota",
        use_index="use_index",
        exclude_konex="exclude_konex",
    )
    variants = (
        select_existing(rows, [*groups.keys, *selection_input_columns(base_settings)])
        .withColumn("portfolio_size", explode(lit(list(sizes)).cast("array<bigint>")))
        .withColumn("use_index", expr("explode(array(true, false))"))
        .withColumn("exclude_konex", expr("explode(array(true, false))"))
    )
    universe_groups = groups.within("portfolio_size", "use_index", "exclude_konex")
    portfolio_groups = universe_groups.within("sector_quota")
    scored = score_universe(variants, universe_groups, settings).withColumn(
        "sector_quota", explode(lit(list(quotas)).cast("array<bigint>"))
    )
    weighted = with_all_weights(
        choose_holdings(scored, portfolio_groups, settings),
        portfolio_groups,
        base_settings.weight_cap,
    )
    columns_by_method = {
        method: {"weight": f"weight_{method}"} for method in RAW_WEIGHTS
    }
    return unpivot_records(
        weighted,
        "method",
        columns_by_method,
        *portfolio_groups.keys,
        "symbol",
        "score",
        "rank",
    )
