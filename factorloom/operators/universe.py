"""Screens that filter a cross-section down to the investable universe.

Screens run in order, and each computes its counts and quantiles over the rows that passed the earlier
ones. A screen flags failing rows rather than dropping them, so the same screens produce the universe,
the funnel and the reason for each exclusion.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from factorloom.functions.numeric import double
from factorloom.operators.columns import existing_columns, with_sql
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.quantiles import with_quantile
from factorloom.schema import INDEX_FLAGS
from factorloom.settings import DEFAULT_SELECTION, SelectionSettings

STARTUP_BOARD = "KONEX"
SCREEN_COLUMNS = (*INDEX_FLAGS, "market_cap", "value_traded", "market")

_NOT_EXCLUDED = "excluded_by IS NULL"
_SCREEN_RESULT_DEFAULTS = {
    "excluded_by": "string(NULL)",
    "size_cut": double(None),
    "liquidity_cut": double(None),
}


def latest_cross_section(
    panel: DataFrame, target_date: date | None = None
) -> DataFrame:
    """Return the panel's rows on ``target_date`` (default: the latest). Symbols with no bar that day are omitted."""
    target_date = target_date or panel.agg(F.max("date")).first()[0]
    return panel.filter(col("date") == lit(target_date))


def mark_screens(
    rows: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Run the four screens on each group, skipping any whose column is missing.

    Adds ``excluded_by`` (``index``, ``size``, ``liquidity``, ``market``, or NULL if the row passes), and
    the ``size_cut`` and ``liquidity_cut`` thresholds applied to the group.
    """
    rows = with_sql(rows, _SCREEN_RESULT_DEFAULTS)
    for screen in _SCREENS:
        rows = screen(rows, groups, settings)
    return rows


def investable_universe(
    rows: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Return the rows that pass every screen, unchanged. There may be fewer than the portfolio size."""
    rows = with_sql(rows, _SCREEN_RESULT_DEFAULTS)
    for screen in _SCREENS:
        rows = screen(rows, groups, settings).filter(_NOT_EXCLUDED)
    return rows.drop(*_SCREEN_RESULT_DEFAULTS)


def universe_funnel(
    rows: DataFrame, groups: Groups, settings: SelectionSettings = DEFAULT_SELECTION
) -> DataFrame:
    """Return each group's row count after every screen, along with its quantile thresholds."""
    aggregations = {
        "n_start": "count(*)",
        "n_members": f"count_if({_is_index_member_sql(rows)})",
        "n_after_index": f"count_if({_NOT_EXCLUDED} OR excluded_by IN ('size', 'liquidity', 'market'))",
        "n_after_size": f"count_if({_NOT_EXCLUDED} OR excluded_by IN ('liquidity', 'market'))",
        "n_after_liquidity": f"count_if({_NOT_EXCLUDED} OR excluded_by = 'market')",
        "n_final": f"count_if({_NOT_EXCLUDED})",
        "size_cut": "max(size_cut)",
        "liquidity_cut": "max(liquidity_cut)",
    }
    flagged = mark_screens(rows, groups, settings)
    return flagged.groupBy(*groups.keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def _is_index_member_sql(rows: DataFrame) -> str:
    return f"({' OR '.join(f'{flag} IS TRUE' for flag in existing_columns(rows, INDEX_FLAGS)) or 'false'})"


def _mark_excluded(rows: DataFrame, screen_name: str, condition: str) -> DataFrame:
    return with_sql(
        rows,
        {
            "excluded_by": f"coalesce(excluded_by, if({condition}, '{screen_name}', NULL))"
        },
    )


def _screen_index(
    rows: DataFrame, groups: Groups, settings: SelectionSettings
) -> DataFrame:
    """Exclude non-members if there are enough index members to fill the portfolio."""
    if not settings.use_index or not existing_columns(rows, INDEX_FLAGS):
        return rows
    is_member = _is_index_member_sql(rows)
    with_counts = with_group_stats(rows, groups, {"_members": f"count_if({is_member})"})
    should_exclude = (
        f"{settings.use_index} AND _members >= {settings.size} AND NOT {is_member}"
    )
    return _mark_excluded(with_counts, "index", should_exclude).drop("_members")


def _screen_size(
    rows: DataFrame, groups: Groups, settings: SelectionSettings
) -> DataFrame:
    return _screen_below_quantile(
        rows, groups, "size", "market_cap", settings.size_quantile, settings.size
    )


def _screen_liquidity(
    rows: DataFrame, groups: Groups, settings: SelectionSettings
) -> DataFrame:
    return _screen_below_quantile(
        rows,
        groups,
        "liquidity",
        "value_traded",
        settings.liquidity_quantile,
        settings.size,
    )


def _screen_market(
    rows: DataFrame, _: Groups, settings: SelectionSettings
) -> DataFrame:
    """Exclude the start-up board (KONEX). This screen runs last, so those rows still count toward the quantiles."""
    if "market" not in rows.columns:
        return rows
    return _mark_excluded(
        rows, "market", f"{settings.exclude_konex} AND market = '{STARTUP_BOARD}'"
    )


_SCREENS = (_screen_index, _screen_size, _screen_liquidity, _screen_market)


def _screen_below_quantile(
    rows: DataFrame,
    groups: Groups,
    screen_name: str,
    column: str,
    probability: float,
    portfolio_size: int | str,
) -> DataFrame:
    """Exclude NULLs and values below a quantile, if more than ``portfolio_size`` rows are still eligible."""
    if column not in rows.columns:
        return rows
    rows = with_quantile(
        rows, groups, f"if({_NOT_EXCLUDED}, {column}, NULL)", probability, "_cut"
    )
    rows = with_group_stats(rows, groups, {"_in_play": f"count_if({_NOT_EXCLUDED})"})
    screen_applies = f"_in_play > {portfolio_size}"
    rows = with_sql(rows, {f"{screen_name}_cut": f"if({screen_applies}, _cut, NULL)"})
    return _mark_excluded(
        rows, screen_name, f"{screen_applies} AND ({column} >= _cut) IS NOT TRUE"
    ).drop("_cut", "_in_play")
