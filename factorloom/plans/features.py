"""Build feature panels from clean bars and the symbol master.

Winsorization scans the panel more than once, so the unclipped panel is materialized to scratch storage first.
Passing ``columns`` keeps that table narrow and skips computing unused factors and quantiles.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from factorloom.operators.columns import existing_columns, select_existing
from factorloom.operators.enrich import with_master, with_master_as_of
from factorloom.operators.factors import add_factors, with_factors_after_warmup
from factorloom.operators.groups import Groups
from factorloom.operators.histories import repartition_by_symbol
from factorloom.operators.scaling import (
    clip_to_bounds,
    pooled_bounds,
    winsorize,
    winsorize_within,
)
from factorloom.operators.universe import latest_cross_section
from factorloom.schema import BAR_KEY, CLIPPED_COLUMNS
from factorloom.scratch import materialize, pin
from factorloom.settings import DEFAULT_FEATURES, FeatureSettings


def build_unclipped_panel(
    bars: DataFrame,
    master: DataFrame | None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute factors for all bars of symbols with enough history, and join the current master."""
    return with_master(add_factors(bars, settings), master)


def build_feature_panel(
    bars: DataFrame,
    master: DataFrame | None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Build the panel for the current selection, winsorized with bounds pooled over all dates.

    Pooled bounds and the current master both introduce look-ahead bias into past rows, so use
    ``point_in_time_panel`` for historical analysis.
    """
    return clip_panel(build_unclipped_panel(bars, master, settings), settings, columns)


def clip_panel(
    unclipped: DataFrame,
    settings: FeatureSettings,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Winsorize a panel with bounds pooled over all dates."""
    return winsorize(
        _materialize_panel(unclipped, columns), CLIPPED_COLUMNS, settings.tail
    )


def build_latest_features(
    factors: DataFrame,
    master: DataFrame | None,
    settings: FeatureSettings,
    columns: Iterable[str],
) -> DataFrame:
    """Build the latest winsorized cross-section from stored factors, without materializing them again.

    Bounds are pooled over all dates. Only the master-derived columns are joined and materialized to compute them.
    """
    unclipped = select_existing(
        with_master(repartition_by_symbol(factors), master), [*BAR_KEY, *columns]
    )
    columns_to_clip = existing_columns(unclipped, CLIPPED_COLUMNS)
    bounds = pooled_bounds(factors, columns_to_clip, settings.tail)
    if master_columns := [name for name in columns_to_clip if name not in bounds]:
        bounds |= pooled_bounds(
            materialize(unclipped.select(*master_columns)),
            master_columns,
            settings.tail,
        )
    latest_rows = with_master(latest_cross_section(factors), master).select(
        *unclipped.columns
    )
    return materialize(clip_to_bounds(latest_rows, bounds).hint("rebalance"))


def point_in_time_panel(
    bars: DataFrame,
    master_snapshots: DataFrame | None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    columns: Iterable[str] | None = None,
    latest_only: bool = False,
) -> tuple[DataFrame, Groups]:
    """Return a panel in which only the label uses future data, and its date groups with their size measured.

    A symbol is included once it has the minimum history. Each row is joined to the master as of its date and
    winsorized with that date's bounds. Dates are independent, so ``latest_only`` can skip the earlier ones.
    """
    factors = with_factors_after_warmup(bars, settings)
    enriched = (
        with_master(factors, None)
        if master_snapshots is None
        else with_master_as_of(factors, master_snapshots)
    )
    panel = _materialize_panel(enriched.drop("master_date"), columns)
    if latest_only:
        panel = pin(latest_cross_section(panel).hint("rebalance"))
    date_groups = Groups.measure(panel, "date")
    return (
        winsorize_within(panel, date_groups, CLIPPED_COLUMNS, settings.tail),
        date_groups,
    )


def _materialize_panel(panel: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    return materialize(
        panel if columns is None else select_existing(panel, [*BAR_KEY, *columns])
    )
