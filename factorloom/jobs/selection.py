"""Stage 4: select and publish the portfolio from the feature panel."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs import Report
from factorloom.jobs.features import panel_shape
from factorloom.operators import diagnostics
from factorloom.operators.columns import existing_columns, select_existing
from factorloom.operators.groups import Groups
from factorloom.operators.scoring import PEER_COLUMNS
from factorloom.plans.portfolio import (
    build_portfolio,
    materialize_latest_cross_section,
    score_universe,
    selection_input_columns,
)
from factorloom.schema import PORTFOLIO_COLUMNS
from factorloom.scratch import pin, create_small_df
from factorloom.session import run_concurrently
from factorloom.settings import DEFAULT_SELECTION, SelectionSettings
from factorloom.sources.exports import write_portfolio_csv, write_symbol_list
from factorloom.sources.panels import read_panel
from factorloom.stores.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARIZED_FACTORS = ("value_traded", "volatility_20d", "log_mcap", "turnover")


def publish_portfolio(
    spark: SparkSession,
    run_date: date,
    output_dir: str,
    settings: SelectionSettings = DEFAULT_SELECTION,
    diagnose: bool = True,
) -> Report:
    """Select and publish a portfolio from the latest cross-section of the run date's stored panel.

    Writes the Parquet snapshot, CSV and symbol list for this date and size. The report is saved next to the CSV
    and contains the panel shape and top ten holdings. With ``diagnose``, it also profiles the market
    and the portfolio, and the full category counts are written to a table.
    """
    warehouse = Warehouse(spark, output_dir)
    panel = warehouse.features.read(run_date)
    shape = warehouse.features.summary(run_date) or panel_shape(panel)
    return _publish(warehouse, run_date, panel, shape, settings, diagnose)


def publish_external_panel(
    spark: SparkSession,
    panel_path: str,
    run_date: date,
    output_dir: str,
    settings: SelectionSettings = DEFAULT_SELECTION,
    diagnose: bool = True,
) -> Report:
    """Like ``publish_portfolio``, but for an external Parquet panel. Factors are scored without winsorization."""
    panel = read_panel(spark, panel_path, settings.recipe.columns)
    return _publish(
        Warehouse(spark, output_dir),
        run_date,
        panel,
        panel_shape(panel),
        settings,
        diagnose,
    )


def withdraw_portfolios(warehouse: Warehouse, run_date: date) -> None:
    """Unpublish all portfolios for the run date and overwrite their exports with empty results."""
    for size in warehouse.published_sizes(run_date):
        empty_df = create_small_df(
            warehouse.root.spark, [], warehouse.selections(size).read(run_date).schema
        )
        run_concurrently(
            warehouse.root.spark, _build_exporters(warehouse, run_date, size, empty_df)
        )
        warehouse.diagnostics(run_date, size).write_json({})
        warehouse.category_counts(size).withdraw(run_date)
        warehouse.selections(size).withdraw(run_date)


def _publish(
    warehouse: Warehouse,
    run_date: date,
    panel: DataFrame,
    shape: Report,
    settings: SelectionSettings,
    diagnose: bool,
) -> Report:
    latest_date = shape["last_date"] and date.fromisoformat(shape["last_date"])
    cross_section, groups = materialize_latest_cross_section(
        select_existing(
            panel, [*selection_input_columns(settings), *PORTFOLIO_COLUMNS]
        ),
        latest_date,
    )
    scored = pin(score_universe(cross_section, groups, settings))
    holdings = select_existing(
        build_portfolio(scored, groups, settings), PORTFOLIO_COLUMNS
    )
    portfolio = warehouse.selections(settings.size).write(holdings, run_date)

    def write_and_summarize_category_counts() -> list[dict]:
        counts = category_counts(cross_section, groups, scored, portfolio)
        return _collect_as_dicts(
            warehouse.category_counts(settings.size)
            .write(counts, run_date)
            .filter("position <= 10")
        )

    report_tasks = {
        "universe_size": scored.count,
        "holdings": portfolio.count,
        "top_ten": lambda: _collect_as_dicts(portfolio.orderBy("rank").limit(10)),
    }
    if diagnose:
        report_tasks |= {
            "category_counts": write_and_summarize_category_counts
        } | _diagnostics(cross_section, scored, portfolio, settings)
    results = run_concurrently(
        panel.sparkSession,
        report_tasks | _build_exporters(warehouse, run_date, settings.size, portfolio),
    )
    report = {"panel": shape} | {name: results[name] for name in report_tasks}
    warehouse.diagnostics(run_date, settings.size).write_json(report)
    for name, value in report.items():
        log.info("Selection for %s, %s: %s", run_date, name, value)
    return report


def _build_exporters(
    warehouse: Warehouse, run_date: date, size: int, portfolio: DataFrame
) -> dict[str, Callable[[], None]]:
    return {
        "csv": lambda: write_portfolio_csv(
            portfolio, warehouse.portfolio_csv(run_date, size).path
        ),
        "list": lambda: write_symbol_list(
            portfolio, warehouse.symbol_list(run_date, size).path
        ),
    }


def category_counts(
    cross_section: DataFrame, groups: Groups, scored: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Count the most frequent sectors, industries and markets before and after screening, and in the portfolio."""
    scopes = {
        "cross_section": select_existing(cross_section, PEER_COLUMNS),
        "universe": scored.select("sector_key"),
        "selection": select_existing(portfolio, ["sector_key", "market"]),
    }
    scopes_with_columns = {scope: df for scope, df in scopes.items() if df.columns}
    return diagnostics.value_counts(scopes_with_columns, bounded=groups.small)


def _diagnostics(
    cross_section: DataFrame,
    scored: DataFrame,
    portfolio: DataFrame,
    settings: SelectionSettings,
) -> dict[str, Callable[[], list[dict]]]:
    """Build the summary tasks supported by the available columns. Each collects only a few rows."""
    summaries = {
        "exposures": lambda: _collect_as_dicts(
            diagnostics.exposure_summary(portfolio, scored, settings.recipe)
        )
    }
    if categories := existing_columns(cross_section, ["sector", "industry"]):
        summaries["sector_profile"] = lambda: _collect_as_dicts(
            diagnostics.category_profile(cross_section, categories)
        )
    if factors := existing_columns(portfolio, SUMMARIZED_FACTORS):
        summaries["factor_summaries"] = lambda: _collect_as_dicts(
            diagnostics.describe(portfolio, factors, bounded=True)
        )
    return summaries


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]
