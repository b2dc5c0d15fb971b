"""Resumable four-stage daily pipeline, for a single run date or a backfill."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from factorloom.jobs import Report
from factorloom.jobs.collect import collect_daily_bars
from factorloom.jobs.features import build_features
from factorloom.jobs.master import build_symbol_master
from factorloom.jobs.selection import publish_portfolio, withdraw_portfolios
from factorloom.operators.calendar import collect_distinct_days
from factorloom.session import run_concurrently
from factorloom.settings import (
    DEFAULT_FEATURES,
    DEFAULT_SELECTION,
    LOOKBACK_DAYS,
    FeatureSettings,
    SelectionSettings,
)
from factorloom.sources.landing import LandingReader
from factorloom.stores.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, run_date: date, cause: Exception):
        super().__init__(f"Stage {stage} failed for {run_date}: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class _Stage:
    name: str
    run: Callable[[], Report]
    is_stored: Callable[[Report], bool]
    settings: str = ""


def run_daily_pipeline(
    spark: SparkSession,
    run_date: date,
    input_dir: str,
    output_dir: str,
    features: FeatureSettings = DEFAULT_FEATURES,
    selection: SelectionSettings = DEFAULT_SELECTION,
    fresh: bool = False,
    diagnose: bool = True,
    lookback_days: int = LOOKBACK_DAYS,
) -> Report:
    """Build and publish the portfolio from the landed listing and broker responses.

    On restart, a stage is skipped if it completed with the same settings and its output is still
    intact. Once a stage runs, all downstream stages run too. ``fresh`` forces a full rerun, which is required
    after the input changes. The report's ``outcome`` is ``published``, or ``empty`` if nothing qualified, in
    which case any holdings previously published for that date are also cleared.
    """
    warehouse = Warehouse(spark, output_dir)
    progress_file = warehouse.progress(run_date)
    checkpoint = {} if fresh else progress_file.read_json() or {}
    completed, skipped = {}, []
    for stage in _build_stages(
        warehouse, run_date, input_dir, features, selection, diagnose, lookback_days
    ):
        record = checkpoint.get(stage.name)
        if (
            record
            and record["settings"] == stage.settings
            and stage.is_stored(record["report"])
        ):
            completed[stage.name] = record
            skipped.append(stage.name)
        else:
            if checkpoint or fresh:
                checkpoint, fresh = {}, False
                progress_file.write_json(completed)
            try:
                completed[stage.name] = {
                    "settings": stage.settings,
                    "report": stage.run(),
                }
            except Exception as error:
                raise StageFailedError(stage.name, run_date, error) from error
            progress_file.write_json(completed)
        if stage.name == "collect" and not completed["collect"]["report"]["rows"]:
            withdraw_portfolios(warehouse, run_date)
            warehouse.features.withdraw(run_date)
            break

    reports = {name: record["report"] for name, record in completed.items()}
    outcome = "published" if reports.get("selection", {}).get("holdings") else "empty"
    log.info("Run for %s: %s; stages skipped: %s", run_date, outcome, skipped or "none")
    return {"outcome": outcome, "skipped": skipped, "stages": reports}


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    first: date | None = None,
    last: date | None = None,
    features: FeatureSettings = DEFAULT_FEATURES,
    selection: SelectionSettings = DEFAULT_SELECTION,
    at_once: int = 3,
    lookback_days: int = LOOKBACK_DAYS,
) -> dict[date, Report]:
    """Run the daily pipeline for every date with both a listing and responses, optionally within a date range.

    Run dates are independent, so up to ``at_once`` run concurrently. A failed date gets the outcome ``failed``
    without stopping the others, and a restart reruns only incomplete stages.
    """
    landing = LandingReader(spark, input_dir)
    available_dates = set(collect_distinct_days(landing.listings(), "run_date")) & set(
        collect_distinct_days(landing.responses(), "run_date")
    )

    def run_for_date(run_date: date) -> Report:
        try:
            return run_daily_pipeline(
                spark,
                run_date,
                input_dir,
                output_dir,
                features,
                selection,
                diagnose=False,
                lookback_days=lookback_days,
            )
        except StageFailedError as error:
            log.error("%s", error)
            return {"outcome": "failed", "stage": error.stage, "error": str(error)}

    run_dates = sorted(
        day
        for day in available_dates
        if (first or date.min) <= day <= (last or date.max)
    )
    return run_concurrently(
        spark,
        {run_date: partial(run_for_date, run_date) for run_date in run_dates},
        at_once,
    )


def _build_stages(
    warehouse: Warehouse,
    run_date: date,
    input_dir: str,
    features: FeatureSettings,
    selection: SelectionSettings,
    diagnose: bool,
    lookback_days: int,
) -> list[_Stage]:
    spark = warehouse.root.spark
    output_dir = warehouse.root.path
    size = selection.size

    def is_collected(report: Report) -> bool:
        has_bars = not report["rows"] or warehouse.collected_bars.has(run_date)
        return has_bars and warehouse.collection_outcomes.has(run_date)

    def is_published(_: Report) -> bool:
        files = (
            warehouse.portfolio_csv(run_date, size),
            warehouse.symbol_list(run_date, size),
        )
        return warehouse.selections(size).has(run_date) and all(
            file.exists() for file in files
        )

    return [
        _Stage(
            "master",
            lambda: build_symbol_master(spark, run_date, input_dir, output_dir),
            lambda _: warehouse.masters.has(run_date),
        ),
        _Stage(
            "collect",
            lambda: collect_daily_bars(
                spark, run_date, input_dir, output_dir, lookback_days
            ),
            is_collected,
            f"{lookback_days} days",
        ),
        _Stage(
            "features",
            lambda: build_features(spark, run_date, None, output_dir, features),
            lambda _: warehouse.features.has(run_date),
            repr(features),
        ),
        _Stage(
            "selection",
            lambda: publish_portfolio(spark, run_date, output_dir, selection, diagnose),
            is_published,
            repr(selection),
        ),
    ]
