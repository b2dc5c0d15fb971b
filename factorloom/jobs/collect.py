"""Stage 2: ingest the trailing year of bars from landed broker responses."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from factorloom.jobs import Report
from factorloom.operators.candles import (
    collection_outcomes,
    decode_candles,
    get_latest_listed_responses,
    filter_to_lookback,
)
from factorloom.schema import BAR_COLUMNS
from factorloom.scratch import materialize, scratch_scope
from factorloom.settings import LOOKBACK_DAYS
from factorloom.sources.landing import LandingReader
from factorloom.stores.warehouse import Warehouse

log = logging.getLogger(__name__)


def collect_daily_bars(
    spark: SparkSession,
    run_date: date,
    input_dir: str,
    output_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> Report:
    """Write the candles from each master symbol's latest response, along with per-symbol collection outcomes.

    Failed symbols produce no bars and are recorded in the outcomes with a failure reason. If no bars are
    collected, the run date is left without a bar snapshot. Bars keep their ``position`` in the response,
    which is used downstream as the tiebreaker for candles with the same date.
    """
    warehouse = Warehouse(spark, output_dir)
    master = warehouse.masters.read(run_date)
    responses = LandingReader(spark, input_dir).responses(run_date)
    with scratch_scope():
        latest_responses = materialize(
            get_latest_listed_responses(responses, master).drop("payload")
        )
        bars = filter_to_lookback(
            decode_candles(latest_responses), lookback_days
        ).select(*BAR_COLUMNS, "position")
        row_count = (
            0
            if bars.isEmpty()
            else warehouse.collected_bars.write(bars, run_date).count()
        )
        if not row_count:
            warehouse.collected_bars.withdraw(run_date)
        outcomes = warehouse.collection_outcomes.write(
            collection_outcomes(responses, latest_responses, master), run_date
        )

    status_counts = dict(sorted(outcomes.groupBy("status").count().collect()))
    failure_counts = {
        status: count for status, count in status_counts.items() if status != "ok"
    }
    if failure_counts:
        log.warning(
            "Failed symbols %s are listed in %s",
            failure_counts,
            warehouse.collection_outcomes.folder(run_date).path,
        )
    if not row_count:
        log.warning("No bar was collected for %s, so no snapshot was written", run_date)
    report = {
        "symbols": sum(status_counts.values()),
        "rows": row_count,
        "failed_symbols": failure_counts,
    }
    log.info("Collection for %s: %s", run_date, report)
    return report
