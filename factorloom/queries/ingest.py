"""Ingestion and data quality queries over landed listings, broker responses and bars."""

import logging

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import bars, candles, quality, sketches
from factorloom.operators.columns import union_labelled
from factorloom.operators.master import normalize_listing, build_validity_periods
from factorloom.queries.market_data import MarketData
from factorloom.schema import BAR_COLUMNS, BAR_NUMERIC_COLUMNS
from factorloom.scratch import create_scratch_dir
from factorloom.sources.exports import read_sorted_history, write_sorted_history

log = logging.getLogger(__name__)


def master_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol master snapshot for every run date."""
    return MarketData(spark, data_dir).masters()


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods (SCD Type 2) for each symbol's name, market, sector, industry and index flags."""
    data = MarketData(spark, data_dir)
    return build_validity_periods(data.masters(), data.listings())


def repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate codes in each listing, which row the master keeps, and which fields conflict."""
    return quality.repeated_listings(
        normalize_listing(MarketData(spark, data_dir).listings())
    )


def unmatched_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index members that match no listed code on their run date, even after padding."""
    data = MarketData(spark, data_dir)
    return quality.find_unmatched_index_members(
        normalize_listing(data.listings()), data.index_lists()
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbol coverage mismatches between the latest master, the latest run's responses and the landed bars."""
    data = MarketData(spark, data_dir)
    tables = {
        "master": data.master(flagged=False),
        "answers": data.latest_responses(),
        "bars": data.raw_bars(),
    }
    return quality.symbol_coverage(tables)


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each broker response as valid or by its failure reason."""
    classified = candles.classify_responses(MarketData(spark, data_dir).responses())
    return classified.select(
        "response_id", "symbol", "run_date", "status", "n_candles"
    ).distinct()


def candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the candles of every valid response into typed rows."""
    responses = candles.classify_responses(
        candles.distinct_responses(MarketData(spark, data_dir).responses())
    )
    return candles.decode_candles(responses).drop("fetched_at")


def collect_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest run's collection outcome for each master symbol, to identify which need a retry."""
    data = MarketData(spark, data_dir)
    responses = data.latest_responses()
    master = data.master(flagged=False)
    return candles.collection_outcomes(
        responses, candles.get_latest_listed_responses(responses, master), master
    )


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed bar for each symbol and date."""
    raw_bars = MarketData(spark, data_dir).raw_bars()
    current_bars = bars.clean_bars(raw_bars).drop("fetched_at")
    log.info("Of %d raw bars, %d have no readable date", *bars.count_raw_bars(raw_bars))
    return current_bars


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's bars and flag whether they cover half a year or a full year of trading days."""
    return quality.bar_counts(MarketData(spark, data_dir).raw_bars())


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that lenient parsing coerces to NULL."""
    data = MarketData(spark, data_dir)
    reports = {
        "daily_bars": quality.coercion_report(
            data.raw_bars(), BAR_NUMERIC_COLUMNS, days=["date"]
        ),
        "listings": quality.coercion_report(
            data.listings(), ["marcap", "stocks", "per", "pbr", "eps", "bps"]
        ),
    }
    return union_labelled("table_name", reports)


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current bars with implausible values, returning one row per failed check."""
    return quality.find_implausible_bars(MarketData(spark, data_dir).bars()).select(
        "symbol", "date", "problem", "bar_id"
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each symbol's history. Gaps make row-based factor windows span more days."""
    return quality.find_bar_gaps(MarketData(spark, data_dir).raw_bars())


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars in the latest collection that are new or changed relative to the landed history."""
    data = MarketData(spark, data_dir)
    return quality.find_bar_revisions(
        bars.clean_bars(data.collected_bars()), data.bars()
    )


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose historical prices are rescaled in the latest collection, e.g. after a stock split."""
    data = MarketData(spark, data_dir)
    return quality.find_restated_histories(
        bars.clean_bars(data.collected_bars()), data.bars()
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed bars with the latest collection, allowing for their different schemas."""
    data = MarketData(spark, data_dir)
    batches = {
        "stored": data.bars().select(*BAR_COLUMNS, "bar_id"),
        "collected": data.collected_bars().select("run_date", *BAR_COLUMNS),
    }
    return union_labelled("batch", batches)


def sorted_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trailing year in symbol and date order, and read it back with each bar's stored position."""
    data = MarketData(spark, data_dir)
    run_date = data.latest_run_date()
    trailing_bars = bars.filter_trailing_window(data.bars(), run_date).select(
        *BAR_COLUMNS
    )
    return read_sorted_history(
        spark,
        write_sorted_history(
            trailing_bars, create_scratch_dir(spark, "export"), run_date
        ),
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded symbols per month, per year and overall, from stored monthly sketches."""
    sketch_dir = f"{create_scratch_dir(spark, 'sketches')}/monthly_activity"
    monthly_sketches = sketches.monthly_activity(MarketData(spark, data_dir).raw_bars())
    monthly_sketches.write.parquet(sketch_dir)
    return sketches.active_symbols(
        spark.read.schema(monthly_sketches.schema).parquet(sketch_dir)
    )
