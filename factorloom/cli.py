"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import TypeVar

from pyspark.sql import SparkSession

from factorloom.jobs import (
    Report,
    collect,
    daily,
    features,
    incremental,
    master,
    selection,
    training,
)
from factorloom.jobs.studies import Studies
from factorloom.operators.columns import MissingColumnsError
from factorloom.operators.weights import RAW_WEIGHTS
from factorloom.queries import catalog
from factorloom.research.backtest import COST_RATE
from factorloom.session import get_session
from factorloom.settings import (
    LOOKBACK_DAYS,
    Factor,
    FeatureSettings,
    ScoreConfig,
    SelectionSettings,
)
from factorloom.sources.landing import RAW_BAR_SCHEMA, RESPONSE_SCHEMA
from factorloom.stores.warehouse import Warehouse
from factorloom.streaming.bars import (
    BarUpsert,
    MinuteBars,
    SectorActivity,
    SelectionRefresh,
    SymbolFactors,
)
from factorloom.streaming.base import (
    MAX_FILES_PER_BATCH,
    StreamingJob,
    read_parquet_stream,
)
from factorloom.streaming.responses import CandleIngest, CollectionMonitor

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Settings = TypeVar("Settings")

_RESPONSE_STREAMS = ("candles", "monitor")
_BAR_STREAMS = ("bars", "factors", "minutes", "sectors", "selection")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its report as JSON. Return exit code 1 on full or partial failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    try:
        report = args.run(get_session(args.master), args)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnsError,
        daily.StageFailedError,
    ) as error:
        log.error("%s", error)
        return 1
    print(json.dumps(report, ensure_ascii=False, indent=1, default=str))
    return 1 if report.get("failed_run_dates") else 0


def _build_settings(settings_cls: type[Settings], args: Arguments) -> Settings:
    """Build a settings dataclass from the CLI options matching its field names. Omitted options use the defaults."""
    return settings_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(settings_cls)
            if field.name in args
        }
    )


def _build_feature_and_selection_settings(
    args: Arguments,
) -> tuple[FeatureSettings, SelectionSettings]:
    return _build_settings(FeatureSettings, args), _build_settings(
        SelectionSettings, args
    )


def _parse_recipe(text: str) -> ScoreConfig:
    weights = {
        column: float(weight)
        for column, weight in (term.split("=") for term in text.split(","))
    }
    factors = (
        Factor(column, column, -1 if weight < 0 else 1, abs(weight))
        for column, weight in weights.items()
    )
    return ScoreConfig(tuple(factors))


def _run_master(spark: SparkSession, args: Arguments) -> Report:
    """Build and write the symbol master."""
    return master.build_symbol_master(spark, args.run_date, args.input, args.output)


def _run_collect(spark: SparkSession, args: Arguments) -> Report:
    """Ingest the trailing year of bars from broker responses."""
    return collect.collect_daily_bars(
        spark, args.run_date, args.input, args.output, args.lookback_days
    )


def _features(spark: SparkSession, args: Arguments) -> Report:
    """Build and write the feature panel."""
    return features.build_features(
        spark,
        args.run_date,
        args.input,
        args.output,
        _build_settings(FeatureSettings, args),
    )


def _run_select(spark: SparkSession, args: Arguments) -> Report:
    """Publish the portfolio."""
    settings = _build_settings(SelectionSettings, args)
    if args.panel:
        return selection.publish_external_panel(
            spark, args.panel, args.run_date, args.output, settings
        )
    return selection.publish_portfolio(spark, args.run_date, args.output, settings)


def _run_daily(spark: SparkSession, args: Arguments) -> Report:
    """Run master, collect, features and select, resuming an interrupted run."""
    options = {"fresh": args.fresh, "lookback_days": args.lookback_days}
    return daily.run_daily_pipeline(
        spark,
        args.run_date,
        args.input,
        args.output,
        *_build_feature_and_selection_settings(args),
        **options
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> Report:
    """Run the daily pipeline for every run date in the landing directory."""
    runs = daily.backfill(
        spark,
        args.input,
        args.output,
        args.first,
        args.last,
        *_build_feature_and_selection_settings(args),
        lookback_days=args.lookback_days
    )
    outcomes = {run_date.isoformat(): run["outcome"] for run_date, run in runs.items()}
    return {
        "outcomes": outcomes,
        "failed_run_dates": [day for day in outcomes if outcomes[day] == "failed"],
    }


def _run_incremental(spark: SparkSession, args: Arguments) -> Report:
    """Merge new responses into the bar history, then rebuild the features and portfolio."""
    options = {"lookback_days": args.lookback_days, "adjust_splits": args.adjust_splits}
    return incremental.incremental_run(
        spark,
        args.run_date,
        args.input,
        args.output,
        *_build_feature_and_selection_settings(args),
        **options
    )


def _run_adjust_history(spark: SparkSession, args: Arguments) -> Report:
    """Write a split-adjusted copy of the bar history."""
    return incremental.adjust_history(
        spark, args.input, args.output, args.lookback_days
    )


def _run_factor_store(spark: SparkSession, args: Arguments) -> Report:
    """Merge new responses into the bar history and refresh the factor store."""
    return incremental.update_factor_store(spark, args.input, args.output)


def _run_export_history(spark: SparkSession, args: Arguments) -> Report:
    """Export the trailing year of bar history, sorted by symbol and date."""
    return incremental.export_history(
        spark, args.run_date, args.output, args.lookback_days
    )


def _run_train(spark: SparkSession, args: Arguments) -> Report:
    """Train a return model on the landed bars and save it with its predictions."""
    return training.train_model(
        spark,
        args.kind,
        args.input,
        args.output,
        _build_settings(FeatureSettings, args),
    )


def _run_study(spark: SparkSession, args: Arguments) -> Report:
    """Replay the selection on historical data and write a backtest, risk forecasts or trading inputs."""
    studies = Studies(
        spark, args.input, args.output, *_build_feature_and_selection_settings(args)
    )
    jobs = {
        "backtest": lambda: studies.backtest_report(args.cost_rate),
        "positions": lambda: studies.position_journal(args.cost_rate),
        "risk": studies.factor_risk_model,
        "trading": studies.trading_inputs,
    }
    return jobs[args.job]()


def _run_registry(spark: SparkSession, args: Arguments) -> Report:
    """Update the registry of all symbols ever listed."""
    return master.update_symbol_registry(spark, args.input, args.output)


def _run_stream(spark: SparkSession, args: Arguments) -> Report:
    """Update tables by streaming Parquet files of responses or bars from a landing directory."""
    schema = RESPONSE_SCHEMA if args.job in _RESPONSE_STREAMS else RAW_BAR_SCHEMA
    query = _build_streaming_job(spark, args).start(
        read_parquet_stream(spark, args.input, schema, args.files_per_batch), args.every
    )
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _build_streaming_job(spark: SparkSession, args: Arguments) -> StreamingJob:
    warehouse = Warehouse(spark, args.output)
    stream_dir = warehouse.stream(args.job).path
    jobs = {
        "candles": lambda: CandleIngest(spark, stream_dir),
        "monitor": lambda: CollectionMonitor(spark, stream_dir),
        "bars": lambda: BarUpsert(spark, stream_dir),
        "factors": lambda: SymbolFactors(spark, stream_dir),
        "minutes": lambda: MinuteBars(spark, stream_dir),
        "sectors": lambda: SectorActivity(
            spark, stream_dir, warehouse.masters.read_latest()
        ),
        "selection": lambda: SelectionRefresh(
            spark,
            stream_dir,
            warehouse.masters.read_latest(),
            *_build_feature_and_selection_settings(args)
        ),
    }
    return jobs[args.job]()


def _run_query(spark: SparkSession, args: Arguments) -> Report:
    """Write the result of a predefined query to a new Parquet directory."""
    result = catalog()[args.name](spark, args.input)
    result.write.parquet(args.output)
    return {
        "rows": spark.read.schema(result.schema).parquet(args.output).count(),
        "columns": result.columns,
    }


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(
            add_help=False, argument_default=argparse.SUPPRESS
        )

    date_opts, input_opts, lookback_opts, feature_opts, selection_opts = (
        make_parent_parser() for _ in range(5)
    )
    date_opts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="yyyy-MM-dd or yyyyMMdd",
    )
    input_opts.add_argument(
        "--input", required=True, help="the folder in which the input lands"
    )
    lookback_opts.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="calendar days of bars to use (365)",
    )
    feature_opts.add_argument(
        "--min-bars", type=int, help="history that a symbol needs (120)"
    )
    feature_opts.add_argument(
        "--tail", type=float, help="share clipped at either end of each factor (0.01)"
    )
    selection_opts.add_argument("--size", type=int, help="number of holdings (50)")
    selection_opts.add_argument(
        "--sector-quota",
        type=int,
        help="best symbols per sector that take priority (5)",
    )
    selection_opts.add_argument(
        "--sector-cap", type=int, help="most holdings per sector (no ceiling)"
    )
    selection_opts.add_argument(
        "--no-index",
        dest="use_index",
        action="store_false",
        help="don't prefer index members",
    )
    selection_opts.add_argument(
        "--keep-konex",
        dest="exclude_konex",
        action="store_false",
        help="keep the start-up board",
    )
    selection_opts.add_argument(
        "--size-quantile", type=float, help="market capitalization cut (0.5)"
    )
    selection_opts.add_argument(
        "--liquidity-quantile", type=float, help="liquidity cut (0.2)"
    )
    selection_opts.add_argument(
        "--method", choices=RAW_WEIGHTS, help="weighting method (inv_vol_liq)"
    )
    selection_opts.add_argument(
        "--weight-cap",
        type=float,
        help="level at which weights are trimmed; 0 for none (0.05)",
    )
    selection_opts.add_argument(
        "--factors",
        dest="recipe",
        type=_parse_recipe,
        help="own score, as in momentum=0.6,per=-0.4",
    )

    parser = argparse.ArgumentParser(
        prog="factorloom",
        description="Equity factors and portfolio selection on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that holds the results"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("master", _run_master, date_opts, input_opts)
    add_command("collect", _run_collect, date_opts, input_opts, lookback_opts)
    add_command("features", _features, date_opts, feature_opts).add_argument(
        "--input", help="use the raw bars landed here"
    )
    add_command("select", _run_select, date_opts, selection_opts).add_argument(
        "--panel", help="score these Parquet files instead"
    )
    daily_parser = add_command(
        "daily",
        _run_daily,
        date_opts,
        input_opts,
        lookback_opts,
        feature_opts,
        selection_opts,
    )
    daily_parser.add_argument(
        "--fresh", action="store_true", help="redo finished stages too"
    )
    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        input_opts,
        lookback_opts,
        feature_opts,
        selection_opts,
    )
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, help="earliest run date"
    )
    backfill_parser.add_argument(
        "--last", type=date.fromisoformat, help="latest run date"
    )
    incremental_parser = add_command(
        "incremental",
        _run_incremental,
        date_opts,
        input_opts,
        lookback_opts,
        feature_opts,
        selection_opts,
    )
    incremental_parser.add_argument(
        "--adjust-splits",
        action="store_true",
        help="bring older prices to the latest scale",
    )
    add_command("adjust-history", _run_adjust_history, input_opts, lookback_opts)
    add_command("factor-store", _run_factor_store, input_opts)
    add_command("export-history", _run_export_history, date_opts, lookback_opts)
    add_command("train", _run_train, input_opts, feature_opts).add_argument(
        "kind", choices=training.FORECASTS
    )
    study_parser = add_command(
        "study", _run_study, input_opts, feature_opts, selection_opts
    )
    study_parser.add_argument(
        "job", choices=["backtest", "positions", "risk", "trading"]
    )
    study_parser.add_argument(
        "--cost-rate",
        type=float,
        default=COST_RATE,
        help="share of each trade that is paid (0.001)",
    )
    add_command("registry", _run_registry, input_opts)
    stream_parser = add_command(
        "stream", _run_stream, input_opts, feature_opts, selection_opts
    )
    stream_parser.add_argument("job", choices=[*_RESPONSE_STREAMS, *_BAR_STREAMS])
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=MAX_FILES_PER_BATCH,
        help="most files per batch",
    )
    add_command("query", _run_query, input_opts).add_argument(
        "name", choices=catalog(), metavar="name", help="%(choices)s"
    )
    return parser
