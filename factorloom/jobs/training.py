"""Train a return model on historical landing data and save it."""

from pyspark.sql import SparkSession

from factorloom.jobs import Report
from factorloom.models.examples import EXAMPLE_COLUMNS, FEATURES, Examples
from factorloom.models.forest import forest_forecast
from factorloom.models.linear import (
    direction_forecast,
    ridge_forecast,
    walk_forward_forecast,
)
from factorloom.operators.bars import clean_histories
from factorloom.plans.features import point_in_time_panel
from factorloom.scratch import scratch_scope
from factorloom.settings import DEFAULT_FEATURES, FeatureSettings
from factorloom.sources.files import Location
from factorloom.sources.landing import LandingReader

FORECASTS = {
    "ridge": ridge_forecast,
    "walk-forward": walk_forward_forecast,
    "direction": direction_forecast,
    "forest": forest_forecast,
}


def train_model(
    spark: SparkSession,
    kind: str,
    input_dir: str,
    output_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> Report:
    """Train a model from ``FORECASTS`` and save it with its predictions and metrics to a new directory."""
    output = Location(spark, output_dir)
    if (output / "model").exists():
        raise FileExistsError(f"{output.path} already holds a model")
    with scratch_scope():
        bars = clean_histories(LandingReader(spark, input_dir).raw_bars())
        panel, _ = point_in_time_panel(bars, None, settings, EXAMPLE_COLUMNS)
        forecast = FORECASTS[kind](Examples.from_panel(panel), (output / "model").path)
        forecast.rows.drop(*FEATURES).write.parquet((output / "predictions").path)
    (output / "metrics.json").write_json(forecast.metrics)
    return forecast.metrics
