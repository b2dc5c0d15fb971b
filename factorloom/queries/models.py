"""Models trained on the point-in-time panel."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.models import factor_structure, forest, linear, styles
from factorloom.models.examples import EXAMPLE_COLUMNS, Examples
from factorloom.queries.market_data import Z_COLUMNS, MarketData
from factorloom.schema import LABEL
from factorloom.scratch import create_scratch_dir


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    panel, _ = MarketData(spark, data_dir).history(EXAMPLE_COLUMNS)
    return Examples.from_panel(panel)


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'models')}/model"


def factor_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scoring factor's return per date, to inform the score weights."""
    return factor_structure.factor_returns(
        MarketData(spark, data_dir).standardized_history(LABEL), Z_COLUMNS
    )


def factor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six scoring factors and their explained variance."""
    return factor_structure.principal_components(
        MarketData(spark, data_dir).standardized_history(), Z_COLUMNS
    )


def ridge_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-bar returns for the last 25% of dates with a ridge regression trained on earlier dates."""
    forecast = linear.ridge_forecast(
        _load_examples(spark, data_dir), _create_model_path(spark)
    )
    return forecast.rows.select("date", "symbol", LABEL, "prediction")


def walk_forward_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each month out of sample with a linear model refitted on earlier data only."""
    forecast = linear.walk_forward_forecast(
        _load_examples(spark, data_dir), _create_model_path(spark)
    )
    return forecast.rows.select("date", "symbol", "n_train", "prediction")


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next bar closes higher, for the last 25% of dates."""
    forecast = linear.direction_forecast(
        _load_examples(spark, data_dir), _create_model_path(spark)
    )
    return forecast.rows.select("date", "symbol", "went_up", "prob_up")


def tree_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-bar returns with a tree ensemble, for both the training and test splits."""
    forecast = forest.forest_forecast(
        _load_examples(spark, data_dir), _create_model_path(spark)
    )
    return forecast.rows.select("date", "symbol", "split", LABEL, "prediction")


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols on the latest date into eight factor styles."""
    return styles.style_clusters(
        MarketData(spark, data_dir).factor_profiles(), _create_model_path(spark)
    )
