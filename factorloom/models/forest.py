"""A tree ensemble that predicts the next bar's return and can capture interactions between factors."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from factorloom.functions.numeric import clip, double
from factorloom.models.examples import FEATURES, Examples, Forecast
from factorloom.models.linear import (
    LinearModel,
    fit_ridge,
    load_model,
    mean_squared_error,
    save_models,
)
from factorloom.operators.columns import with_sql
from factorloom.schema import BAR_KEY, LABEL

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 500_000
_MIN_TASKS = 8
# One bad price produces an extreme return. To stop such outliers from dominating a leaf, residuals are
# clipped to this many standard deviations of the label and then shrunk by the learning rate.
_MAX_RESIDUAL = 3
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class ForestModel:
    """A random forest fitted to the residuals of a linear baseline.

    Trees need many splits to approximate a linear relationship, and returns are too noisy to support that
    many. The baseline therefore captures the linear component, and the trees model its residuals.
    """

    baseline: LinearModel
    trees: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, examples: Examples, num_trees: int = 16, max_depth: int = 4, seed: int = 1
    ) -> "ForestModel | None":
        """Fit on the training set, or return None if it is empty.

        All trees are trained together, with one pass per level. The examples are partitioned and sorted
        deterministically, so the same examples always produce the same model.
        """
        baseline = fit_ridge(examples, examples.first_test_day)
        if baseline is None:
            return None
        num_partitions = max(
            _MIN_TASKS, math.ceil(baseline.n_train / _EXAMPLES_PER_TASK)
        )
        sorted_df = examples.training.repartition(
            num_partitions, *BAR_KEY
        ).sortWithinPartitions(*BAR_KEY)
        label_variance = examples.moments_before(examples.first_test_day).covariance[
            -1, -1
        ]
        limit = _MAX_RESIDUAL * math.sqrt(max(label_variance, 0))
        residual = clip(f"({LABEL} - _baseline)", double(-limit), double(limit))
        train_df = with_sql(
            _assemble_features(sorted_df, baseline),
            {"_missed": f"{double(_LEARNING_RATE)} * {residual}"},
        )
        estimator = RandomForestRegressor(
            featuresCol="_features",
            labelCol="_missed",
            predictionCol="_correction",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=100,
            seed=seed,
        )
        return cls(baseline, estimator.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        return cls(
            load_model(spark, f"{path}/baseline"),
            RandomForestRegressionModel.load(f"{path}/trees"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_models(spark, [self.baseline], f"{path}/baseline")
        self.trees.save(f"{path}/trees")

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(_assemble_features(df, self.baseline))
        return scored_df.selectExpr(
            *df.columns, "_baseline + _correction AS prediction"
        )


def forest_forecast(examples: Examples, model_path: str) -> Forecast:
    """Fit on the training set, save the model, and add a ``prediction`` column to all examples."""
    spark = examples.rows.sparkSession
    model = ForestModel.fit(examples)
    if model is None:
        return examples.unpredicted(prediction="double")
    model.save(spark, model_path)
    predictions = ForestModel.load(spark, model_path).predict(examples.rows)
    errors = predictions.groupBy("split").agg(expr(mean_squared_error("prediction")))
    metrics = {f"{split}_error": error for split, error in errors.collect()}
    log.info("Forest model: %s", metrics)
    return Forecast(predictions, metrics)


def _assemble_features(df: DataFrame, baseline: LinearModel) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    return assembler.transform(baseline.apply(df, "_baseline"))
