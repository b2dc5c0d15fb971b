"""Linear models of the next bar's return and direction."""

import logging
import math
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from factorloom.functions.numeric import double, double_array_literal, total
from factorloom.models.examples import FEATURES, Examples, Forecast
from factorloom.models.moments import product_matrix, product_sums
from factorloom.operators.columns import with_sql
from factorloom.schema import LABEL
from factorloom.scratch import materialize, scratch_scope, create_small_df

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01
LOGISTIC_PENALTY = 0.001

_MODEL_SCHEMA = "valid_from date, n_train bigint, means array<double>, scales array<double>, intercept double, slopes array<double>"
_STANDARDIZED = [
    f"(({name} - means[{i}]) / scales[{i}])" for i, name in enumerate(FEATURES)
]
_SCORE = total(
    ["intercept", *(f"slopes[{i}] * {value}" for i, value in enumerate(_STANDARDIZED))]
)
_PROBABILITY = "1 / (1 + exp(-margin))"
_LOG_LOSS = "greatest(if(went_up, -margin, margin), 0) + log1p(exp(-abs(margin)))"
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """Coefficients and scaling parameters for standardized ``FEATURES``, fitted on examples before ``valid_from``."""

    valid_from: date
    n_train: int
    means: list[float]
    scales: list[float]
    intercept: float
    slopes: list[float]

    def apply(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the model's linear score as ``output_column``."""
        return self._evaluate(df, {output_column: _SCORE})

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the features with their standardized values."""
        return self._evaluate(df, dict(zip(FEATURES, _STANDARDIZED, strict=True)))

    def _evaluate(self, df: DataFrame, expressions: dict[str, str]) -> DataFrame:
        parameters = {
            name: double_array_literal(getattr(self, name))
            for name in ("means", "scales", "slopes")
        }
        parameters["intercept"] = f"double('{self.intercept}')"
        return with_sql(with_sql(df, parameters), expressions).drop(*parameters)


def save_models(spark: SparkSession, models: Iterable[LinearModel], path: str) -> None:
    """Write models to a new Parquet table, one row per model."""
    create_small_df(spark, map(astuple, models), _MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the saved model with the latest ``valid_from``."""
    return LinearModel(*read_models(spark, path).orderBy(desc("valid_from")).first())


def fit_ridge(
    examples: Examples, valid_from: date, penalty: float = RIDGE_PENALTY
) -> LinearModel | None:
    """Fit a ridge regression from the daily sums before ``valid_from``, or return None if there are none."""
    moments = examples.moments_before(valid_from)
    if moments is None:
        return None
    variances = np.diag(moments.covariance)[:-1]
    scales = np.sqrt(np.where(variances > 0, variances, 1))
    slopes = moments.ridge_slopes(penalty, scales)
    *means, mean_label = moments.mean.tolist()
    return LinearModel(
        valid_from, moments.n, means, scales.tolist(), mean_label, slopes.tolist()
    )


def ridge_forecast(examples: Examples, model_path: str) -> Forecast:
    """Fit on the training set, save the model, and add a ``prediction`` column to the test set."""
    spark = examples.rows.sparkSession
    model = fit_ridge(examples, examples.first_test_day)
    if model is None:
        return examples.unpredicted(prediction="double")
    save_models(spark, [model], model_path)
    predictions = load_model(spark, model_path).apply(examples.test, "prediction")
    errors = predictions.selectExpr(
        f"{mean_squared_error('prediction')} AS test_error",
        f"{mean_squared_error(double(model.intercept))} AS test_error_of_training_mean",
    )
    metrics = errors.first().asDict()
    log.info("Ridge model: %s", metrics)
    return Forecast(predictions, metrics)


def walk_forward_forecast(examples: Examples, model_path: str) -> Forecast:
    """Predict each month after the first with a model fitted on all earlier examples, and save the models.

    All fits reuse the same daily sums, so additional months need no extra passes over the data.
    """
    spark = examples.rows.sparkSession
    months = sorted({day.replace(day=1) for day in examples.daily_sums})
    save_models(spark, [fit_ridge(examples, month) for month in months[1:]], model_path)
    monthly_models = broadcast(read_models(spark, model_path))
    joined_df = examples.rows.join(
        monthly_models, expr("trunc(date, 'month') = valid_from")
    )
    predictions = joined_df.selectExpr(
        *examples.rows.drop("split").columns, "n_train", f"{_SCORE} AS prediction"
    )
    return Forecast(predictions, {"models": len(months[1:])})


def direction_forecast(examples: Examples, model_path: str) -> Forecast:
    """Fit a logistic regression on the training set, save it, and add a ``prob_up`` column to the test set."""
    spark = examples.rows.sparkSession
    outcome = {"went_up": f"{LABEL} > 0"}
    scaler = fit_ridge(examples, examples.first_test_day)
    if scaler is None:
        return examples.unpredicted(went_up="boolean", prob_up="double")
    train_df = with_sql(scaler.standardize(examples.training), outcome).select(
        *FEATURES, "went_up"
    )
    with scratch_scope():
        intercept, *slopes = fit_logistic(materialize(train_df)).tolist()
    save_models(
        spark, [replace(scaler, intercept=intercept, slopes=slopes)], model_path
    )
    margins = load_model(spark, model_path).apply(examples.test, "margin")
    predictions = with_sql(margins, outcome | {"prob_up": _PROBABILITY})
    metric_exprs = [
        f"avg({_LOG_LOSS}) AS test_log_loss",
        "avg(int(went_up = (prob_up > 0.5))) AS test_accuracy",
    ]
    metrics = predictions.selectExpr(*metric_exprs).first().asDict()
    log.info("Direction classifier: %s", metrics)
    return Forecast(predictions.drop("margin"), metrics)


def fit_logistic(train_df: DataFrame, penalty: float = LOGISTIC_PENALTY) -> np.ndarray:
    """Return the intercept and slopes that minimize mean log loss plus ``penalty`` times the sum of squared slopes.

    Newton's method converges to full precision in a few aggregation passes, where gradient descent
    would need dozens. If the training set has only one class, the intercept is infinite.
    """
    positive_rate = train_df.selectExpr("avg(int(went_up))").first()[0]
    weights = np.zeros(1 + len(FEATURES))
    if positive_rate in (0, 1):
        weights[0] = math.inf if positive_rate else -math.inf
        return weights
    weights[0] = math.log(positive_rate / (1 - positive_rate))
    penalty_matrix = penalty * np.diag([0.0] + [1.0] * len(FEATURES))
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights - step
        loss, gradient, hessian = _log_loss_derivatives(train_df, candidate)
        loss += candidate @ penalty_matrix @ candidate
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + 2 * penalty_matrix, gradient + 2 * penalty_matrix @ weights
        )
        # Convergence is quadratic: after a step this small, the remaining error is roughly the step size squared.
        if np.abs(step).max() < 1e-5:
            return weights - step
    raise ArithmeticError("The logistic fit didn't converge")


def mean_squared_error(prediction: str) -> str:
    return f"avg(pow({LABEL} - {prediction}, 2))"


def _log_loss_derivatives(
    train_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    inputs = ["1D", *FEATURES]
    margin = total(
        f"{double(weight)} * {name}"
        for weight, name in zip(weights, inputs, strict=True)
    )
    scored_df = train_df.selectExpr("*", f"{margin} AS margin").selectExpr(
        "*", f"{_PROBABILITY} AS p"
    )
    gradient_exprs = ", ".join(f"avg((p - int(went_up)) * {name})" for name in inputs)
    n, loss, gradient, hessian_sums = scored_df.selectExpr(
        "count(*) AS n",
        f"avg({_LOG_LOSS}) AS loss",
        f"array({gradient_exprs}) AS gradient",
        f"{product_sums(FEATURES, weight='(p * (1 - p))')} AS curvature",
    ).first()
    return loss, np.array(gradient), product_matrix(hessian_sums) / n
