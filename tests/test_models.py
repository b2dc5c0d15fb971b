import numpy as np
import pandas as pd
import pytest

from factorloom.models import factor_structure, forest, linear
from factorloom.models.examples import FEATURES, Examples
from factorloom.models.styles import style_clusters
from factorloom.queries.market_data import Z_COLUMNS
from tests import brute_force
from tests.tables import make_points_df, column, day, from_pandas, to_pandas


@pytest.fixture(scope="module")
def panel():
    """Return a panel with a linear signal, an interaction, NaNs, a large offset and a feature constant in training."""
    rng, n = np.random.default_rng(7), 4000
    pdf = pd.DataFrame(rng.normal(size=(n, len(FEATURES))), columns=FEATURES)
    pdf = pdf.assign(
        date=[day(i // 40) for i in range(n)],
        symbol=[f"{i % 40:06d}" for i in range(n)],
    )
    both_positive = (pdf.ret_5d > 0) & (pdf.ret_20d > 0)
    pdf["target_ret_1d"] = (
        0.3 * pdf.ret_1d + 2 * both_positive - 0.5 + rng.normal(size=n)
    )
    pdf["value_traded"] += 1e7
    pdf.loc[:3500, "momentum"] = 0.1
    pdf.loc[::17, "ret_60d"] = np.nan
    return pdf


@pytest.fixture(scope="module")
def examples(spark, panel):
    return Examples.from_panel(from_pandas(spark, panel))


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def test_ridge(panel, examples, model_path):
    brute_force.check_ridge(
        linear.ridge_forecast(examples, model_path).rows, panel.dropna()
    )


def test_walk_forward_saves_model_for_each_month_after_first(
    spark, panel, examples, model_path
):
    brute_force.check_walk_forward(
        linear.walk_forward_forecast(examples, model_path).rows, panel.dropna()
    )
    assert column(linear.read_models(spark, model_path), "valid_from", "n_train") == [
        day(31),
        day(60),
        day(91),
    ]


def test_direction(panel, examples, model_path):
    brute_force.check_direction(
        linear.direction_forecast(examples, model_path).rows, panel.dropna()
    )


def test_forest_captures_interaction_missed_by_linear_model(
    panel, examples, model_path
):
    brute_force.check_forest(
        forest.forest_forecast(examples, model_path).rows,
        panel.dropna(),
        allowed=(0.97, 0.97),
    )


@pytest.mark.parametrize("label", [-1.0, 1.0])
def test_single_training_class_predicts_probability_zero_or_one(
    spark, panel, model_path, label
):
    examples = Examples.from_panel(
        from_pandas(spark, panel.assign(target_ret_1d=label))
    )
    assert set(
        column(linear.direction_forecast(examples, model_path).rows, "prob_up")
    ) == {float(label > 0)}


@pytest.mark.parametrize("rows", [0, 40])
def test_predictions_are_empty_without_training_dates(spark, panel, model_path, rows):
    examples = Examples.from_panel(from_pandas(spark, panel.head(40)).limit(rows))
    models = (
        linear.ridge_forecast,
        linear.walk_forward_forecast,
        linear.direction_forecast,
    )
    assert all(
        predict(examples, model_path).rows.isEmpty()
        for predict in (*models, forest.forest_forecast)
    )


def test_regressions_skip_dates_with_too_few_rows_and_treat_null_as_zero(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.normal(size=(40, 7)), columns=[*Z_COLUMNS, "target_ret_1d"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(
        date=[day(i // 31) for i in range(40)], z_per=np.nan
    )
    fitted = factor_structure.factor_returns(from_pandas(spark, pdf), Z_COLUMNS)
    brute_force.check_factor_returns(fitted, pdf.fillna(dict.fromkeys(Z_COLUMNS, 0.0)))


def test_pca_returns_no_components_for_zero_variance(spark):
    constant_df = from_pandas(spark, pd.DataFrame(0.0, range(3), Z_COLUMNS))
    assert factor_structure.principal_components(constant_df, Z_COLUMNS).isEmpty()
    assert factor_structure.principal_components(
        constant_df.limit(0), Z_COLUMNS
    ).isEmpty()


def test_clustering_with_few_distinct_and_near_duplicate_points(spark, model_path):
    coordinates = [[0.0, 0.0]] * 30 + [[1e-9, 0.0], [2e-9, 0.0], [5.0, 5.0], [5.0, 5.0]]
    points = pd.DataFrame(
        coordinates, index=[f"{n:06d}" for n in range(len(coordinates))]
    )
    brute_force.check_clusters(
        style_clusters(make_points_df(spark, points), model_path), points
    )
    assert to_pandas(spark.read.parquet(model_path), "cluster").n_symbols.tolist() == [
        30,
        1,
        1,
        2,
    ]
    assert style_clusters(make_points_df(spark, points).limit(0), model_path).isEmpty()
