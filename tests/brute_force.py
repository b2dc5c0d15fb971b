"""Assertions that compare model and search results with in-memory reference implementations."""

import numpy as np
import pandas as pd

from factorloom.models.examples import FEATURES
from factorloom.queries.market_data import Z_COLUMNS
from tests.tables import to_pandas

KEY = ["date", "symbol"]


def align_by_key(result, expected):
    """Return both DataFrames sorted by key, asserting that their keys match."""
    result = to_pandas(result, *KEY)
    expected = expected.sort_values(KEY, ignore_index=True)
    assert result[KEY].values.tolist() == expected[KEY].values.tolist()
    return result, expected


def split(examples):
    dates = sorted(set(examples.date))
    is_training = examples.date < dates[len(dates) * 3 // 4]
    return examples[is_training], examples[~is_training]


def build_design_matrix(rows, training):
    """Return an intercept column followed by the features, standardized with training set statistics."""
    features = training[list(FEATURES)]
    scaled = (
        (rows[list(FEATURES)] - features.mean()) / features.std(ddof=0)
    ).to_numpy()
    return np.column_stack(
        [np.ones(len(rows)), np.where(features.nunique() > 1, scaled, 0)]
    )


def ridge(inputs, labels, penalty):
    """Fit ridge regression by augmented least squares, leaving the intercept unpenalized."""
    penalty_rows = np.sqrt(penalty * len(inputs)) * np.eye(inputs.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([inputs, penalty_rows]),
        np.append(labels, np.zeros(len(penalty_rows))),
    )[0]


def ridge_forecast(rows, training):
    return build_design_matrix(rows, training) @ ridge(
        build_design_matrix(training, training), training.target_ret_1d, 0.01
    )


def check_ridge(result, examples):
    training, test = split(examples)
    result, test = align_by_key(result, test)
    np.testing.assert_allclose(result.target_ret_1d, test.target_ret_1d, atol=1e-12)
    np.testing.assert_allclose(
        result.prediction, ridge_forecast(test, training), atol=1e-9
    )


def check_walk_forward(result, examples):
    examples = examples.assign(month=[date.replace(day=1) for date in examples.date])
    result, test = align_by_key(result, examples[examples.month > examples.month.min()])
    for month, rows in test.groupby("month"):
        training = examples[examples.date < month]
        assert (result.n_train[rows.index] == len(training)).all()
        np.testing.assert_allclose(
            result.prediction[rows.index], ridge_forecast(rows, training), atol=1e-9
        )


def check_direction(result, examples):
    training, test = split(examples)
    result, test = align_by_key(result, test)
    inputs = build_design_matrix(training, training)
    labels = (training.target_ret_1d > 0).to_numpy()
    penalty = 0.002 * np.diag([0] + [1] * len(FEATURES))
    # X'X / (4n) is an upper bound on the log-loss Hessian, so every step decreases the loss.
    preconditioner = np.linalg.inv(inputs.T @ inputs / len(inputs) / 4 + penalty)
    weights = np.zeros(len(penalty))
    for _ in range(100_000):
        errors = 1 / (1 + np.exp(-inputs @ weights)) - labels
        gradient = inputs.T @ errors / len(inputs) + penalty @ weights
        if np.abs(gradient).max() < 1e-14:
            break
        weights -= preconditioner @ gradient
    assert result.went_up.equals(test.target_ret_1d > 0)
    np.testing.assert_allclose(
        result.prob_up,
        1 / (1 + np.exp(-build_design_matrix(test, training) @ weights)),
        atol=1e-8,
    )


def check_forest(result, examples, allowed=(1.005, 1.03)):
    """Assert that training and test MSE are within the ``allowed`` multiples of the ridge baseline."""
    result, examples = align_by_key(result, examples)
    training, test = split(examples)
    for split_name, rows, max_ratio in zip(
        ("train", "test"), (training, test), allowed, strict=True
    ):
        assert (result.split[rows.index] == split_name).all()
        mse = np.mean(
            (result.prediction[rows.index].to_numpy() - rows.target_ret_1d.to_numpy())
            ** 2
        )
        assert mse <= max_ratio * np.mean(
            (ridge_forecast(rows, training) - rows.target_ret_1d) ** 2
        )


def check_factor_returns(result, standardized):
    fitted = to_pandas(result, "date").set_index(["date", "term"])
    cross_sections = [
        rows for _, rows in standardized.dropna().groupby("date") if len(rows) >= 10
    ]
    assert len(fitted) == 7 * len(cross_sections)
    for rows in cross_sections:
        inputs = np.column_stack([np.ones(len(rows)), rows[list(Z_COLUMNS)]])
        actual = fitted.loc[rows.date.iloc[0]].loc[["intercept", *Z_COLUMNS]]
        assert (actual.n == len(rows)).all()
        np.testing.assert_allclose(
            actual.coefficient, ridge(inputs, rows.target_ret_1d, 0.001), atol=1e-10
        )


def check_risk_model(result, standardized, holdings):
    rows = standardized.merge(
        holdings[["date", "symbol", "weight"]], how="left"
    ).fillna({"weight": 0.0})
    factor_returns, residuals, expected = [], [], []
    for _, day_df in rows.groupby("date"):
        exposures = np.column_stack([np.ones(len(day_df)), day_df[list(Z_COLUMNS)]])
        weights = day_df.weight.to_numpy()
        if len(factor_returns) >= 20:
            recent_residuals = pd.DataFrame(residuals[-60:]).reindex(
                columns=day_df.symbol
            )
            residual_std = recent_residuals.std().where(recent_residuals.count() >= 20)
            specific_risk = residual_std.fillna(
                residual_std.median() if residual_std.count() else 0
            ).to_numpy()
            systematic_cov = (
                exposures @ np.cov(factor_returns[-60:], rowvar=False) @ exposures.T
            )
            covariances = (systematic_cov + np.diag(specific_risk**2)) @ weights
            risk = np.sqrt(weights @ covariances)
            risks = {
                "factor_risk": np.sqrt(np.diag(systematic_cov)),
                "specific_risk": specific_risk,
                "portfolio_risk": risk,
            }
            expected.append(
                day_df.assign(
                    **risks,
                    marginal_risk=covariances / risk if risk >= 1e-9 else np.nan,
                )
            )
        if (has_label := day_df.target_ret_1d.notna()).sum() >= 10:
            factor_returns.append(
                ridge(exposures[has_label], day_df.target_ret_1d[has_label], 0.001)
            )
            residuals.append(
                dict(
                    zip(
                        day_df.symbol,
                        day_df.target_ret_1d - exposures @ factor_returns[-1],
                        strict=True,
                    )
                )
            )
    result, expected = align_by_key(result, pd.concat(expected))
    for name in (
        "factor_risk",
        "specific_risk",
        "weight",
        "portfolio_risk",
        "marginal_risk",
    ):
        np.testing.assert_allclose(
            result[name], expected[name], atol=1e-9, err_msg=name
        )


def check_components(result, standardized):
    values = standardized[sorted(Z_COLUMNS)].to_numpy()
    _, singular_values, components = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    loadings = [
        component * np.sign(max(component, key=abs)) for component in components
    ]
    actual = to_pandas(result, "component", "factor")
    np.testing.assert_allclose(actual.loading, np.ravel(loadings), atol=1e-8)
    np.testing.assert_allclose(
        actual.variance_share,
        np.repeat(singular_values**2 / sum(singular_values**2), 6),
        atol=1e-10,
    )


def check_residuals(result, panel):
    result, rows = align_by_key(result, panel.dropna(subset="ret_60d"))
    for _, day_df in rows.groupby("date"):
        dummies = pd.get_dummies(
            day_df[["industry", "market"]].map(repr), dtype=float
        ).to_numpy()
        fitted = dummies @ np.linalg.lstsq(dummies, day_df.ret_60d, rcond=1e-10)[0]
        np.testing.assert_allclose(
            result.residual[day_df.index], day_df.ret_60d - fitted, atol=1e-9
        )


def check_risk_parity(result, holdings, returns):
    result, _ = align_by_key(result, holdings)
    daily_returns = returns.pivot(
        index="date", columns="symbol", values="ret_1d"
    ).fillna(0.0)
    for date, portfolio in result.groupby("date"):
        sample_cov = (
            daily_returns.loc[:date, portfolio.symbol].tail(60).cov().to_numpy()
        )
        covariance = (sample_cov + np.diag(np.diag(sample_cov))) / 2 + 1e-6 * np.eye(
            len(sample_cov)
        )
        weights = portfolio.weight.to_numpy()
        contributions = weights * (covariance @ weights)
        assert (weights > 0).all() and abs(weights.sum() - 1) < 1e-12
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)


def pairwise_distances(left, right):
    return np.sqrt(
        sum((x[:, None] - y) ** 2 for x, y in zip(left.T, right.T, strict=True))
    )


def check_neighbors(result, points, recall=0.9):
    actual = to_pandas(result, "symbol", "distance", "neighbor")
    k = min(5, len(points) - 1)
    assert actual.symbol.tolist() == np.repeat(sorted(points.index), k).tolist()
    assert actual.neighbor_rank.tolist() == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated(["symbol", "neighbor"]).any()
    distances = pairwise_distances(points.to_numpy(), points.to_numpy())
    np.fill_diagonal(distances, np.inf)
    symbol_idx = points.index.get_indexer(actual.symbol)
    neighbor_idx = points.index.get_indexer(actual.neighbor)
    np.testing.assert_allclose(
        actual.distance, distances[symbol_idx, neighbor_idx], atol=1e-9
    )
    assert (
        np.mean(actual.distance <= np.sort(distances)[symbol_idx, k - 1] + 1e-9)
        >= recall
    )


def compute_kmeans_cost(values, n_clusters, rng):
    centroids = values[[rng.integers(len(values))]]
    while len(centroids) < n_clusters:
        sq_distances = pairwise_distances(values, centroids).min(axis=1) ** 2
        centroids = np.vstack(
            [
                centroids,
                values[rng.choice(len(values), p=sq_distances / sq_distances.sum())],
            ]
        )
    for _ in range(200):
        labels = pairwise_distances(values, centroids).argmin(axis=1)
        centroids = np.array(
            [values[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return (pairwise_distances(values, centroids).min(axis=1) ** 2).sum()


def check_clusters(result, points):
    actual = to_pandas(result, "symbol")
    points = points.sort_index()
    values = points.to_numpy()
    n_clusters = min(8, len(points.drop_duplicates()))
    assert actual.symbol.tolist() == points.index.tolist()
    assert actual.cluster.unique().tolist() == list(range(1, n_clusters + 1))
    centroid_distances = pairwise_distances(
        values, points.groupby(actual.cluster.to_numpy()).mean().to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, centroid_distances[actual.index, actual.cluster - 1], atol=1e-9
    )
    assert np.mean(actual.distance <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    if len(points) >= 100:
        best_cost = min(
            compute_kmeans_cost(values, n_clusters, np.random.default_rng(seed))
            for seed in range(10)
        )
        assert (actual.distance**2).sum() <= 1.25 * best_cost + 1e-12
