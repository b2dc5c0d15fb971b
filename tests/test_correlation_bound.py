import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.operators.components import find_component_roots
from factorloom.research import comovement
from factorloom.research.correlation_bound import Directions, may_reach_threshold


def market(seed: int, symbols: int, days: int = 250) -> np.ndarray:
    """Generate independent return series, where 10% start late and another 10% have gaps."""
    rng = np.random.default_rng(seed)
    returns = rng.standard_t(6, size=(symbols, days))
    returns[::10][
        np.arange(days) < rng.integers(days // 2, size=(len(returns[::10]), 1))
    ] = np.nan
    returns[1::10][rng.random(returns[1::10].shape) < 0.05] = np.nan
    return returns


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.floats(-1, 1), st.floats(0, 0.6))
def test_bound_never_prunes_correlated_pairs(seed, threshold, missing_rate):
    rng = np.random.default_rng(seed)
    # Outliers and level shifts on days missing from the other series make a plain dot product understate correlation.
    series = rng.normal(size=30) * rng.normal(size=(40, 1)) + 0.1 * rng.standard_cauchy(
        (40, 30)
    )
    series[::3, :10] += 50 * rng.normal(size=(14, 1))
    series[:, 2:][rng.random((40, 28)) < missing_rate] = np.nan
    series[::4, 2:12] = np.nan
    series[-1] = 0.01
    directions = Directions.of(series)
    is_correlated = pd.DataFrame(series.T).corr(min_periods=5).to_numpy() >= threshold
    assert may_reach_threshold(directions, directions, threshold, 5)[
        is_correlated
    ].all()


def test_pair_exactly_at_threshold_is_not_pruned():
    returns = market(0, 40)
    directions = Directions.of(returns)
    correlation = comovement.pairwise_correlation(returns, returns, 60)[1]
    for pair in zip(*np.nonzero(np.isfinite(correlation)), strict=True):
        assert may_reach_threshold(directions, directions, correlation[pair], 60)[pair]


def test_exact_correlation_is_computed_only_for_candidate_rows(monkeypatch):
    returns = market(1, 4000)
    pair_counts = []
    exact_correlation = comovement.pairwise_correlation
    returns[3500] = returns[7] + 0.1 * returns[3500]

    def correlation_spy(left, right, min_days):
        pair_counts.append(len(left) * len(right))
        return exact_correlation(left, right, min_days)

    monkeypatch.setattr(comovement, "pairwise_correlation", correlation_spy)
    roots = comovement.find_connected_components(
        returns, np.arange(2000), np.arange(2000, 4000), 0.5, 60
    )
    row_idx, col_idx = np.nonzero(
        exact_correlation(returns[:2000], returns[2000:], 60)[1] >= 0.5
    )
    assert (
        roots.tolist() == find_component_roots(4000, row_idx, 2000 + col_idx).tolist()
        and roots[3500] == 7
    )
    assert sum(pair_counts) < 100


@pytest.mark.parametrize("block", [7, 1000])
@pytest.mark.parametrize("sides", [np.s_[:, :], np.s_[::2, 1::2], np.s_[:9, :0]])
def test_blockwise_components_match_brute_force(block, sides):
    noise = market(2, 130)
    returns = np.random.default_rng(3).permutation(
        noise + np.nan_to_num(np.roll(noise, 1, axis=0))
    )
    left, right = (np.arange(len(returns))[side] for side in sides)
    row_idx, col_idx = np.nonzero(
        pd.DataFrame(returns.T).corr(min_periods=60).to_numpy()[np.ix_(left, right)]
        >= 0.5
    )
    expected = find_component_roots(len(returns), left[row_idx], right[col_idx])
    assert (
        comovement.find_connected_components(
            returns, left, right, 0.5, 60, block
        ).tolist()
        == expected.tolist()
    )
