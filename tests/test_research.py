import numpy as np
import pandas as pd
import pytest

from factorloom.operators.groups import Groups
from factorloom.research import comovement, performance
from factorloom.research.neighbors import find_similar_symbols
from factorloom.research.neutralize import with_residual
from factorloom.research.redundancy import factor_correlations
from factorloom.research.risk_parity import risk_parity_weights
from factorloom.schema import BAR_NUMERIC_COLUMNS
from tests import brute_force
from tests.tables import make_points_df, column, day, from_pandas, table, to_pandas


@pytest.fixture(scope="module")
def returns():
    """Daily returns with a chain of correlated series, independent series and degenerate edge cases."""
    rng = np.random.default_rng(9)
    noise = rng.normal(size=(150, 40))
    series = {
        f"chain {n:02d}": noise[:, n : n + 4].sum(axis=1) for n in rng.permutation(14)
    }
    series |= {f"alone {n:02d}": noise[:, n] for n in range(20, 30)}
    pdf = pd.DataFrame(series, index=[day(n) for n in range(150)]).mask(
        rng.random((150, 24)) < 0.1
    )
    pdf["twin"] = pdf["alone 20"]
    pdf["flat"] = 0.01
    pdf["flat early"] = np.where(np.arange(150) < 80, 0.1, noise[:, 30])
    pdf["early"] = np.where(np.arange(150) < 80, noise[:, 31], np.nan)
    pdf["short"] = pdf["alone 21"].head(50)
    return pdf.sort_index(axis=1)


def make_panel_df(spark, returns):
    pdf = (
        returns.rename_axis("date")
        .reset_index()
        .melt("date", var_name="symbol", value_name="ret_1d")
    )
    return from_pandas(
        spark, pdf.assign(industry=np.where(pdf.symbol == "twin", " ", "hot"))
    )


def test_correlated_peers_across_many_blocks(spark, returns):
    held_symbols = [
        "alone 20",
        "chain 03",
        "chain 04",
        "early",
        "flat",
        "flat early",
        "short",
    ]
    holdings = table(spark, "symbol string", *((symbol,) for symbol in held_symbols))
    peers = comovement.correlated_peers(
        make_panel_df(spark, returns), holdings, block_symbols=4
    )
    actual = to_pandas(peers, "symbol", "peer_rank")
    correlations = returns.corr(min_periods=60).round(9)
    for symbol in held_symbols:
        expected = (
            correlations[symbol]
            .drop(symbol)
            .dropna()
            .sort_values(ascending=False, kind="stable")
            .head(5)
        )
        assert actual[actual.symbol == symbol].peer.tolist() == expected.index.tolist()
        np.testing.assert_allclose(
            actual[actual.symbol == symbol].correlation, expected, atol=1e-9
        )


def test_correlation_is_nan_when_series_is_constant_on_overlapping_dates(returns):
    flat_early, early = (
        returns[[name]].to_numpy().T for name in ("flat early", "early")
    )
    overlap_days, correlation = comovement.pairwise_correlation(flat_early, early, 60)
    assert overlap_days.item() == 80 and np.isnan(correlation.item())


@pytest.mark.parametrize("block_symbols", [4, 1000])
def test_comovement_groups_match_connected_components_across_blocks(
    spark, returns, block_symbols
):
    adjacency = (returns.drop(columns="twin").corr(min_periods=60) >= 0.5).reindex(
        returns.columns, fill_value=False
    )
    adjacency = adjacency.reindex(
        columns=returns.columns, fill_value=False
    ).to_numpy() | np.eye(returns.shape[1], dtype=bool)
    reachable = np.linalg.matrix_power(adjacency, len(adjacency))
    actual = to_pandas(
        comovement.comovement_groups(
            make_panel_df(spark, returns), block_symbols=block_symbols
        ),
        "symbol",
    )
    assert (
        actual.group_symbol.tolist()
        == returns.columns[reachable.argmax(axis=1)].tolist()
    )
    assert actual.group_size.tolist() == reachable.sum(axis=1).tolist()
    assert actual.group_size.max() == 14


def test_factor_correlations_use_pairwise_complete_rows(spark, returns):
    pdf = (
        returns[["alone 20", "early", "flat early", "twin"]]
        .set_axis(list("abcd"), axis=1)
        .assign(e=np.nan)
    )
    pdf["d"] += 1e6
    panel = from_pandas(spark, pdf).repartition(3)
    assert column(factor_correlations(panel.limit(0), list("abc")), "n", "n") == [
        0,
        0,
        0,
    ]
    actual = to_pandas(
        factor_correlations(panel, list("edcba")), "factor_a", "factor_b"
    )
    pair_indices = np.triu_indices(5, 1)
    assert (
        actual.n.tolist()
        == (pdf.notna().T.astype(int) @ pdf.notna()).to_numpy()[pair_indices].tolist()
    )
    np.testing.assert_allclose(
        actual.correlation, pdf.corr().to_numpy()[pair_indices], atol=1e-9
    )


def test_neighbors_with_many_duplicate_points(spark, any_group_size):
    values = np.random.default_rng(10).standard_t(4, size=(3000, 6))
    values[::3] = 0
    points = pd.DataFrame(values, index=[f"{n:06d}" for n in range(len(values))])
    brute_force.check_neighbors(
        find_similar_symbols(make_points_df(spark, points), block_symbols=256), points
    )


def test_neighbors_are_exact_for_small_inputs(spark):
    points = pd.DataFrame([[0.0, 0.0], [0.0, 0.0], [3.0, 4.0]], index=list("abc"))
    brute_force.check_neighbors(
        find_similar_symbols(make_points_df(spark, points)), points, recall=1
    )
    assert find_similar_symbols(make_points_df(spark, points.head(1))).isEmpty()


@pytest.fixture(scope="module")
def categorized():
    """Two dates with NULL categories and a disconnected market (no shared industry), plus a single-row date."""
    rng, n = np.random.default_rng(11), 200
    pdf = pd.DataFrame(
        {
            "date": [day(i % 2) for i in range(n)],
            "symbol": [f"{i:06d}" for i in range(n)],
            "industry": rng.choice(
                np.array(["hot"] * 10 + [None, "", *"abcdefghijklmnopqrs"]), n
            ),
            "market": rng.choice(np.array(["KOSPI", "KOSDAQ", "", None]), n),
            "ret_60d": np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n)),
        }
    )
    pdf.loc[:5, ["industry", "market"]] = "island"
    pdf.loc[6, ["date", "market", "ret_60d"]] = day(2), None, 1.0
    return pdf


def test_residuals(spark, categorized, any_group_size):
    brute_force.check_residuals(
        with_residual(from_pandas(spark, categorized), "ret_60d"), categorized
    )


def test_residuals_when_markets_span_multiple_blocks(spark, categorized):
    single_block_pdf = categorized[categorized.market.isin(["KOSPI", "KOSDAQ"])].assign(
        date=day(3)
    )
    pdf = pd.concat([categorized, single_block_pdf], ignore_index=True)
    brute_force.check_residuals(
        with_residual(from_pandas(spark, pdf), "ret_60d", block_markets=2), pdf
    )


def make_chained_markets(*lengths: int) -> pd.DataFrame:
    """Build disjoint chains of markets in which adjacent markets share an industry."""
    edges = [
        (f"{n}-{i // 6}", f"{n}-{(i + 3) // 6}")
        for n, length in enumerate(lengths)
        for i in range(6 * length)
    ]
    pdf = (
        pd.DataFrame(edges, columns=["market", "industry"])
        .reset_index(names="symbol")
        .astype(str)
    )
    return pdf.assign(
        date=day(0), ret_60d=np.random.default_rng(12).normal(size=len(pdf))
    )


@pytest.mark.parametrize("markets", [150, 201, 1000])
def test_residuals_for_long_market_chain(spark, markets):
    pdf = make_chained_markets(markets)
    brute_force.check_residuals(
        with_residual(from_pandas(spark, pdf), "ret_60d", max_steps=2), pdf
    )


def test_connected_markets_share_block_and_split_components_are_solved_iteratively(
    spark,
):
    pdf = make_chained_markets(20, 20, 15, 3, 1)
    brute_force.check_residuals(
        with_residual(from_pandas(spark, pdf), "ret_60d", 20, max_steps=2), pdf
    )
    pdf = make_chained_markets(5)
    brute_force.check_residuals(
        with_residual(from_pandas(spark, pdf), "ret_60d", 2), pdf
    )
    with pytest.raises(ArithmeticError, match="block_markets"):
        with_residual(from_pandas(spark, pdf), "ret_60d", max_steps=0)


def test_neighbors_across_many_blocks(spark):
    points = pd.DataFrame(
        np.random.default_rng(13).normal(size=(4000, 6)),
        index=[f"{n:06d}" for n in range(4000)],
    )
    brute_force.check_neighbors(
        find_similar_symbols(make_points_df(spark, points), block_symbols=50), points
    )


def test_risk_parity_with_missing_bars_constant_price_and_single_holding(
    spark, returns
):
    closes = 100 * (
        1 + returns[["chain 01", "chain 02", "early"]] / 100
    ).cumprod().assign(flat=1.0)
    bars = (
        closes.rename_axis("date")
        .reset_index()
        .melt("date", var_name="symbol", value_name="close")
        .dropna()
    )
    bars = bars.assign(
        **dict.fromkeys(BAR_NUMERIC_COLUMNS, bars.close),
        ret_1d=bars.groupby("symbol").close.pct_change(),
    )
    rows = [
        (day(offset), symbol) for offset in (30, 149) for symbol in closes.columns
    ] + [(day(100), "flat")]
    holdings = pd.DataFrame(rows, columns=["date", "symbol"])
    weights = risk_parity_weights(
        from_pandas(spark, holdings), from_pandas(spark, bars)
    )
    brute_force.check_risk_parity(weights, holdings, bars)


def test_rank_correlation_with_ties_and_missing_values(spark, any_group_size):
    values = [(1, 1, 5), (2, 3, 5), (2, 2, 5), (None, 9, 5), (4, None, 6), (7, 3, 5)]
    schema = "date date, symbol int, x double, target_ret_1d double, flat double, absent double"
    panel = table(
        spark, schema, *((day(0), n, *row, None) for n, row in enumerate(values))
    )
    actual = sorted(
        performance.rank_ic(
            panel, Groups.measure(panel, "date"), ["x", "flat", "absent"]
        ).collect()
    )
    assert [row.n for row in actual] == [0, 5, 4]
    expected = np.corrcoef([1, 2.5, 2.5, 4], [1, 3.5, 2, 3.5])[0, 1]
    assert [row.rank_ic for row in actual] == pytest.approx([None, None, expected])


def test_turnover_treats_null_weight_position_as_held(spark):
    holdings = [
        (day(0), "a", 0.5),
        (day(0), "b", 0.5),
        (day(3), "b", None),
        (day(3), "c", 1.0),
    ]
    history = table(spark, "date date, symbol string, weight double", *holdings)
    assert column(performance.rebalance_trades(history), "action") == [
        "leave",
        "keep",
        "enter",
    ]
    assert [
        tuple(row) for row in performance.portfolio_turnover(history).collect()
    ] == [(day(3), day(0), 1, 1, 1, 1.0)]
