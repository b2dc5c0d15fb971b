"""Tests for reports and research analyses on tables small enough to verify by hand. All data is synthetic."""

import math

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import diagnostics, quality, universe
from factorloom.operators.columns import union_labelled
from factorloom.operators.groups import Groups
from factorloom.operators.indicators import market_breadth, technical_indicators
from factorloom.plans.portfolio import sweep_settings
from factorloom.research import backtest, performance
from factorloom.schema import BAR_NUMERIC_COLUMNS
from factorloom.settings import Factor, ScoreConfig, SelectionSettings
from tests.tables import day, from_pandas, table, to_pandas

DATE_GROUPS = Groups.bounded("date")
BAR_SCHEMA = "symbol string, date date, " + ", ".join(
    f"{name} double" for name in BAR_NUMERIC_COLUMNS
)


def check_report(report_func, df, *expected, when_empty=()):
    """Assert that the report returns `expected` for `df` and `when_empty` for empty input, ignoring row order."""
    for input_df, expected_rows in ((df, expected), (df.limit(0), when_empty)):
        unmatched_rows = [tuple(row) for row in report_func(input_df).collect()]
        for row in expected_rows:
            assert pytest.approx(row) in unmatched_rows
            unmatched_rows.remove(pytest.approx(row))
        assert not unmatched_rows


def test_bar_counts(spark):
    dates = [
        ("A", "20240101"),
        ("A", "2024-01-01"),
        ("A", "20240103"),
        ("A", "soon"),
        ("B", None),
    ]
    check_report(
        lambda df: quality.bar_counts(df, [2, 3]),
        table(spark, "symbol string, date string", *dates),
        ("A", 4, 3, 2, day(0), day(2), True, False),
        ("B", 1, 0, 0, None, None, False, False),
    )


def test_coercion_report(spark):
    rows = [("20240101", "1,200"), ("20240230", "nan"), (" ", "-"), (None, None)]
    check_report(
        lambda df: quality.coercion_report(df, ["close", "absent"], ["date"]),
        table(spark, "date string, close string", *rows),
        ("date", 4, 1, 1, 1, 1),
        ("close", 4, 1, 0, 1, 2),
        when_empty=[("date", 0, 0, 0, 0, 0), ("close", 0, 0, 0, 0, 0)],
    )


def test_implausible_bars(spark):
    bars = [
        ("flat", day(0), 1, 1, 1, 1, 0, 0),
        ("gap", day(0), 5, None, 4, 9, 1, 1),
        ("bad", day(0), 0, 2, 1, 1, -1, 1),
    ]
    check_report(
        lambda df: quality.find_implausible_bars(df).select("symbol", "problem"),
        table(spark, BAR_SCHEMA, *bars),
        ("gap", "missing_number"),
        *(
            ("bad", problem)
            for problem in ("nonpositive_price", "negative_amount", "range_broken")
        ),
    )


def test_union_of_batches_keeps_duplicates_and_fills_missing_columns(spark):
    check_report(
        lambda df: union_labelled(
            "batch", {"old": df.select("a", "b"), "new": df.select("c", "a")}
        ),
        table(spark, "a int, b string, c double", (1, "x", 0.5), (1, "x", 0.5)),
        *[("old", 1, "x", None), ("new", 1, None, 0.5)] * 2,
    )


def test_table_profile(spark):
    df = table(
        spark, "symbol string, date date", ("A", day(3)), ("A", None), (None, day(1))
    )
    check_report(
        diagnostics.table_profile,
        df,
        (3, 2, 1, day(1), day(3)),
        when_empty=[(0, 2, 0, None, None)],
    )


def test_category_profile(spark):
    check_report(
        lambda df: diagnostics.category_profile(df, ["sector"]),
        table(spark, "sector string", ("IT",), ("IT",), (" ",), (None,)),
        ("sector", 4, 1, 0.25, 2),
        when_empty=[("sector", 0, 0, None, 0)],
    )


def test_value_counts_break_ties_by_value(spark):
    check_report(
        lambda df: diagnostics.value_counts({"all": df}, top=2).drop("scope"),
        table(
            spark,
            "sector string, market string",
            ("c", "x"),
            ("c", "y"),
            ("b", "z"),
            ("a", None),
            (None, None),
        ),
        *[("sector", 1, "c", 2), ("sector", 2, "a", 1)],
        *[("market", 1, "x", 1), ("market", 2, "y", 1), ("market", 3, "z", 1)],
    )


@pytest.mark.parametrize("bounded", [True, False])
def test_describe(spark, bounded):
    check_report(
        lambda df: diagnostics.describe(df, ["x", "y"], bounded),
        table(
            spark,
            "x double, y double",
            (1, 7),
            (2, None),
            (2, None),
            (7, None),
            (None, None),
        ),
        ("x", 4, 3, math.sqrt(22 / 3), 1, 1.75, 2, 3.25, 7),
        ("y", 1, 7, None, 7, 7, 7, 7, 7),
        when_empty=[(name, 0, *[None] * 7) for name in "xy"],
    )


def test_duplicate_listings(spark):
    listings = [
        (3, "A", "x", "IT"),
        (1, "A", "x", None),
        (2, "B", "y", None),
        (4, "B", "y", None),
        (5, None, "", ""),
        (6, None, "", ""),
    ]
    check_report(
        quality.repeated_listings,
        table(
            spark,
            "run_date date, seq int, symbol string, name string, sector string",
            *((day(0), *row) for row in listings),
        ),
        (day(0), "A", 2, 1, "sector"),
        (day(0), "B", 2, 2, ""),
    )


def test_unmatched_index_members(spark):
    listing = table(spark, "run_date date, symbol string", (day(0), "000123"))
    check_report(
        lambda df: quality.find_unmatched_index_members(listing, {"big": df}),
        table(
            spark,
            "run_date date, code string",
            (day(0), "123"),
            (day(1), "123"),
            (day(1), "0123"),
            (day(0), None),
        ),
        (day(1), "big", "000123"),
    )


def test_symbol_coverage(spark):
    check_report(
        lambda df: quality.symbol_coverage(
            {"master": df.where("n < 2"), "bars": df.where("n > 0")}
        ),
        table(spark, "symbol string, n int", ("A", 0), ("B", 1), ("C", 2), ("C", 2)),
        ("A", True, False),
        ("C", False, True),
    )


def test_universe_screens_are_applied_in_order(spark):
    schema = "date date, symbol string, is_kospi200 boolean, market_cap double, value_traded double, market string"
    stocks = [
        ("A", None, 9, 9, None),
        ("B", True, 1, 9, None),
        ("C", True, None, 9, None),
        ("D", True, 5, 1, None),
    ]
    stocks += [("E", True, 5, 6, "KONEX"), ("F", True, 7, 8, None)]
    df = table(spark, schema, *((day(0), *row) for row in stocks))
    settings = SelectionSettings(size=2)
    check_report(
        lambda df: universe.universe_funnel(df, DATE_GROUPS, settings),
        df,
        (day(0), 6, 5, 5, 3, 2, 1, 5, 3),
    )
    reasons = zip(
        "ABCDEF", ["index", "size", "size", "liquidity", "market", None], strict=True
    )
    check_report(
        lambda df: universe.mark_screens(df, DATE_GROUPS, settings).select(
            "symbol", "excluded_by"
        ),
        df,
        *reasons,
    )


def test_sweep_selection_varies_with_sector_quota(spark):
    # A and B tie with a within-sector z-score of 1.22, while F scores 1.
    stocks = [
        *zip("ABCDE", "xxxxx", [5, 5, 0, 0, 0], strict=True),
        ("F", "y", 1),
        ("G", "y", 0),
    ]
    df = table(spark, "symbol string, sector string, ret_60d double", *stocks)
    df = df.selectExpr(
        "*", "DATE'2024-01-01' AS date", "1D AS volatility_20d", "1D AS value_traded"
    )
    base_settings = SelectionSettings(
        recipe=ScoreConfig((Factor("mom", "ret_60d", 1, 1.0),))
    )

    def run_sweep(df):
        result = sweep_settings(df, DATE_GROUPS, [2], [1, 2], base_settings).where(
            "use_index AND exclude_konex AND method = 'inv_vol'"
        )
        return result.select("sector_quota", "rank", "symbol", "weight")

    check_report(
        run_sweep,
        df,
        (1, 1, "A", 0.5),
        (1, 2, "F", 0.5),
        (2, 1, "A", 0.5),
        (2, 2, "B", 0.5),
    )


def test_score_attribution(spark):
    score_config = ScoreConfig(
        (Factor("up", "a", 1, 3.0), Factor("down", "b", -1, 1.0))
    )
    check_report(
        lambda df: diagnostics.score_attribution(df, score_config).select(
            "symbol", "factor", "contribution"
        ),
        table(
            spark,
            "symbol string, rank int, a int, z_a double, b int, z_b double",
            ("A", 1, 9, 2, 8, 1),
            ("B", 2, None, None, 0, -2),
        ),
        *[("A", "up", 1.5), ("A", "down", -0.25), ("B", "up", 0), ("B", "down", 0.5)],
    )


def test_forward_returns_compound_over_unlabelled_days(spark):
    holdings = [
        (day(0), 0.75, 0.2),
        (day(0), 0.25, None),
        (day(0), None, 0.4),
        (day(1), 1, None),
        (day(2), 1, -0.5),
    ]
    check_report(
        lambda df: performance.forward_returns(df, df),
        table(spark, "date date, weight double, target_ret_1d double", *holdings),
        *[
            (day(0), 1, 0.15, 0.3, 1.15),
            (day(1), 0, None, None, 1.15),
            (day(2), 1, -0.5, -0.5, 0.575),
        ],
    )


def test_quintiles_break_ties_by_symbol(spark):
    scored = zip(
        [day(0)] * 6,
        "ABCDEF",
        [9, 3, 3, 2, 1, 0],
        [0.1, 0.3, None, 0, 0, -1],
        strict=True,
    )
    check_report(
        lambda df: performance.quintile_returns(df, DATE_GROUPS).drop("date"),
        table(
            spark,
            "date date, symbol string, score double, target_ret_1d double",
            *scored,
        ),
        *[
            (1, 2, 2, 6, 0.2),
            (2, 1, 0, 3, None),
            (3, 1, 1, 2, 0),
            (4, 1, 1, 1, 0),
            (5, 1, 1, 0, -1),
        ],
    )


def test_sector_indexes(spark):
    rows = [
        ("IT", day(0), 3, 0.2),
        ("IT", day(0), 1, -0.2),
        ("IT", day(0), 0, 9),
        ("IT", day(1), 5, None),
        ("IT", day(2), 5, 1),
    ]
    check_report(
        performance.sector_indexes,
        table(
            spark,
            "sector string, date date, market_cap double, ret_1d double",
            *rows,
            (" ", day(0), 1, 1),
        ),
        ("IT", day(0), 2, 0.1, 110),
        ("IT", day(2), 1, 1, 220),
    )


def test_net_returns_include_cost_of_rebalancing_weight_drift(spark):
    closes = [("A", day(0), 10), ("A", day(1), 30), ("A", day(2), 0), ("B", day(2), 7)]
    holdings = [(day(n), symbol, 0.5) for n in (0, 2) for symbol in "AB"] + [
        (day(2), "C", None)
    ]
    check_report(
        lambda df: backtest.compute_net_returns(
            df, table(spark, "symbol string, date date, close double", *closes), 0.1
        ),
        table(spark, "date date, symbol string, weight double", *holdings),
        (day(0), 0, 1, 0.1, -0.1, 0.9),
        (day(2), 1, 0.5, 0.05, 0.9, 1.71),
    )


def test_new_highs_require_full_lookback_window(spark):
    closes = {
        "up": [5] * 120 + [6],
        "down": [9, *[None] * 119, 3],
        "flat": [5] * 121,
        "young": [5] * 119 + [6],
    }
    bars = [
        (symbol, day(121 - len(prices) + n), *[close] * 6)
        for symbol, prices in closes.items()
        for n, close in enumerate(prices)
    ]
    check_report(
        lambda df: market_breadth(df).where(f"date = '{day(120)}'"),
        table(spark, BAR_SCHEMA, *bars),
        (day(120), 4, 2, 1, 1, 1, 0.5, 0.1, 0.1 / math.sqrt(20)),
    )


def test_indicators_match_recursive_definitions_over_long_history(spark):
    def compute_ema(values, alpha):
        return values.ewm(alpha=alpha, adjust=False).mean()

    close = pd.Series(
        100 * np.exp(np.random.default_rng(1).normal(0, 0.02, 5000).cumsum())
    )
    bars = pd.DataFrame(
        {
            "symbol": "A",
            "date": map(day, close.index),
            "high": close + 1,
            "low": close * 0.9,
            "close": close,
        }
    )
    invalid_bar = bars.head(1).assign(date=day(-1), low=0.0)
    actual = to_pandas(
        technical_indicators(from_pandas(spark, pd.concat([bars, invalid_bar]))), "date"
    )
    macd = compute_ema(close, 2 / 13) - compute_ema(close, 2 / 27)
    true_range_inputs = pd.concat([bars.high, bars.low, close.shift()], axis=1)
    gain, loss = (
        compute_ema((sign * close.diff()).clip(lower=0), 1 / 14) for sign in (1, -1)
    )
    expected = {
        "macd": macd,
        "macd_signal": compute_ema(macd, 0.2),
        "rsi_14": 100 * gain / (gain + loss),
        "atr_14": compute_ema(
            true_range_inputs.max(axis=1) - true_range_inputs.min(axis=1), 1 / 14
        ),
        "band_upper": close.rolling(20).mean() + 2 * close.rolling(20).std(ddof=0),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-8, err_msg=name)


def test_rsi_is_numerically_stable_over_long_flat_period(spark):
    log_returns = np.random.default_rng(2).normal(0, 0.02, 6600) * np.repeat(
        [1, 0, 1], [1500, 5000, 100]
    )
    close = pd.Series(100 * np.exp(log_returns.cumsum()))
    bars = pd.DataFrame(
        {
            "symbol": "A",
            "date": map(day, close.index),
            "high": close,
            "low": close,
            "close": close,
        }
    )
    actual = to_pandas(technical_indicators(from_pandas(spark, bars)), "date")
    gain, loss = (
        (sign * close.diff()).clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        for sign in (1, -1)
    )
    np.testing.assert_allclose(actual.rsi_14, 100 * gain / (gain + loss), atol=1e-8)
    np.testing.assert_allclose(actual.atr_14[1000:], (gain + loss)[1000:], rtol=1e-8)
