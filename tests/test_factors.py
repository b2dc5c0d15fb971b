import numpy as np
import pandas as pd
import pytest

from factorloom.operators.factors import (
    add_factors,
    with_factors_after_warmup,
    with_factors,
)
from factorloom.schema import TIME_SERIES_FACTORS
from factorloom.settings import FeatureSettings
from tests.tables import column, day, from_pandas, to_pandas


def history(symbol, closes, volumes=None):
    closes = np.array(closes, dtype=float)
    volumes = closes if volumes is None else volumes
    numeric_cols = dict.fromkeys(["open", "high", "low", "close"], closes) | {
        "volume": volumes,
        "value": volumes * 3,
    }
    return pd.DataFrame(
        {"symbol": symbol, "date": [day(n) for n in range(len(closes))], **numeric_cols}
    )


def reference_ema(closes, span):
    alpha = 2 / (span + 1)
    ema = np.nan
    old_weight = 1.0
    result = []
    for close in closes:
        old_weight *= 1 - alpha
        if not np.isnan(close):
            ema = (
                close
                if np.isnan(ema)
                else (old_weight * ema + alpha * close) / (old_weight + alpha)
            )
            old_weight = 1.0
        result.append(ema)
    return np.array(result)


def reference_factors(bars):
    """Compute each factor directly from its definition, evaluating one window frame at a time."""

    def rolling_agg(values, window, min_periods, agg_func):
        frames = (
            values.iloc[max(0, end - window) : end].dropna()
            for end in range(1, len(values) + 1)
        )
        return pd.Series(
            [
                agg_func(frame) if len(frame) >= min_periods else np.nan
                for frame in frames
            ]
        )

    filled = bars.close.ffill()
    result = pd.DataFrame(
        {f"ret_{lag}d": filled / filled.shift(lag) - 1 for lag in (1, 5, 20, 60, 120)}
    )
    result = result.replace([np.inf, -np.inf], np.nan)
    for span in (20, 60, 120):
        result[f"ema_{span}"] = reference_ema(bars.close, span)
    for window, min_periods in ((20, 10), (60, 20)):
        result[f"volatility_{window}d"] = rolling_agg(
            result.ret_1d, window, min_periods, pd.Series.std
        )
        result[f"val_ma{window}"] = rolling_agg(
            bars.value, window, min_periods, pd.Series.mean
        )
        result[f"vol_ma{window}"] = rolling_agg(
            bars.volume, window, min_periods, pd.Series.mean
        )
    result["momentum"] = bars.close / result.ema_120 - 1
    result["value_traded"] = np.log1p(result.val_ma20.where(result.val_ma20 > -1))
    result["volume_mean_ratio"] = result.vol_ma20 / result.vol_ma60
    result["target_ret_1d"] = bars.close.shift(-1) / bars.close - 1
    return result.replace([np.inf, -np.inf], np.nan)


@pytest.fixture(scope="module")
def histories():
    rng = np.random.default_rng(4)
    prices = 5000 * np.exp(rng.normal(0, 0.03, 200).cumsum())
    prices_with_gaps = np.where(rng.random(200) < 0.3, np.nan, prices)
    prices_with_gaps[:3], prices_with_gaps[90:130] = np.nan, np.nan
    prices_with_outliers = prices.copy()
    prices_with_outliers[[20, 70]] = 0, 1e7
    volumes_with_outlier = np.where(np.arange(200) == 10, 1e30, rng.normal(0, 10, 200))
    return {
        "plain": history("plain", prices),
        "gappy": history("gappy", prices_with_gaps),
        "shocked": history("shocked", prices_with_outliers, volumes_with_outlier),
        "suspended": history(
            "suspended", [*prices[:50], *[prices[49]] * 150], np.zeros(200)
        ),
        "doubling": history("doubling", 1.5 ** np.arange(30)),
        "unpriced": history("unpriced", [np.nan] * 30),
        "single": history("single", [10]),
    }


@pytest.fixture(scope="module")
def factors(spark, histories):
    computed = to_pandas(
        with_factors(from_pandas(spark, pd.concat(histories.values()))), "date"
    )
    return {
        symbol: group.reset_index(drop=True)
        for symbol, group in computed.groupby("symbol")
    }


@pytest.mark.parametrize(
    "symbol",
    ["plain", "gappy", "shocked", "suspended", "doubling", "unpriced", "single"],
)
def test_factors_match_reference_implementation(histories, factors, symbol):
    expected = reference_factors(histories[symbol])
    for name in TIME_SERIES_FACTORS:
        np.testing.assert_allclose(
            factors[symbol][name], expected[name], rtol=1e-10, atol=1e-12, err_msg=name
        )


def test_constant_returns_have_exactly_zero_volatility(factors):
    assert (factors["suspended"].volatility_60d[110:] == 0).all()
    assert (factors["doubling"].volatility_60d[20:] == 0).all()


def test_ema_is_numerically_stable_over_long_history_with_gaps(spark):
    closes = 100 * np.exp(np.random.default_rng(5).normal(0, 0.01, 100_000).cumsum())
    closes_with_gaps = closes.copy()
    closes_with_gaps[100:9000] = np.nan
    closes_with_gaps[30_000:80_000][np.arange(50_000) % 70 > 0] = np.nan
    bars = from_pandas(
        spark, pd.concat([history("A", closes), history("B", closes_with_gaps)])
    )
    result = to_pandas(
        with_factors(bars).select("symbol", "date", "ema_20", "ema_60", "ema_120"),
        "symbol",
        "date",
    )
    for span in (20, 60, 120):
        expected = np.concatenate(
            [reference_ema(series, span) for series in (closes, closes_with_gaps)]
        )
        np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-10)


def test_forward_fill_is_optional_and_applies_only_to_trailing_returns(spark):
    bars = from_pandas(spark, history("A", [100, 110, None, 121]))
    assert column(with_factors(bars), "ret_1d", "date") == pytest.approx(
        [None, 0.1, 0, 0.1]
    )
    assert column(with_factors(bars), "target_ret_1d", "date") == pytest.approx(
        [0.1, None, None, None]
    )
    assert column(
        with_factors(bars, fill_gaps=False), "ret_1d", "date"
    ) == pytest.approx([None, 0.1, None, None])


def test_minimum_history(spark):
    bars = from_pandas(
        spark, pd.concat([history("short", [1, 2]), history("enough", [1, None, 3])])
    )
    settings = FeatureSettings(min_bars=3)
    assert column(add_factors(bars, settings), "symbol", "date") == ["enough"] * 3
    assert column(with_factors_after_warmup(bars, settings), "date") == [day(2)]
