"""Risk parity (equal risk contribution) weights based on the covariance of the holdings' returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.operators.calendar import build_calendar
from factorloom.operators.factors import with_factors

_MAX_NEWTON_STEPS = 500


def risk_parity_weights(
    holdings: DataFrame,
    bars: DataFrame,
    lookback_days: int = 60,
    shrinkage: float = 0.5,
    variance_floor: float = 1e-6,
) -> DataFrame:
    """Weight each date's holdings by equal risk contribution.

    Risk is the sample covariance of daily returns over the latest ``lookback_days`` trading days, with
    missing returns treated as 0. A short window gives a noisy estimate, so off-diagonal entries are multiplied
    by ``shrinkage`` and ``variance_floor`` is added to the variances. Each task processes one portfolio at a
    time, with at most ``lookback_days`` rows per holding.
    """
    calendar = build_calendar(bars).select("date", "day_no")
    positions = holdings.select("date", "symbol").join(calendar, "date")
    returns = (
        with_factors(
            bars.join(positions.select("symbol").distinct(), "symbol", "left_semi")
        )
        .join(calendar, "date")
        .selectExpr("symbol AS traded", "day_no AS traded_on", "ret_1d")
    )
    join_condition = expr(
        f"symbol = traded AND day_no - traded_on BETWEEN 0 AND {lookback_days - 1}"
    )
    trailing_returns = positions.join(returns, join_condition, "left").selectExpr(
        "date",
        "day_no",
        "symbol",
        "nvl(day_no - traded_on, 0) AS age",
        "nvl(ret_1d, 0) AS ret_1d",
    )

    def compute_weights(portfolio: pd.DataFrame) -> pd.DataFrame:
        symbol_idx, symbols = pd.factorize(portfolio["symbol"], sort=True)
        return_matrix = np.zeros(
            (len(symbols), min(lookback_days, portfolio["day_no"].iloc[0] + 1))
        )
        return_matrix[symbol_idx, portfolio["age"]] = portfolio["ret_1d"]
        return_matrix -= return_matrix.mean(axis=1, keepdims=True)
        sample_cov = (
            return_matrix @ return_matrix.T / max(return_matrix.shape[1] - 1, 1)
        )
        covariance = shrinkage * sample_cov + np.diag(
            (1 - shrinkage) * np.diag(sample_cov) + variance_floor
        )
        return pd.DataFrame(
            {
                "date": portfolio["date"].iloc[0],
                "symbol": symbols,
                "weight": solve_equal_risk_weights(covariance),
            }
        )

    return trailing_returns.groupBy("date").applyInPandas(
        compute_weights, "date date, symbol string, weight double"
    )


def solve_equal_risk_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for positive weights that sum to 1 and equalize the risk contributions ``w * (covariance @ w)``.

    Up to scale, the weights minimize the convex objective ``w'Cw / 2 - sum(log w)``. Damping each step by
    the Newton decrement keeps them positive (Spinu 2013).
    """
    weights = 1 / np.sqrt(np.diag(covariance))
    weights *= np.sqrt(len(weights) / (weights @ covariance @ weights))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = covariance @ weights - 1 / weights
        step = np.linalg.solve(covariance + np.diag(weights**-2), gradient)
        newton_decrement = np.sqrt(abs(gradient @ step))
        weights -= step / (1 + newton_decrement)
        if newton_decrement < 1e-9:
            return weights / weights.sum()
    raise ArithmeticError("Risk parity weights didn't converge")
