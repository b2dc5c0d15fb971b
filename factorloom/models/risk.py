"""Daily risk forecasts from recent factor returns and residuals.

Only factor returns and covariances, a few values per date, pass through the driver.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from factorloom.models.factor_structure import factor_returns
from factorloom.operators.calendar import collect_distinct_days
from factorloom.operators.columns import with_sql
from factorloom.operators.groups import Groups, broadcast_if_small
from factorloom.operators.quantiles import with_quantile
from factorloom.schema import BAR_KEY, LABEL
from factorloom.scratch import materialize, pin, create_small_df

WINDOW_DATES, MIN_DATES = 60, 20


def forecast_risk(
    standardized_df: DataFrame,
    date_groups: Groups,
    z_columns: Sequence[str],
    holdings: DataFrame,
    window: int = WINDOW_DATES,
    min_dates: int = MIN_DATES,
) -> DataFrame:
    """Forecast ``factor_risk``, ``specific_risk`` and marginal contribution to portfolio risk per symbol and date.

    Each date uses the latest ``window`` prior dates that have factor returns, and is omitted if there are fewer than
    ``min_dates``. Exposures are an intercept and the z-scores, with NULL treated as 0. A symbol with fewer than
    ``min_dates`` residuals falls back to the date's median specific risk. ``marginal_risk`` is the derivative of
    ``portfolio_risk`` with respect to the symbol's ``weight``, whether or not it is held, so
    ``weight * marginal_risk`` sums to the portfolio risk. Values are not annualized.
    """
    factors = ["intercept", *z_columns]
    df = materialize(
        standardized_df.select(*BAR_KEY, *z_columns, LABEL).fillna(0.0, list(z_columns))
    )
    calendar, num_days = _build_factor_calendar(df, factors, window, min_dates)
    df = df.withColumn("intercept", lit(1.0))

    returns_df = calendar.select(
        "date", "earlier_fits", *(f"return_{factor}" for factor in factors)
    )
    df = df.join(broadcast_if_small(returns_df, num_days), "date")
    df = with_sql(df, {"error": f"{LABEL} - {_dot_product_sql(factors, 'return')}"})
    lookback = f"OVER (PARTITION BY symbol ORDER BY earlier_fits RANGE BETWEEN {window} PRECEDING AND 1 PRECEDING)"
    df = with_sql(
        df,
        {
            "own": f"if(count(error) {lookback} >= {min_dates}, stddev_samp(error) {lookback}, NULL)"
        },
    )
    df = materialize(
        df.filter(f"earlier_fits >= {min_dates}").select(*BAR_KEY, *factors, "own")
    )

    weights = pin(holdings.select(*BAR_KEY, "weight"))
    df = with_quantile(df, date_groups, "own", 0.5, "usual")
    df = df.join(broadcast_if_small(weights, weights.count()), list(BAR_KEY), "left")
    df = materialize(
        with_sql(
            df, {"specific_risk": "coalesce(own, usual, 0)", "weight": "nvl(weight, 0)"}
        )
    )

    exposures = (expr(f"sum(weight * {factor}) AS {factor}") for factor in factors)
    totals = df.groupBy("date").agg(
        *exposures, expr("sum(pow(weight * specific_risk, 2)) AS specific")
    )
    # pull_<factor> is the factor's covariance with a row's exposure-weighted factor return, for a symbol or portfolio.
    cov_exprs = {
        f"pull_{factor}": _dot_product_sql(factors, f"covariance_{factor}")
        for factor in factors
    }
    terms = (
        f"{factor} * {cov_expr}"
        for factor, cov_expr in zip(factors, cov_exprs.values(), strict=True)
    )
    variance = f"greatest({' + '.join(terms)}, 0)"
    portfolios = with_sql(
        totals.join(calendar, "date"),
        cov_exprs | {"portfolio_risk": f"sqrt({variance} + specific)"},
    )
    marginal_risk = f"({_dot_product_sql(factors, 'pull')} + weight * pow(specific_risk, 2)) / portfolio_risk"
    return df.join(
        broadcast_if_small(portfolios.drop(*factors), num_days), "date"
    ).selectExpr(
        "date",
        "symbol",
        f"sqrt({variance}) AS factor_risk",
        "specific_risk",
        "weight",
        "portfolio_risk",
        f"if(portfolio_risk >= 1e-9, {marginal_risk}, NULL) AS marginal_risk",
    )


def _dot_product_sql(factors: Sequence[str], prefix: str) -> str:
    """Build SQL for the dot product of the exposure columns and the matching ``<prefix>_<factor>`` columns."""
    return f"({' + '.join(f'{factor} * {prefix}_{factor}' for factor in factors)})"


def _build_factor_calendar(
    df: DataFrame, factors: Sequence[str], window: int, min_dates: int
) -> tuple[DataFrame, int]:
    """Return a per-date table of factor returns and trailing covariances, along with its row count.

    ``earlier_fits`` is the number of prior dates that have factor returns.
    """
    coefficients = {
        (row.date, row.term): row.coefficient
        for row in factor_returns(df, factors[1:]).collect()
    }
    fitted_days = sorted({day for day, _ in coefficients})
    records = []
    returns = np.array(
        [[coefficients[day, factor] for factor in factors] for day in fitted_days]
    )
    for day in collect_distinct_days(df):
        num_prior_fits = bisect_left(fitted_days, day)
        covariances = [None] * len(factors) ** 2
        if num_prior_fits >= min_dates:
            covariances = np.cov(returns[:num_prior_fits][-window:].T).ravel().tolist()
        records.append(
            (
                day,
                num_prior_fits,
                *(coefficients.get((day, factor)) for factor in factors),
                *covariances,
            )
        )
    columns = [f"return_{factor}" for factor in factors] + [
        f"covariance_{a}_{b}" for a, b in product(factors, factors)
    ]
    schema = f"date date, earlier_fits long, {', '.join(f'{name} double' for name in columns)}"
    return create_small_df(df.sparkSession, records, schema), len(records)
