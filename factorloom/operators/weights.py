"""Portfolio weighting methods and weight caps."""

import logging

from pyspark.sql import DataFrame

from factorloom.functions.numeric import double, safe_divide
from factorloom.operators.columns import (
    MissingColumnsError,
    existing_columns,
    require_columns,
    with_sql,
)
from factorloom.operators.groups import Groups
from factorloom.operators.scaling import fill_with_median, with_min_max_scale

log = logging.getLogger(__name__)

# SQL expression for each method's unnormalized weight.
RAW_WEIGHTS = {
    "equal": "1D",
    "inv_vol": "inv_vol",
    "inv_vol_liq": "inv_vol * (1 + liq_scale)",
}
# The first of these present in the schema is the risk measure for all rows; there is no per-row fallback.
RISK_COLUMNS = ("volatility_60d", "volatility_20d")


def with_inverse_volatility(rows: DataFrame, groups: Groups) -> DataFrame:
    """Add ``inv_vol``. Where volatility is NULL or 0, impute the group median and set ``imputed`` to true."""
    risk_columns = existing_columns(rows, RISK_COLUMNS)
    if not risk_columns:
        raise MissingColumnsError(
            f"Weighting by volatility needs {' or '.join(RISK_COLUMNS)}"
        )
    inv_vol_sql = safe_divide("1", risk_columns[0])
    return fill_with_median(
        with_sql(rows, {"inv_vol": inv_vol_sql, "imputed": f"{inv_vol_sql} IS NULL"}),
        groups,
        "inv_vol",
    )


def with_liquidity_scale(rows: DataFrame, groups: Groups) -> DataFrame:
    """Add ``liq_scale``, min-max scaled from 0 for the group's least liquid row to 1 for its most liquid."""
    require_columns(rows, ["value_traded"], "the rows to weight by liquidity")
    return with_min_max_scale(rows, groups, "value_traded", "liq_scale")


def with_weight(
    holdings: DataFrame,
    groups: Groups,
    method: str,
    cap: float | None = None,
    output_column: str = "weight",
) -> DataFrame:
    """Add weights to holdings that are already selected. An unknown method falls back to equal weights.

    Weights are clipped to ``cap`` and renormalized only once, so a final weight can still exceed
    the cap; use ``with_strictly_capped_weight`` for a hard limit. A holding whose raw weight is
    NULL gets NULL, and the others sum to 1.
    """
    portfolio_groups = Groups.bounded(*groups.keys)
    if method not in RAW_WEIGHTS:
        log.warning("Unknown weighting method %r; using equal weights", method)
        method = "equal"
    if method != "equal" and "inv_vol" not in holdings.columns:
        holdings = with_inverse_volatility(holdings, portfolio_groups)
    if method == "inv_vol_liq" and "liq_scale" not in holdings.columns:
        holdings = with_liquidity_scale(holdings, portfolio_groups)
    holdings = with_sql(
        holdings, {output_column: _share(RAW_WEIGHTS[method], portfolio_groups)}
    )
    if cap and method != "equal":
        capped_sql = (
            f"if({output_column} > {double(cap)}, {double(cap)}, {output_column})"
        )
        holdings = with_sql(
            holdings, {output_column: _share(capped_sql, portfolio_groups)}
        )
    return holdings


def with_all_weights(
    holdings: DataFrame, groups: Groups, cap: float | None = None
) -> DataFrame:
    """Add ``weight_<method>`` for every method."""
    for method in RAW_WEIGHTS:
        holdings = with_weight(holdings, groups, method, cap, f"weight_{method}")
    return holdings


def with_strictly_capped_weight(
    holdings: DataFrame, groups: Groups, raw_weight: str, cap: str
) -> DataFrame:
    """Set ``weight`` to the limit of repeatedly capping weights and redistributing the excess.

    The limit is ``min(cap, c * raw_weight)`` for the unique ``c`` that makes the weights sum to 1. Capping the
    ``k`` largest gives the candidate ``c = (1 - k * cap) / (sum of the others)``, and the largest candidate
    is the solution, so no iteration is needed. If there are too few holdings to satisfy the cap, they
    get equal weights. ``raw_weight`` and ``cap`` are SQL expressions.
    """
    portfolio_window = f"OVER ({groups.partition_clause})"
    cumulative_window = f"OVER ({groups.partition_clause} ORDER BY _raw, symbol ROWS UNBOUNDED PRECEDING)"
    rows = with_sql(
        holdings,
        {
            "_raw": raw_weight,
            "_cap": cap,
            "_n": f"count({raw_weight}) {portfolio_window}",
        },
    )
    rows = with_sql(
        rows,
        {
            "_scale": f"try_divide(1 - (_n - count(_raw) {cumulative_window}) * _cap, sum(_raw) {cumulative_window})"
        },
    )
    weight_sql = f"""
        CASE WHEN _raw IS NULL THEN NULL
             WHEN _n * _cap <= 1 THEN try_divide(1, _n)
             ELSE least(_cap, _raw * max(_scale) {portfolio_window}) END
    """
    return with_sql(rows, {"weight": weight_sql}).drop("_raw", "_cap", "_n", "_scale")


def _share(weight_sql: str, portfolio_groups: Groups) -> str:
    return f"try_divide({weight_sql}, sum({weight_sql}) OVER ({portfolio_groups.partition_clause}))"
