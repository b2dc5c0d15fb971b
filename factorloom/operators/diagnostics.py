"""Summary statistics for sanity-checking a run's tables and portfolio."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from factorloom.functions.numeric import double_array_literal
from factorloom.operators.columns import (
    existing_columns,
    unpivot_records,
    select_existing,
    summarize_columns,
    union_labelled,
)
from factorloom.operators.groups import Groups
from factorloom.operators.quantiles import column_quantiles
from factorloom.operators.ranking import with_row_number
from factorloom.operators.scoring import score_terms
from factorloom.settings import DEFAULT_SCORE_CONFIG, ScoreConfig

_QUARTILES = (0.25, 0.5, 0.75)


def table_profile(df: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Return one row with the table's row, column and symbol counts and its date range.

    Pass ``n_columns`` if ``df`` contains only a subset of the table's columns.
    """
    date_expr = "date" if "date" in df.columns else "date(NULL)"
    return df.selectExpr(
        "count(*) AS n_rows",
        f"bigint({n_columns or len(df.columns)}) AS n_columns",
        "count(DISTINCT symbol) AS n_symbols",
        f"min({date_expr}) AS min_date",
        f"max({date_expr}) AS max_date",
    )


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's NULL count, NULL rate and distinct count. Blank strings count as values."""
    records = {
        name: {
            "n_rows": "count(*)",
            "n_null": f"count_if({name} IS NULL)",
            "null_share": f"try_divide(count_if({name} IS NULL), count(*))",
            "n_distinct": f"count(DISTINCT {name})",
        }
        for name in columns
    }
    return summarize_columns(df, "column_name", records)


def value_counts(
    tables: Mapping[str, DataFrame],
    top: int = 10,
    untruncated_columns: Iterable[str] = ("market",),
    bounded: bool = False,
) -> DataFrame:
    """Count the non-NULL values in every column of every named table, ranked by descending frequency.

    Only the ``top`` most frequent values per column are kept, except for ``untruncated_columns``.
    Set ``bounded`` if the tables are known to be small.
    """
    unpivoted = {
        scope: df.unpivot([], df.columns, "column_name", "category")
        for scope, df in tables.items()
    }
    groups = Groups(("scope", "column_name"), small=bounded)
    counts = (
        union_labelled("scope", unpivoted)
        .dropna()
        .groupBy(*groups.keys, "category")
        .agg(expr("count(*) AS n"))
    )
    ranked = with_row_number(counts, groups, [desc("n"), "category"], "position")
    is_included = expr(f"position <= {top}") | col("column_name").isin(
        *untruncated_columns
    )
    return ranked.filter(is_included).select(*groups.keys, "position", "category", "n")


def describe(df: DataFrame, columns: Sequence[str], bounded: bool = False) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Set ``bounded`` if the table is small by construction, like a portfolio, so that its values
    fit in a single aggregation buffer.
    """
    if bounded:
        quartiles = {
            name: f"percentile({name}, {double_array_literal(_QUARTILES)})"
            for name in columns
        }
    else:
        quartiles = {
            name: double_array_literal(result.values)
            for name, result in column_quantiles(df, columns, _QUARTILES).items()
        }
    records = {
        name: {
            "n": f"count({name})",
            "mean": f"avg({name})",
            "std": f"if(count({name}) > 1 AND min({name}) = max({name}), 0, stddev_samp({name}))",
            "min": f"min({name})",
            **{
                f"p{p * 100:.0f}": f"{quartiles[name]}[{index}]"
                for index, p in enumerate(_QUARTILES)
            },
            "max": f"max({name})",
        }
        for name in columns
    }
    return summarize_columns(df, "factor", records)


def exposure_summary(
    portfolio: DataFrame,
    universe: DataFrame,
    config: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Return the holdings' mean signed z-score per factor, against two baselines.

    ``mean_z`` standardizes the holdings among themselves, which must give 0. ``mean_z_universe``
    standardizes them against the universe and measures the portfolio's factor tilt.
    """
    columns = existing_columns(portfolio, config.columns)
    sides = {
        "held": select_existing(portfolio, columns),
        "universe": select_existing(universe, columns),
    }

    def build_exposure_expr(column: str, sign: int, baseline: str) -> str:
        held, base = (
            f"if(side = '{side}', {sign} * {column}, NULL)"
            for side in ("held", baseline)
        )
        tilt = f"try_divide(avg({held}) - avg({base}), stddev_pop({base}))"
        return f"CASE WHEN count({held}) = 0 THEN NULL WHEN min({base}) < max({base}) THEN {tilt} ELSE 0 END"

    records = {
        factor.name: {
            "n": f"count_if(side = 'held' AND {factor.column} IS NOT NULL)",
            "mean_z": build_exposure_expr(factor.column, factor.sign, "held"),
            "mean_z_universe": build_exposure_expr(
                factor.column, factor.sign, "universe"
            ),
        }
        for factor in config.factors
        if factor.column in columns
    }
    return summarize_columns(union_labelled("side", sides), "factor", records)


def score_attribution(
    holdings: DataFrame, config: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Return one row per holding and factor, with the factor's value, z-score and score contribution."""
    records = {
        factor.name: {
            "value": factor.column,
            "z": f"z_{factor.column}",
            "contribution": term,
        }
        for factor, term in score_terms(holdings, config).items()
    }
    return unpivot_records(holdings, "factor", records, "symbol", "rank")
