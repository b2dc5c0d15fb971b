"""Sector-neutral scores."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from factorloom.functions.numeric import double, total
from factorloom.functions.text import has_text
from factorloom.operators.columns import MissingColumnsError, existing_columns, with_sql
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.scaling import with_zscores
from factorloom.settings import DEFAULT_SCORE_CONFIG, Factor, ScoreConfig

# Candidate columns for the sector key, in priority order.
PEER_COLUMNS = ("sector", "industry", "market")


def score_order() -> list[Column]:
    """Order by score descending, then symbol. Round to nine decimals so floating-point error doesn't break ties."""
    return [F.round("score", 9).desc(), asc("symbol")]


def with_sector_key(df: DataFrame, groups: Groups) -> DataFrame:
    """Add ``sector_key``, which identifies each symbol's peer group.

    Each group uses the first of sector, industry and market that has a non-NULL value in that group.
    Rows that are NULL or blank in that column fall back to their symbol and form their own peer group.
    """
    count_columns = {f"_n_{name}": name for name in existing_columns(df, PEER_COLUMNS)}
    if not count_columns:
        return with_sql(df, {"sector_key": "symbol"})
    enriched = with_group_stats(
        df, groups, {alias: f"count({name})" for alias, name in count_columns.items()}
    )
    key_expr = f"CASE {' '.join(f'WHEN {alias} > 0 THEN {name}' for alias, name in count_columns.items())} END"
    return with_sql(
        enriched, {"sector_key": f"if({has_text(key_expr)}, {key_expr}, symbol)"}
    ).drop(*count_columns)


def with_sector_zscores(
    df: DataFrame, groups: Groups, columns: Iterable[str]
) -> DataFrame:
    """Add ``sector_key`` and each column's z-score within its group and sector."""
    return with_zscores(
        with_sector_key(df, groups), groups.within("sector_key"), columns
    )


def score_terms(df: DataFrame, config: ScoreConfig) -> dict[Factor, str]:
    """Return each factor's score contribution as a SQL expression over its z-score column.

    Weights are normalized over the factors whose columns exist. A NULL z-score counts as 0 and its weight
    isn't redistributed, so a missing column and an all-NULL column produce different scores.
    """
    core_columns = existing_columns(df, config.core)
    if len(core_columns) < config.min_core:
        raise MissingColumnsError(
            f"The score needs {config.min_core} of {', '.join(config.core)}; found {', '.join(core_columns) or 'none'}"
        )
    factors = [factor for factor in config.factors if factor.column in df.columns]
    total_weight = sum(factor.weight for factor in factors)
    if not total_weight:
        raise MissingColumnsError(
            f"The score needs a weighted factor among {', '.join(config.columns)}"
        )
    return {
        factor: f"{double(factor.sign * factor.weight / total_weight)} * nvl(z_{factor.column}, 0)"
        for factor in factors
    }


def with_score(
    df: DataFrame, groups: Groups, config: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Add ``sector_key``, z-scores for the configured factors, and their signed weighted sum as ``score``."""
    terms = score_terms(df, config)
    standardized = with_sector_zscores(df, groups, [factor.column for factor in terms])
    return with_sql(standardized, {"score": total(terms.values())})
