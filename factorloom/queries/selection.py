"""Queries for each portfolio selection step on the latest date, plus related diagnostics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs.selection import SUMMARIZED_FACTORS, category_counts
from factorloom.operators import diagnostics, selection, universe
from factorloom.operators.columns import select_existing, union_labelled
from factorloom.operators.groups import Groups
from factorloom.operators.weights import RAW_WEIGHTS, with_all_weights
from factorloom.plans import portfolio
from factorloom.plans.features import build_unclipped_panel
from factorloom.queries.market_data import MarketData
from factorloom.schema import BAR_COLUMNS, INDEX_FLAGS, PORTFOLIO_COLUMNS
from factorloom.scratch import pin
from factorloom.settings import (
    DEFAULT_SELECTION,
    DEFAULT_SCORE_CONFIG,
    Factor,
    ScoreConfig,
)

# Example of user-defined scoring factors. The panel has no dividend yield column, so that factor is skipped.
TREND_AND_YIELD_FACTORS = (
    Factor("trend", "momentum", 1, 0.4),
    Factor("calm", "volatility_60d", -1, 0.3),
    Factor("activity", "turnover", 1, 0.2),
    Factor("yield", "dividend_yield", 1, 0.1),
)

_SCORE_COLUMNS = ("symbol", "sector_key", "score")
_MARKET_COLUMNS = (
    *("date", "symbol", "market", "sector", "industry", "market_cap", *INDEX_FLAGS),
    *(
        "ret_60d",
        "volatility_20d",
        "volatility_60d",
        "value_traded",
        "log_mcap",
        "per",
        "pbr",
    ),
)


def _score_latest_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Groups]:
    market_df, groups = MarketData(spark, data_dir).market()
    return portfolio.score_universe(market_df, groups), groups


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature panel rows for the latest date."""
    panel = MarketData(spark, data_dir).panel(_MARKET_COLUMNS)
    return select_existing(universe.latest_cross_section(panel), _MARKET_COLUMNS)


def investable_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest cross-section by index membership, size, liquidity and market."""
    return select_existing(
        universe.investable_universe(*MarketData(spark, data_dir).market()),
        _MARKET_COLUMNS,
    )


def universe_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each excluded symbol with the screen it failed, its metrics and the cutoffs."""
    excluded_df = universe.mark_screens(*MarketData(spark, data_dir).market()).filter(
        "excluded_by IS NOT NULL"
    )
    screen_columns = (
        "market",
        "market_cap",
        "size_cut",
        "value_traded",
        "liquidity_cut",
    )
    return select_existing(
        excluded_df, ["date", "symbol", "excluded_by", *screen_columns]
    )


def sector_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return within-sector z-scores of the six scoring factors for each symbol in the universe."""
    scored_df, _ = _score_latest_universe(spark, data_dir)
    return select_existing(
        scored_df,
        [
            "symbol",
            "sector_key",
            *(f"z_{name}" for name in DEFAULT_SCORE_CONFIG.columns),
        ],
    )


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector-neutral score for each symbol in the universe."""
    scored_df, _ = _score_latest_universe(spark, data_dir)
    return scored_df.select(*_SCORE_COLUMNS)


def custom_factor_score(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[Factor] = TREND_AND_YIELD_FACTORS,
) -> DataFrame:
    """Score the universe using custom factors, signs and weights."""
    score_config = ScoreConfig(tuple(factors))
    settings = replace(DEFAULT_SELECTION, recipe=score_config)
    panel = MarketData(spark, data_dir).panel(
        portfolio.selection_input_columns(settings)
    )
    return portfolio.score_universe(
        *portfolio.materialize_latest_cross_section(panel), settings
    ).select(*_SCORE_COLUMNS)


def sector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring symbols in each sector."""
    top_k_df = selection.sector_top_k(
        *_score_latest_universe(spark, data_dir), DEFAULT_SELECTION.sector_quota
    )
    return top_k_df.select(*_SCORE_COLUMNS, "sector_rank")


def unpicked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill candidates (symbols outside the sector quota), ranked by descending score."""
    candidates_df = selection.unpicked_candidates(
        *_score_latest_universe(spark, data_dir), DEFAULT_SELECTION.sector_quota
    )
    return candidates_df.select(*_SCORE_COLUMNS, "reserve_rank")


def top_n_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring symbols across all sectors."""
    return selection.top_n(
        *_score_latest_universe(spark, data_dir), DEFAULT_SELECTION.size
    ).select(*_SCORE_COLUMNS, "rank")


def top_n_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 symbols, prioritizing the top five per sector and backfilling from the rest."""
    return portfolio.choose_holdings(*_score_latest_universe(spark, data_dir)).select(
        *_SCORE_COLUMNS, "in_quota", "rank"
    )


def portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's weight under all three weighting methods."""
    scored_df, groups = _score_latest_universe(spark, data_dir)
    weighted_df = with_all_weights(
        portfolio.choose_holdings(scored_df, groups),
        groups,
        DEFAULT_SELECTION.weight_cap,
    )
    return weighted_df.select(
        "symbol",
        "inv_vol",
        "liq_scale",
        *(f"weight_{method}" for method in RAW_WEIGHTS),
    )


def score_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each holding's score into per-factor contributions."""
    return diagnostics.score_attribution(
        portfolio.choose_holdings(*_score_latest_universe(spark, data_dir))
    )


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the portfolio under 72 combinations of settings for sensitivity analysis."""
    sweep_df = portfolio.sweep_settings(
        *MarketData(spark, data_dir).market(), sizes=(10, 50, 200), quotas=(1, 5)
    )
    setting_columns = (
        "portfolio_size",
        "sector_quota",
        "use_index",
        "exclude_konex",
        "method",
    )
    return sweep_df.select(*setting_columns, "symbol", "score", "rank", "weight")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the output size and date range of each of the four pipeline stages."""
    data = MarketData(spark, data_dir)
    master_df = pin(data.master())
    panel = data.panel([*portfolio.selection_input_columns(), *PORTFOLIO_COLUMNS])
    holdings = portfolio.select_portfolio(
        *portfolio.materialize_latest_cross_section(panel)
    )
    n_panel_columns = len(build_unclipped_panel(data.bars(), master_df).columns)
    profiles = {
        "symbol_master": diagnostics.table_profile(master_df),
        "collect_daily": diagnostics.table_profile(
            data.collected_bars().select("run_date", *BAR_COLUMNS)
        ),
        "build_features": diagnostics.table_profile(panel, n_columns=n_panel_columns),
        "select_portfolio": diagnostics.table_profile(
            select_existing(holdings, PORTFOLIO_COLUMNS)
        ),
    }
    return union_labelled("stage", profiles)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sector and industry completeness in the latest cross-section."""
    columns = ["sector", "industry"]
    market_df = universe.latest_cross_section(
        MarketData(spark, data_dir).panel(columns)
    )
    return diagnostics.category_profile(market_df, columns)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the most frequent sectors, industries and markets before and after selection."""
    market_df, groups = MarketData(spark, data_dir).market()
    scored_df = pin(portfolio.score_universe(market_df, groups))
    return category_counts(
        market_df, groups, scored_df, portfolio.choose_holdings(scored_df, groups)
    )


def describe_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize liquidity, volatility, size and turnover for the holdings and the full panel."""
    panel = MarketData(spark, data_dir).panel(
        [*portfolio.selection_input_columns(), *SUMMARIZED_FACTORS]
    )
    holdings = portfolio.select_portfolio(
        *portfolio.materialize_latest_cross_section(panel)
    )
    summaries = {
        "selection": diagnostics.describe(holdings, SUMMARIZED_FACTORS, bounded=True),
        "panel": diagnostics.describe(panel, SUMMARIZED_FACTORS),
    }
    return union_labelled("scope", summaries)


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the holdings' exposure to each factor."""
    scored_df, groups = _score_latest_universe(spark, data_dir)
    scored_df = pin(scored_df)
    return diagnostics.exposure_summary(
        portfolio.choose_holdings(scored_df, groups), scored_df
    )
