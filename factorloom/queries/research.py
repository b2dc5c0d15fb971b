"""Backtests of the portfolio selection over all historical dates, and analyses of its factors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs import Report
from factorloom.jobs.studies import Studies
from factorloom.operators import universe, weights
from factorloom.operators.factors import add_factors
from factorloom.operators.groups import Groups
from factorloom.plans import portfolio
from factorloom.plans.features import point_in_time_panel
from factorloom.queries.market_data import Z_COLUMNS, MarketData
from factorloom.research import (
    backtest,
    comovement,
    neighbors,
    neutralize,
    performance,
    redundancy,
    risk_parity,
)
from factorloom.schema import BAR_KEY, CLIPPED_COLUMNS, LABEL
from factorloom.scratch import materialize, create_scratch_dir, pin
from factorloom.settings import DEFAULT_SCORE_CONFIG

_CAPS_IN_BASIS_POINTS = (500, 250)


def _build_scored_history(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, Groups]:
    panel, date_groups = MarketData(spark, data_dir).history(
        [*portfolio.selection_input_columns(), *extra_columns]
    )
    return portfolio.score_universe(panel, date_groups), date_groups


def _run_and_read_study(
    spark: SparkSession, data_dir: str, job: Callable[[Studies], Report]
) -> DataFrame:
    studies = Studies(spark, data_dir, create_scratch_dir(spark, "warehouse"))
    job(studies)
    return studies.warehouse.study(job.__name__).read()


def universe_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the screening thresholds and the symbol count after each screen, per date."""
    return universe.universe_funnel(
        *MarketData(spark, data_dir).history(universe.SCREEN_COLUMNS)
    )


def daily_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide z-scores of the six scoring factors for each date."""
    return (
        MarketData(spark, data_dir)
        .standardized_history()
        .select("date", "symbol", *Z_COLUMNS)
    )


def daily_impute_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighting inputs (inverse volatility and liquidity scale) for every symbol and date."""
    factors = add_factors(MarketData(spark, data_dir).bars())
    df = materialize(factors.select(*BAR_KEY, "volatility_60d", "value_traded"))
    date_groups = Groups.measure(df, "date")
    weight_inputs = weights.with_liquidity_scale(
        weights.with_inverse_volatility(df, date_groups), date_groups
    )
    return weight_inputs.select("date", "symbol", "inv_vol", "imputed", "liq_scale")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screened, scored and ranked universe for each historical date."""
    scored, date_groups = _build_scored_history(spark, data_dir)
    return performance.with_score_rank(
        scored.select("date", "symbol", "sector_key", "score"), date_groups
    )


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 holdings with their ranks and weights for each historical date."""
    holdings = portfolio.build_portfolio(*_build_scored_history(spark, data_dir))
    return holdings.select("date", "symbol", "sector_key", "score", "rank", "weight")


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries, exits and weight changes between consecutive portfolios."""
    return performance.rebalance_trades(portfolio_history(spark, data_dir))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio turnover between consecutive dates."""
    return performance.portfolio_turnover(portfolio_history(spark, data_dir))


def portfolio_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-bar portfolio and universe returns per date, and the portfolio's cumulative growth."""
    scored, date_groups = _build_scored_history(spark, data_dir, LABEL)
    scored = pin(
        scored.select(
            *BAR_KEY, "sector_key", "score", "volatility_60d", "value_traded", LABEL
        )
    )
    return performance.forward_returns(
        portfolio.build_portfolio(scored, date_groups), scored
    )


def portfolio_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest net returns, accounting for weight drift and transaction costs of 10 basis points."""
    return backtest.compute_net_returns(
        portfolio_history(spark, data_dir), MarketData(spark, data_dir).bars(), 0.001
    )


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backtest return, risk and drawdown against the universe benchmark by month, by year and overall."""
    return _run_and_read_study(spark, data_dir, Studies.backtest_report)


def position_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each backtested position with its entry, exit, return and profit after costs."""
    return _run_and_read_study(spark, data_dir, Studies.position_journal)


def factor_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast symbol risk, portfolio risk and each symbol's risk contribution per date."""
    return _run_and_read_study(spark, data_dir, Studies.factor_risk_model)


def trading_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute bar to the latest portfolio rank, technical indicators and market breadth before its date."""
    return _run_and_read_study(spark, data_dir, Studies.trading_inputs)


def score_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-bar return by score quintile of each date's universe."""
    return performance.quintile_returns(*_build_scored_history(spark, data_dir, LABEL))


def factor_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring factor's market-wide rank correlation with next-bar returns (rank IC) per date."""
    panel, date_groups = MarketData(spark, data_dir).history(
        [*DEFAULT_SCORE_CONFIG.columns, LABEL]
    )
    return performance.rank_ic(panel, date_groups, DEFAULT_SCORE_CONFIG.columns)


def sector_index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily capitalization-weighted index for each sector."""
    panel, _ = MarketData(spark, data_dir).history(["sector", "market_cap", "ret_1d"])
    return performance.sector_indexes(panel)


def weight_cap_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's holdings under strict weight caps of 5% and 2.5%."""
    holdings = portfolio.build_portfolio(*_build_scored_history(spark, data_dir))
    holdings_by_cap = holdings.selectExpr(
        "*", f"explode(array{_CAPS_IN_BASIS_POINTS}) AS cap_bp"
    )
    capped = weights.with_strictly_capped_weight(
        holdings_by_cap,
        Groups.bounded("date", "cap_bp"),
        weights.RAW_WEIGHTS["inv_vol_liq"],
        "cap_bp / 10000",
    )
    return capped.selectExpr("date", "bigint(cap_bp) AS cap_bp", "symbol", "weight")


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each date's holdings for equal risk contribution."""
    market_data = MarketData(spark, data_dir)
    bars = materialize(market_data.bars())
    panel, date_groups = point_in_time_panel(
        bars, market_data.masters(), columns=portfolio.selection_input_columns()
    )
    holdings = portfolio.select_portfolio(panel, date_groups)
    return risk_parity.risk_parity_weights(pin(holdings.select(*BAR_KEY)), bars)


def neutralized_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual 60-bar return per date after jointly removing industry and market effects."""
    panel, _ = MarketData(spark, data_dir).history(["industry", "market", "ret_60d"])
    return neutralize.with_residual(panel, "ret_60d").select(
        "date", "symbol", "ret_60d", "residual"
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the clipped factors over the whole panel to identify redundant ones."""
    return redundancy.factor_correlations(
        MarketData(spark, data_dir).panel(CLIPPED_COLUMNS), CLIPPED_COLUMNS
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each holding, find the five symbols in the whole market with the highest return correlation."""
    panel = MarketData(spark, data_dir).panel(
        [*portfolio.selection_input_columns(), "ret_1d"]
    )
    return comovement.correlated_peers(
        panel,
        portfolio.select_portfolio(*portfolio.materialize_latest_cross_section(panel)),
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns within each industry to reveal concentration risk."""
    return comovement.comovement_groups(
        MarketData(spark, data_dir).panel(["industry", "ret_1d"])
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by factor profile on the latest date."""
    return neighbors.find_similar_symbols(MarketData(spark, data_dir).factor_profiles())
