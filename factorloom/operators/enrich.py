"""Enrich bars with attributes from the symbol master.

The master grows with the market, so these joins have no broadcast hint. Bars that come from the
factor windows are already partitioned by symbol, in which case only the master is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numeric import double, safe_divide
from factorloom.operators.columns import existing_columns, select_existing, with_sql
from factorloom.operators.histories import copartition_with_bars
from factorloom.schema import MASTER_ATTRIBUTES


def with_master(bars: DataFrame, master: DataFrame | None) -> DataFrame:
    """Left-join bars to the master, which has one row per symbol. Unlisted symbols get NULL attributes."""
    if master is not None:
        bars = bars.join(
            copartition_with_bars(
                select_existing(master, ["symbol", *MASTER_ATTRIBUTES]), bars
            ),
            "symbol",
            "left",
        )
    return with_size_factors(bars)


def with_master_as_of(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each bar to the latest master row known on its date, adding that row's ``master_date``."""
    master_versions = copartition_with_bars(snapshots, bars).selectExpr(
        "symbol AS _listed",
        "lead(run_date) OVER (PARTITION BY symbol ORDER BY run_date) AS _superseded",
        "run_date AS master_date",
        *existing_columns(snapshots, MASTER_ATTRIBUTES),
    )
    join_condition = "symbol = _listed AND date >= master_date AND (_superseded IS NULL OR date < _superseded)"
    return with_size_factors(
        bars.join(master_versions, expr(join_condition), "left").drop(
            "_listed", "_superseded"
        )
    )


def with_size_factors(panel: DataFrame) -> DataFrame:
    """Add ``log_mcap`` and ``turnover``. Both are NULL in every row if ``market_cap`` is absent."""
    market_cap = "market_cap" if "market_cap" in panel.columns else double(None)
    return with_sql(
        panel,
        {
            "log_mcap": f"log1p({market_cap})",
            "turnover": safe_divide("value", market_cap),
        },
    )


def sector_activity(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Return daily trading totals per sector. Unlisted symbols and those without a sector are grouped under NULL."""
    sectors = master.selectExpr(
        "symbol", "sector" if "sector" in master.columns else "string(NULL) AS sector"
    )
    aggregates = (
        "count(*) AS n_symbols",
        "sum(volume) AS total_volume",
        "sum(value) AS total_value",
    )
    return (
        bars.join(sectors, "symbol", "left")
        .groupBy("date", "sector")
        .agg(*map(expr, aggregates))
    )
