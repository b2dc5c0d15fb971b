"""Tests for the backtest journal and report, risk model and trading inputs, using hand-computed cases."""

import json

import numpy as np
import pandas as pd
import pytest
from factorloom.models.risk import forecast_risk
from factorloom.operators.bars import clean_bars
from factorloom.operators.groups import Groups
from factorloom.plans.trading import trading_inputs
from factorloom.queries.market_data import Z_COLUMNS
from factorloom.research import backtest
from factorloom.sources.landing import RAW_BAR_SCHEMA
from factorloom.streaming.bars import MinuteBars
from tests import brute_force
from tests.landing import make_timestamp, make_raw_bar
from tests.tables import column, day, from_pandas, table

# A doubles and is sold, then halves after it is bought again. B has no valid price, and its initial weight is NULL.
HOLDINGS = [
    (30, "A", 0.5),
    (30, "B", None),
    (31, "B", 1.0),
    (32, "A", 1.0),
    (33, "A", 1.0),
]
CLOSES = [
    (28, "A", 100.0),
    (30, "A", 0.0),
    (31, "A", 200.0),
    (33, "A", 100.0),
    (34, "A", 1.0),
    (31, "B", None),
]


def make_dated_df(spark, value_col, rows):
    return table(
        spark,
        f"date date, symbol string, {value_col} double",
        *((day(offset), *rest) for offset, *rest in rows),
    )


def test_journal_tracks_entries_and_exits_and_profits_sum_to_net_return(spark):
    history = make_dated_df(spark, "weight", HOLDINGS)
    bars = make_dated_df(spark, "close", CLOSES)
    journal = (
        backtest.position_journal(history, bars, cost_rate=0.01)
        .orderBy("symbol", "entry_date")
        .collect()
    )
    assert [row[:-1] for row in journal] == [
        ("A", day(30), day(31), 1, 100, 200, 1, 1, 0),
        ("A", day(32), None, 2, 200, 100, -0.5, 0, -0.5),
        ("B", day(30), day(32), 2, *[None] * 5),
    ]
    assert journal[0].profit == pytest.approx(-0.005 + 0.995 * (0.5 - 0.01))
    final_growth = column(
        backtest.compute_net_returns(history, bars, 0.01), "net_growth", "date"
    )[-1]
    assert sum(row.profit for row in journal) == pytest.approx(final_growth - 1)


def test_report_compounds_each_period_independently(spark):
    history = make_dated_df(spark, "weight", HOLDINGS)
    bars = make_dated_df(spark, "close", CLOSES)
    universe = make_dated_df(
        spark,
        "score",
        [(offset, symbol, 0.0) for offset in range(30, 34) for symbol in "ABCD"],
    )
    report = {
        row.period: row
        for row in backtest.backtest_report(
            history, universe, bars, cost_rate=0
        ).collect()
    }
    assert sorted(report) == ["2024", "2024-01", "2024-02", "all"]
    assert report["2024-01"][1:] == (1, 0, 0, None, None, None, 0, 0.5)
    volatilities = [
        np.std(returns, ddof=1) * 252**0.5
        for returns in ([0.5, 0, -0.5], [0.25, 0, -0.375])
    ]
    assert report["2024-02"][1:] == pytest.approx(
        (3, -0.25, 1.25 * 0.875 - 1, *volatilities, 0, 0.5, 5 / 3 + 2)
    )


def test_risk_model_with_unfitted_dates_new_symbols_and_empty_portfolio(
    spark, any_group_size
):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        [
            (day(offset), f"S{n:02d}")
            for offset in range(95)
            for n in range(12 + offset // 20)
        ]
    )
    pdf = pdf.set_axis(["date", "symbol"], axis=1).assign(
        target_ret_1d=rng.normal(0, 0.02, len(pdf))
    )
    pdf[list(Z_COLUMNS)] = rng.normal(size=(len(pdf), len(Z_COLUMNS)))
    pdf.loc[rng.random(len(pdf)) < 0.1, "target_ret_1d"] = pdf.loc[::9, "z_per"] = (
        np.nan
    )
    holdings = pdf[(pdf.symbol < "S04") & (pdf.date != day(90))][
        ["date", "symbol"]
    ].assign(weight=0.25)
    panel = from_pandas(spark, pdf)
    actual = forecast_risk(
        panel, Groups.measure(panel, "date"), Z_COLUMNS, from_pandas(spark, holdings)
    )
    brute_force.check_risk_model(actual, pdf.fillna({"z_per": 0.0}), holdings)


def test_trading_inputs_join_minute_bars_to_latest_prior_date(spark):
    polls = [
        (0, 0, "5"),
        (2, 0, "10"),
        (2, 1, None),
        (2, 2, "7"),
        (3, 0, "4"),
        (9, 0, "6"),
    ]
    rows = [
        (
            *make_raw_bar(bar_id, "A", day(offset), 100 + offset)[:7],
            volume,
            "1",
            make_timestamp(day(offset), minute / 60),
        )
        for bar_id, (offset, minute, volume) in enumerate(polls)
    ]
    raw_df = table(spark, RAW_BAR_SCHEMA, *rows, *rows)
    history = make_dated_df(
        spark, "weight", [(0, "A", 0.4), (2, "A", 0.6), (3, "B", 1.0)]
    ).selectExpr("*", "1L AS rank")
    inputs = trading_inputs(
        MinuteBars.windows_of(raw_df), clean_bars(raw_df), history
    ).orderBy("minute_start")
    assert inputs.select(
        "volume", "portfolio_date", "weight", "indicator_date", "trend_share"
    ).collect() == [
        (5, None, None, None, None),
        (10, day(0), 0.4, day(0), 0),
        (None, day(0), 0.4, day(0), 0),
        (-3, day(0), 0.4, day(0), 0),
        (4, day(2), 0.6, day(2), 1),
        (6, day(3), None, day(3), 1),
    ]
