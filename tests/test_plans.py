"""Tests for the physical plan properties required to scale on a large cluster."""

import re

import pytest

from factorloom.operators import candles
from factorloom.operators.factors import with_factors
from factorloom.operators.groups import Groups
from factorloom.operators.scaling import with_zscores
from factorloom.operators.selection import sector_top_k, top_n_with_backfill
from factorloom.plans.features import build_unclipped_panel
from factorloom.queries.market_data import MarketData
from factorloom.schema import TREND_FACTORS
from factorloom.session import configured
from factorloom.sources.files import Location
from factorloom.stores.versioned import KeyedTable


@pytest.fixture
def data(spark, data_root):
    return MarketData(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}$", plan_text, re.MULTILINE))


def test_all_factors_share_one_shuffle_after_cleaning(data, plan):
    cleaning_plan = plan(data.bars())
    full_plan = plan(with_factors(data.bars()))
    assert re.search(r"row_number\(\), 1, Partial", cleaning_plan)
    assert count_operators(full_plan, "Exchange") == 2
    assert (
        count_operators(full_plan, "Window") - count_operators(cleaning_plan, "Window")
        == 6
    )
    assert (
        count_operators(full_plan, "Sort") - count_operators(cleaning_plan, "Sort") == 2
    )
    non_trend_plan = plan(with_factors(data.bars()).drop(*TREND_FACTORS))
    assert (
        count_operators(non_trend_plan, "Sort") - count_operators(cleaning_plan, "Sort")
        == 1
    )
    assert (
        count_operators(non_trend_plan, "Window")
        - count_operators(cleaning_plan, "Window")
        == 4
    )
    assert "Python" not in full_plan


def test_selecting_one_factor_prunes_unused_columns(data, plan):
    plan_text = plan(with_factors(data.bars()).select("ret_5d"))
    assert (
        "struct<bar_id:bigint,symbol:string,date:string,close:string,fetched_at:timestamp>"
        in plan_text
    )
    assert "var_pop" not in plan_text


def test_large_master_join_does_not_reshuffle_bars(spark, data, plan):
    master = data.listings().selectExpr("code AS symbol", "sector")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(build_unclipped_panel(data.bars(), master))
    assert "Broadcast" not in plan_text
    assert count_operators(plan_text, "Exchange") == 3


def test_payloads_are_parsed_once_with_run_date_filter_pushdown(data, plan):
    responses = data.responses(data.latest_run_date())
    plan_text = plan(
        candles.filter_to_lookback(
            candles.decode_candles(candles.classify_responses(responses))
        )
    )
    assert plan_text.count("from_json(") == 1
    assert "EqualTo(run_date," in plan_text
    assert count_operators(plan_text, "Exchange") == 0


def test_large_groups_avoid_full_group_windows(data, plan):
    df = data.bars().selectExpr("*", "close AS score", "left(symbol, 1) AS sector_key")
    date_groups = Groups(("date",))
    assert "windowspecdefinition(date" not in plan(
        with_zscores(df, date_groups, ["close"])
    )
    assert re.search(
        r"row_number\(\), 5, Partial", plan(sector_top_k(df, date_groups, 5))
    )


def test_backfill_limits_large_universe_before_any_shuffle(data, plan):
    df = data.bars().selectExpr("*", "close AS score", "left(symbol, 1) AS sector_key")
    plan_text = plan(top_n_with_backfill(df, Groups(("date",)), 50, 5))
    assert "rangepartitioning" not in plan_text and "ExistingRDD" not in plan_text
    assert len(re.findall(r"row_number\(\), 50, Partial", plan_text)) >= 2


def test_payloads_are_shuffled_once_with_large_master(spark, data, plan):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            candles.get_latest_listed_responses(
                data.latest_responses(), data.master(flagged=False)
            )
        )
    assert len(re.findall(r"\) Exchange\nInput .*payload", plan_text)) == 1


def test_hot_symbol_versions_are_deduplicated_on_composite_key(spark, tmp_path, plan):
    minute_table = KeyedTable(Location(spark, str(tmp_path)), "0", ["symbol", "minute"])
    for _ in range(2):
        minute_table.upsert(
            spark.range(3).selectExpr("'hot' AS symbol", "id AS minute")
        )
    plan_text = re.sub(r"#\d+L?", "", plan(minute_table.read()))
    assert re.findall(r"hashpartitioning\((\D*), \d+\)", plan_text) == [
        "symbol, minute"
    ]
