import numpy as np
import pandas as pd
import pytest

from factorloom.operators import diagnostics, selection, universe, weights
from factorloom.operators.columns import MissingColumnsError
from factorloom.operators.groups import Groups
from factorloom.operators.scoring import with_score, with_sector_key
from factorloom.plans.portfolio import select_portfolio
from factorloom.settings import DEFAULT_SCORE_CONFIG, SelectionSettings
from tests.tables import assert_same_rows, column, day, from_pandas, table

DATE_GROUPS = Groups.bounded("date")


def market(spark, **columns):
    """Build a single-date DataFrame from the given columns, with symbols a, b, c and so on."""
    sql_types = {str: "string", bool: "boolean"}
    fields = (
        f"{name} {sql_types.get(type(values[0]), 'double')}"
        for name, values in columns.items()
    )
    rows = (
        (day(0), chr(ord("a") + n), *row)
        for n, row in enumerate(zip(*columns.values(), strict=True))
    )
    return table(spark, ", ".join(["date date", "symbol string", *fields]), *rows)


def get_investable_symbols(df, **settings):
    return "".join(
        column(
            universe.investable_universe(
                df, DATE_GROUPS, SelectionSettings(size=3, **settings)
            ),
            "symbol",
        )
    )


def test_cross_section_excludes_symbols_without_bar_on_latest_date(spark):
    panel = table(spark, "symbol string, date date", ("a", day(0)), ("b", day(1)))
    assert column(universe.latest_cross_section(panel), "symbol") == ["b"]
    assert column(universe.latest_cross_section(panel, day(0)), "symbol") == ["a"]
    assert universe.latest_cross_section(panel.limit(0)).isEmpty()


def test_index_filter_requires_enough_constituents(spark):
    assert (
        get_investable_symbols(
            market(spark, is_kospi200=[True, True, None, False, False])
        )
        == "abcde"
    )
    df = market(
        spark,
        is_kospi200=[True, True, None, None, False],
        is_kosdaq150=[False, True, True, None, False],
    )
    assert get_investable_symbols(df) == "abc"
    assert get_investable_symbols(df, use_index=False) == "abcde"


def test_quantile_filters_apply_only_when_universe_exceeds_portfolio_size(spark):
    assert get_investable_symbols(market(spark, market_cap=[1, 2, None])) == "abc"
    assert (
        get_investable_symbols(
            market(spark, market_cap=[1, 2, 3, 4], value_traded=[4, 3, 2, 1])
        )
        == "cd"
    )
    assert (
        get_investable_symbols(market(spark, value_traded=[1, 2, 2, 3, 4, 5, None]))
        == "bcdef"
    )
    assert get_investable_symbols(market(spark, market_cap=[None] * 4)) == ""


def test_konex_exclusion_requires_exact_match(spark):
    df = market(spark, market=["KOSPI", "KONEX", None, "konex", "KONEX "])
    assert get_investable_symbols(df) == "acde"
    assert get_investable_symbols(df, exclude_konex=False) == "abcde"


def test_sector_key_uses_single_source_column(spark):
    def get_sector_keys(df):
        return column(with_sector_key(df, DATE_GROUPS), "sector_key")

    df = market(
        spark,
        sector=["IT ", None, "\u3000"],
        industry=["x", "y", "z"],
        market=["M", "M", None],
    )
    assert get_sector_keys(df) == ["IT ", "b", "c"]
    assert get_sector_keys(df.where("symbol = 'b'")) == ["y"]
    assert get_sector_keys(df.drop("sector", "industry")) == ["M", "M", "c"]
    assert get_sector_keys(df.select("date", "symbol")) == ["a", "b", "c"]


def test_score_renormalizes_weights_for_missing_but_not_all_null_columns(spark):
    core_factors = dict.fromkeys(DEFAULT_SCORE_CONFIG.core, [2, 1])
    df = market(
        spark, sector=["IT", "IT"], **core_factors, per=[None, None], pbr=[None, None]
    )
    assert column(with_score(df, DATE_GROUPS), "score") == pytest.approx([0.4, -0.4])
    assert column(
        with_score(df.drop("per", "pbr"), DATE_GROUPS), "score"
    ) == pytest.approx([4 / 9, -4 / 9])
    with pytest.raises(MissingColumnsError, match="found value_traded, log_mcap"):
        with_score(df.drop("ret_60d", "volatility_20d"), DATE_GROUPS)


def test_sector_quota_is_soft_limit_and_cap_is_hard_limit(spark):
    scored_df = market(spark, sector=["A", "A", "A", "B"], score=[5, 4, 3, 1])
    selected_df = selection.top_n_with_backfill(scored_df, DATE_GROUPS, size=3, quota=1)
    assert column(selected_df, "symbol", "rank") == ["a", "b", "d"]
    assert column(
        selection.unpicked_candidates(scored_df, DATE_GROUPS, quota=1),
        "symbol",
        "reserve_rank",
    ) == ["b", "c"]
    capped_df = selection.cap_per_sector(selected_df, DATE_GROUPS, 1)
    assert dict(capped_df.select("symbol", "rank").collect()) == {"a": 1, "d": 2}


def test_top_n_breaks_near_ties_by_symbol_and_strict_mode_requires_enough_rows(spark):
    scored_df = market(spark, score=[1, 1 + 1e-12, 1 + 1e-6])
    assert column(selection.top_n(scored_df, DATE_GROUPS, 5), "symbol", "rank") == [
        "c",
        "a",
        "b",
    ]
    with pytest.raises(ValueError, match="Only 3"):
        selection.top_n(scored_df, DATE_GROUPS, 5, strict=True)


@pytest.mark.parametrize(
    ("method", "cap", "expected"),
    [
        ("equal", 0.1, [1 / 4] * 4),
        ("no such method", 0.1, [1 / 4] * 4),
        ("inv_vol", None, [4 / 9, 2 / 9, 1 / 9, 2 / 9]),
        ("inv_vol_liq", 0, [1 / 3, 1 / 4, 1 / 6, 1 / 4]),
        ("inv_vol_liq", 0.3, [0.310345, 0.258621, 0.172414, 0.258621]),
    ],
)
def test_weights(spark, method, cap, expected):
    holdings = market(
        spark, volatility_20d=[0.01, 0.02, 0.04, 0], value_traded=[10, 20, 30, 20]
    )
    assert column(
        weights.with_weight(holdings, DATE_GROUPS, method, cap), "weight"
    ) == pytest.approx(expected, abs=1e-6)


def test_null_inputs_produce_null_weights_and_missing_columns_raise(spark):
    holdings = market(
        spark,
        volatility_60d=[1, 1, 1],
        volatility_20d=[1, 2, 3],
        value_traded=[10, 20, None],
    )
    assert column(
        weights.with_weight(holdings, DATE_GROUPS, "inv_vol_liq"), "weight"
    ) == pytest.approx([1 / 3, 2 / 3, None])
    no_volatility_df = market(spark, volatility_60d=[None, 0])
    assert column(
        weights.with_weight(no_volatility_df, DATE_GROUPS, "inv_vol"), "weight"
    ) == [None, None]
    with pytest.raises(MissingColumnsError, match="value_traded"):
        weights.with_weight(holdings.drop("value_traded"), DATE_GROUPS, "inv_vol_liq")
    with pytest.raises(MissingColumnsError, match="volatility"):
        weights.with_weight(holdings.select("date", "symbol"), DATE_GROUPS, "inv_vol")


def test_strict_weight_cap_is_enforced_when_feasible(spark):
    def get_capped_weights(cap):
        holdings = market(spark, raw=[100, 10, 2, 1, None])
        return column(
            weights.with_strictly_capped_weight(holdings, DATE_GROUPS, "raw", cap),
            "weight",
        )

    assert get_capped_weights("0.35D") == pytest.approx([0.35, 0.35, 0.2, 0.1, None])
    assert get_capped_weights("0.2D") == pytest.approx([0.25, 0.25, 0.25, 0.25, None])


def test_exposures_are_relative_to_universe(spark):
    universe_df = market(
        spark,
        ret_60d=[1, 2, 3],
        volatility_20d=[1, 2, 3],
        per=[5, 5, 5],
        pbr=[1, 2, None],
    )
    exposures = diagnostics.exposure_summary(
        universe_df.where("symbol = 'c'"), universe_df
    )
    assert column(exposures, "factor", "factor") == [
        "lvol",
        "mom",
        "val_pbr",
        "val_per",
    ]
    assert column(exposures, "mean_z_universe", "factor") == pytest.approx(
        [-1.224745, 1.224745, None, 0]
    )


def test_large_and_small_group_paths_select_same_portfolios(spark, large_groups):
    rng, n = np.random.default_rng(6), 400
    numeric_cols = ["market_cap", "volatility_60d", *DEFAULT_SCORE_CONFIG.columns]
    pdf = pd.DataFrame(
        {
            name: np.where(rng.random(n) < 0.05, np.nan, rng.random(n))
            for name in numeric_cols
        }
    )
    pdf = pdf.assign(
        date=[day(i % 2) for i in range(n)],
        symbol=[f"{i // 2:06d}" for i in range(n)],
        sector=rng.choice(np.array(["hot", "hot", "hot", "cold", " ", None]), n),
        market=rng.choice(["KOSPI", "KOSDAQ", "KONEX"], n),
        is_kospi200=rng.random(n) < 0.8,
    )
    df = from_pandas(spark, pdf)
    settings = SelectionSettings(size=25, sector_quota=2)
    measured_groups = Groups.measure(df, "date")
    assert not measured_groups.small
    assert_same_rows(
        select_portfolio(df, measured_groups, settings),
        select_portfolio(df, DATE_GROUPS, settings),
    )
