import numpy as np
import pandas as pd
import pytest

from factorloom.operators.groups import Groups
from factorloom.operators.quantiles import (
    UNBOUNDED_BRACKET,
    bracketed_quantiles,
    column_quantiles,
    with_quantile,
)
from factorloom.operators.scaling import winsor_bounds, winsorize, winsorize_within
from tests.tables import column, from_pandas, table, to_pandas

PROBABILITIES = [0, 0.01, 0.2, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def awkward():
    rng, n = np.random.default_rng(0), 600
    return pd.DataFrame(
        {
            "row": range(n),
            "bucket": rng.choice(np.array(["hot", "hot", "cold", None]), n),
            "both_signs": np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n)),
            "mostly_zero": np.where(rng.random(n) < 0.6, 0.0, rng.normal(size=n)),
            "crowded": 20 + rng.random(n) * 1e-9,
            "any_magnitude": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
            "constant": 7.0,
        }
    )


def test_global_quantiles_are_exact(spark, awkward, any_group_size):
    columns = list(awkward.columns[2:])
    actual = column_quantiles(from_pandas(spark, awkward), columns, PROBABILITIES)
    for name in columns:
        assert actual[name].n == awkward[name].count()
        np.testing.assert_allclose(
            actual[name].values, awkward[name].quantile(PROBABILITIES), rtol=1e-12
        )


def test_bracketed_quantiles_are_exact(spark, awkward):
    columns = list(awkward.columns[2:])
    df = from_pandas(spark, awkward)
    expected = [
        value
        for result in column_quantiles(df, columns, PROBABILITIES).values()
        for value in result.values
    ]
    narrow_brackets = {
        name: [
            tuple(awkward[name].quantile([max(p - 0.02, 0), min(p + 0.02, 1)]))
            for p in PROBABILITIES
        ]
        for name in columns
    }
    for brackets in (
        narrow_brackets,
        dict.fromkeys(columns, [UNBOUNDED_BRACKET] * len(PROBABILITIES)),
    ):
        assert (
            list(bracketed_quantiles(df, brackets, PROBABILITIES).first()) == expected
        )


@pytest.mark.parametrize(
    ("bracket", "medians"),
    [((2, 3), [2.5]), ((1, 2.9), []), ((2.1, 4), []), ((2.4, 2.6), [])],
)
def test_quantile_requires_both_interpolation_points_in_bracket(
    spark, bracket, medians
):
    df = table(spark, "x double", (1.0,), (2.0,), (3.0,), (4.0,), (None,))
    assert [
        row[0] for row in bracketed_quantiles(df, {"x": [bracket]}, [0.5]).collect()
    ] == medians


def test_clipping_within_groups_is_exact(spark, awkward, any_group_size):
    columns = ["both_signs", "mostly_zero"]
    df = from_pandas(spark, awkward)
    clipped = to_pandas(
        winsorize_within(df, Groups.measure(df, "bucket"), columns, 0.1), "row"
    )
    expected = awkward.groupby("bucket", dropna=False)[columns].transform(
        lambda x: x.clip(*x.quantile([0.1, 0.9]))
    )
    assert list(clipped.columns) == list(awkward.columns)
    np.testing.assert_allclose(clipped[columns], expected, rtol=1e-12)


def test_all_null_group_keeps_its_rows(spark, any_group_size):
    df = table(
        spark,
        "symbol int, bucket int, x double",
        *((n, n % 2, n if n % 2 else None) for n in range(12))
    )
    result = with_quantile(df, Groups.measure(df, "bucket"), "x", 0.5, "middle")
    assert column(result, "middle") == [None, 6.0] * 6


def test_winsorizing_interpolates_and_keeps_nulls(spark):
    df = table(spark, "symbol int, x double", *enumerate([1, 2, 3, 4, 100, None]))
    assert column(winsorize(df, ["x", "absent"], 0.01), "x") == pytest.approx(
        [1.04, 2, 3, 4, 96.16, None]
    )


def test_all_null_column_has_null_bounds(spark):
    bounds = winsor_bounds(
        table(spark, "x double, y double", (None, 5.0)), ["x", "y"], 0.01
    )
    assert sorted(map(tuple, bounds.collect())) == [
        ("x", 0, None, None),
        ("y", 1, 5.0, 5.0),
    ]
