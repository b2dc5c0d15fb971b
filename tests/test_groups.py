import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from factorloom.operators.components import connected_components
from factorloom.operators.groups import Groups, with_group_stats
from factorloom.operators.ranking import (
    top_n_per_group,
    with_average_rank,
    with_row_number,
)
from factorloom.operators.scaling import with_zscores
from factorloom.session import configured
from tests.tables import column, from_pandas, table, to_pandas


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a hot key on a third of the rows, some NULL keys, and a third of the values tied."""
    rng, n = np.random.default_rng(1), 300
    keys = np.array(["hot"] * 15 + [None] * 5 + [f"key {i}" for i in range(25)])
    values = np.where(rng.random(n) < 1 / 3, 0.0, rng.normal(size=n).round(1))
    return pd.DataFrame(
        {"symbol": range(n), "bucket": rng.choice(keys, n), "x": values}
    )


def test_measure_distinguishes_small_and_large_groups(spark, skewed, large_groups):
    df = from_pandas(spark, skewed)
    assert not Groups.measure(df, "bucket").small
    assert Groups.measure(df, "symbol").small


def test_group_stats_are_added_to_every_row(spark, skewed, any_group_size):
    df = from_pandas(spark, skewed)
    result = to_pandas(
        with_group_stats(df, Groups.measure(df, "bucket"), {"mean": "avg(x)"}), "symbol"
    )
    assert list(result.columns) == [*skewed.columns, "mean"]
    np.testing.assert_allclose(
        result["mean"],
        skewed.groupby("bucket", dropna=False).x.transform("mean"),
        atol=1e-12,
    )


def test_row_numbers_and_average_ranks(spark, skewed, any_group_size):
    df = from_pandas(spark, skewed)
    groups = Groups.measure(df, "bucket")
    numbered = with_row_number(df, groups, [desc("x"), "symbol"], "place")
    result = to_pandas(with_average_rank(numbered, groups, "x", "rank"), "symbol")
    by_bucket = skewed.groupby("bucket", dropna=False).x
    assert (
        result["place"].tolist()
        == by_bucket.rank(method="first", ascending=False).tolist()
    )
    assert result["rank"].tolist() == by_bucket.rank().tolist()


def test_top_n_matches_with_and_without_limit_pushdown(spark, skewed, large_groups):
    def get_top_three():
        return to_pandas(
            top_n_per_group(
                from_pandas(spark, skewed), Groups(("bucket",)), ["x", "symbol"], 3, "n"
            ),
            "symbol",
        )

    pushed_down = get_top_three()
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        pd.testing.assert_frame_equal(get_top_three(), pushed_down)
    expected = (
        skewed.sort_values(["x", "symbol"]).groupby("bucket", dropna=False).head(3)
    )
    assert pushed_down.symbol.tolist() == sorted(expected.symbol)


def test_zscores(spark, any_group_size):
    values = [("spread", x) for x in (1, 2, 3, None)] + [
        ("flat", x) for x in (0.1, 0.1, 0.1, 0.1, 0.1, None)
    ]
    df = table(
        spark,
        "symbol int, bucket string, x double",
        *((n, *row) for n, row in enumerate(values)),
    )
    scores = column(with_zscores(df, Groups.measure(df, "bucket"), ["x"]), "z_x")
    assert scores == pytest.approx([-1.224745, 0, 1.224745, None, 0, 0, 0, 0, 0, 0])


def test_connected_components_of_permuted_path_and_star_graphs(spark, any_group_size):
    chain = np.random.default_rng(2).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((120, leaf) for leaf in range(100, 120)),
        (7, 7),
        (200, 200),
    ]
    roots = dict(connected_components(table(spark, "a int, b int", *edges)).collect())
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(101, 121), 100)


def test_connected_components_with_high_degree_vertex(spark, large_groups):
    edges = [(20, leaf) for leaf in range(20)]
    assert dict(
        connected_components(table(spark, "a int, b int", *edges)).collect()
    ) == dict.fromkeys(range(1, 21), 0)
