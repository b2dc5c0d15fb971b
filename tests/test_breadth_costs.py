import re

from factorloom.operators import indicators
from factorloom.operators.bars import clean_histories
from tests.costs import get_plan, count_shuffles, make_parquet_bars


def test_market_breadth_sorts_twice_and_shuffles_bars_once(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        indicators, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    indicators.market_breadth(
        clean_histories(make_parquet_bars(spark, tmp_path / "bars", 3, 5))
    )
    assert len(re.findall(r"\) Sort\n", get_plan(materialized_dfs[0]))) == 2
    assert count_shuffles(materialized_dfs[0], "close") == 1
