import numpy as np
import pandas as pd
import pytest

from factorloom.operators import ranking
from factorloom.operators.groups import GROUP_ROWS_SETTING, Groups
from factorloom.research.performance import rank_ic
from factorloom.schema import LABEL
from factorloom.scratch import pin
from factorloom.session import configured
from tests.tables import day, from_pandas


def test_large_date_groups_are_ranked_exactly_without_checkpointing_input_rows(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    n = 3000
    checkpoints = []
    numeric_cols = {
        "spread": rng.normal(size=n),
        "tied": rng.integers(0, 4, n),
        LABEL: np.where(rng.random(n) < 0.4, 0, rng.normal(size=n).round(2)),
    }
    cols_with_nans = {
        name: np.where(rng.random(n) < 0.2, np.nan, values)
        for name, values in numeric_cols.items()
    }
    panel = pd.DataFrame(
        {"symbol": range(n), "date": [day(i % 2) for i in range(n)], **cols_with_nans}
    )
    monkeypatch.setattr(
        ranking, "pin", lambda df: checkpoints.append(pin(df)) or checkpoints[-1]
    )
    with configured(spark, {GROUP_ROWS_SETTING: "100"}):
        actual = rank_ic(
            from_pandas(spark, panel), Groups(("date",)), ["spread", "tied"]
        ).collect()
    assert len(actual) == 4
    for row in actual:
        pairs = panel.loc[panel.date == row.date, [row.factor, LABEL]].dropna()
        assert (row.n, row.rank_ic) == (
            len(pairs),
            pytest.approx(pairs.rank().corr().iloc[0, 1], abs=1e-12),
        )
    assert max(df.count() for df in checkpoints) < n / 10
