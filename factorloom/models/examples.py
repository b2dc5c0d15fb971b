"""Labeled examples for the return models, with a chronological train/test split."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.dates import date_literal
from factorloom.functions.numeric import double
from factorloom.models.moments import Moments, product_sums
from factorloom.operators.columns import with_sql
from factorloom.schema import BAR_KEY, LABEL

FEATURES = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "ret_60d",
    "momentum",
    "volatility_20d",
    "volume_mean_ratio",
    "value_traded",
)
EXAMPLE_COLUMNS = (*FEATURES, LABEL)
TRAIN_FRACTION = 0.75


class Forecast(NamedTuple):
    """Examples with a model's predictions, and its evaluation metrics."""

    rows: DataFrame
    metrics: dict[str, float]


@dataclass(frozen=True)
class Examples:
    """The panel rows that have every feature and a label.

    Attributes:
        rows: the examples. ``split`` is ``train`` for the earliest 75% of dates and ``test`` for the rest.
        daily_sums: ``product_sums`` per date, in date order, used to compute the moments of any period.
        origin: the offset subtracted before summing. It is the earliest example, so it belongs to every training
            set and is close to the data, and a feature that is constant in training sums to exactly 0.
    """

    rows: DataFrame
    daily_sums: dict[date, list[float]]
    origin: list[float]
    first_test_day: date

    @classmethod
    def from_panel(cls, panel: DataFrame) -> "Examples":
        examples_df = panel.select(*BAR_KEY, *EXAMPLE_COLUMNS).dropna()
        earliest = examples_df.orderBy("date", "symbol").first()
        origin = [earliest[name] if earliest else 0.0 for name in EXAMPLE_COLUMNS]
        shifts = {
            name: f"{name} - {double(offset)}"
            for name, offset in zip(EXAMPLE_COLUMNS, origin, strict=True)
        }
        sums_df = (
            with_sql(examples_df, shifts)
            .groupBy("date")
            .agg(expr(f"{product_sums(EXAMPLE_COLUMNS)} AS sums"))
        )
        daily_sums = dict(sorted(sums_df.collect()))
        first_test_day = [*daily_sums, date.max][int(len(daily_sums) * TRAIN_FRACTION)]
        split_expr = f"if(date < {date_literal(first_test_day)}, 'train', 'test')"
        return cls(
            with_sql(examples_df, {"split": split_expr}),
            daily_sums,
            origin,
            first_test_day,
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(f"date < {date_literal(self.first_test_day)}")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(f"date >= {date_literal(self.first_test_day)}")

    def unpredicted(self, **dtypes: str) -> Forecast:
        """Return an empty forecast with the given output column types, for when there is no training data."""
        return Forecast(
            with_sql(
                self.rows.limit(0),
                {name: f"{dtype}(NULL)" for name, dtype in dtypes.items()},
            ),
            {},
        )

    def moments_before(self, cutoff: date) -> Moments | None:
        """Return the feature and label moments over all dates before ``cutoff``, or None if there are none."""
        prior_sums = [sums for day, sums in self.daily_sums.items() if day < cutoff]
        return (
            Moments.from_sums(np.sum(prior_sums, axis=0), self.origin)
            if prior_sums
            else None
        )
