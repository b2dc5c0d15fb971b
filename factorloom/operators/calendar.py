"""Calendars built from a table's distinct dates. There are only a few hundred per year, regardless of table size."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.operators.groups import broadcast_if_small
from factorloom.scratch import create_small_df


def collect_distinct_days(df: DataFrame, column: str = "date") -> list[date]:
    """Collect the distinct non-NULL values of a date column in ascending order."""
    return sorted(row[0] for row in df.select(column).distinct().dropna().collect())


def build_calendar(df: DataFrame, column: str = "date") -> DataFrame:
    """Build a lookup table with ``day_no``, ``previous_day`` and ``next_day`` for each distinct date."""
    days = collect_distinct_days(df, column)
    rows = zip(days, range(len(days)), [None, *days], [*days[1:], None], strict=False)
    schema = f"{column} date, day_no bigint, previous_day date, next_day date"
    return broadcast_if_small(create_small_df(df.sparkSession, rows, schema), len(days))
