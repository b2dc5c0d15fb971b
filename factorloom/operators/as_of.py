"""As-of join against a daily table, using a single sort instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.operators.columns import union_batches


def join_as_of(
    df: DataFrame, daily_df: DataFrame, keys: Sequence[str], same_day: bool = False
) -> DataFrame:
    """Left join each row to the latest ``daily_df`` row with the same ``keys`` and an earlier ``date``.

    With ``same_day``, equal dates also match. All joined values come from that single row, regardless of its age,
    and are NULL if there is no match. Both tables must have only a few rows per key and day, so that each window
    partition stays about as small as the calendar.
    """
    value_columns = [name for name in daily_df.columns if name not in (*keys, "date")]
    lookup_df = daily_df.selectExpr(
        *keys, "date", f"struct({', '.join(value_columns)}) AS _known"
    )
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"date, _known IS {'' if same_day else 'NOT'} NULL"
    latest_expr = f"last(_known, true) OVER ({partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS _latest"
    filled_df = union_batches(df, lookup_df).selectExpr("*", latest_expr)
    return filled_df.filter("_known IS NULL").select(*df.columns, "_latest.*")
