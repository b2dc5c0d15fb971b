"""Row numbering, ranking and top-N selection for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorloom.operators.columns import with_sql
from factorloom.operators.groups import (
    Groups,
    broadcast_if_small,
    join_null_safe,
    max_group_rows,
)
from factorloom.scratch import pin

Order = Sequence[Column | str]

_SAMPLES_PER_RANGE = 32
_ROWS_PER_RANKING_TASK = 1_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order.

    Spark applies the limit before and after the shuffle, so each map task emits only one row per
    key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n_per_group(
    df: DataFrame, groups: Groups, order: Order, limit: int | str, name: str
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1 in column ``name``.

    ``limit`` is an integer or a column name. Spark pushes a small constant limit below the
    shuffle, which makes a window safe for groups of any size.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if isinstance(limit, int) and limit <= pushdown_threshold:
        numbered = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*groups.keys).orderBy(*order))
        )
        return with_sql(
            numbered.filter(f"{name} <= {limit}"), {name: f"bigint({name})"}
        )
    return with_row_number(df, groups, order, name).filter(f"{name} <= {limit}")


def with_row_number(
    df: DataFrame, groups: Groups, order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``. The ordering must have no ties.

    Large groups are range-partitioned and sorted. Rows are numbered within each partition, then
    offset by the group's row count in the preceding partitions.
    """
    if groups.small:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*groups.keys).orderBy(*order))
            .cast("long"),
        )
    ordered = df.repartitionByRange(*groups.keys, *order).sortWithinPartitions(
        *groups.keys, *order
    )
    indexed = pin(
        with_sql(
            ordered,
            {
                "_slice": "spark_partition_id()",
                "_serial": "monotonically_increasing_id()",
            },
        )
    )
    partition_keys = [*groups.keys, "_slice"]
    stats = indexed.groupBy(*partition_keys).agg(
        expr("count(*) AS _rows"), expr("max(_serial) AS _last")
    )
    offsets = stats.selectExpr(
        *partition_keys,
        f"sum(_rows) OVER ({groups.partition_clause} ORDER BY _slice) - _last AS _shift",
    )
    numbered = with_sql(
        join_null_safe(indexed, offsets, partition_keys), {name: "_serial + _shift"}
    )
    return numbered.drop("_slice", "_serial", "_shift")


def with_average_rank(
    df: DataFrame,
    groups: Groups,
    column: str,
    name: str,
    unique: str = "symbol",
    census: DataFrame | None = None,
) -> DataFrame:
    """Rank a column in ascending order within each group, assigning ties their average rank.

    ``unique`` identifies rows within a group and is used to salt heavily tied values. Large groups need two extra
    scans for sampling and counting; ``census`` can supply the same keys and values from a cheaper source.
    """
    return with_average_ranks(df, groups, column, {name: "true"}, unique, census)


def with_average_ranks(
    df: DataFrame,
    groups: Groups,
    column: str,
    conditions: Mapping[str, str],
    unique: str = "symbol",
    census: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_average_rank``, but add one rank per SQL condition over its matching rows. Other rows get NULL.

    Large groups are bucketed by value range. Rows are ranked within each bucket in one shuffle, then offset by the
    counts of the lower buckets. Each boundary value has its own bucket, so its rank is derived from counts alone.
    """
    if groups.small:
        window = f"{groups.partition_clause} ORDER BY {column}"
        return with_sql(
            df,
            {
                name: f"if({cond}, {_average_rank_sql(cond, window)}, NULL)"
                for name, cond in conditions.items()
            },
        )
    census = df if census is None else census
    keys = [*groups.keys, "_range"]
    max_rows = max_group_rows(df.sparkSession)
    boundaries, max_boundaries = _cuts(census, groups, column, max_rows)
    count_exprs = [
        expr(f"count_if({cond}) AS _n_{name}") for name, cond in conditions.items()
    ]
    bucketed_values = _with_range_bucket(
        census, groups, column, boundaries, max_boundaries
    )
    buckets = bucketed_values.groupBy(*keys).agg(
        expr("count(*) AS _rows"), *count_exprs
    )
    running_window = f"OVER ({groups.partition_clause} ORDER BY _range)"
    buckets = pin(
        with_sql(
            buckets,
            {
                f"_below_{name}": f"sum(_n_{name}) {running_window} - _n_{name}"
                for name in conditions
            },
        )
    )
    n_buckets, n_rows = buckets.selectExpr("count(*)", "nvl(sum(_rows), 0)").first()

    bucketed = join_null_safe(
        _with_range_bucket(df, groups, column, boundaries, max_boundaries),
        broadcast_if_small(buckets, n_buckets),
        keys,
    )
    is_tied = "_range % 2 != 0"
    salt_expr = f"if({is_tied}, pmod(xxhash64({unique}), ceil(_rows / {max_rows})), 0) AS _share"
    n_partitions = max(
        math.ceil(n_rows / _ROWS_PER_RANKING_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    salted = bucketed.select(*df.columns, "_range", expr(salt_expr)).repartition(
        n_partitions, *keys, "_share"
    )
    window = f"PARTITION BY {', '.join(keys)}, _share ORDER BY {column}"
    ranked = with_sql(
        salted,
        {
            f"_in_{name}": _average_rank_sql(cond, window)
            for name, cond in conditions.items()
        },
    )
    rank_exprs = {
        name: f"if({cond}, _below_{name} + if({is_tied}, (_n_{name} + 1) / 2, _in_{name}), NULL)"
        for name, cond in conditions.items()
    }
    result = with_sql(
        join_null_safe(ranked, broadcast_if_small(buckets, n_buckets), keys), rank_exprs
    )
    return result.select(*dict.fromkeys([*df.columns, *conditions]))


def _average_rank_sql(condition: str, window: str) -> str:
    tie_count = f"count_if({condition}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    return f"count_if({condition}) OVER ({window}) - ({tie_count} - 1) / 2"


def _cuts(
    df: DataFrame, groups: Groups, column: str, rows: int
) -> tuple[DataFrame, int]:
    """Return each group's sorted bucket boundaries (``_cuts``) and the maximum boundary count of any group.

    Boundaries are sampled roughly ``rows`` rows apart. Sampling affects only the partitioning, not the ranks.
    """
    stride = min(_SAMPLES_PER_RANGE, rows)
    boundary_expr = f"filter(sort_array(collect_list({column})), (_value, _place) -> _place % {stride} = {stride - 1})"
    sample = df.select(*groups.keys, column).sample(stride / rows, seed=0)
    boundaries = pin(
        sample.groupBy(*groups.keys).agg(
            expr(f"array_distinct({boundary_expr}) AS _cuts")
        )
    )
    total_size, max_boundaries = boundaries.selectExpr(
        "nvl(sum(size(_cuts) + 1), 0)", "nvl(max(size(_cuts)), 0)"
    ).first()
    return broadcast_if_small(boundaries, total_size), max_boundaries


def _with_range_bucket(
    df: DataFrame,
    groups: Groups,
    column: str,
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign a ``_range`` bucket by binary search: even between boundaries, odd on a boundary, and -1 for NULL."""
    joined = with_sql(
        join_null_safe(df, boundaries, groups.keys, "left"), {"_passed": "0"}
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        joined = with_sql(
            joined,
            {
                "_passed": f"_passed + if(get(_cuts, _passed + {step - 1}) < {column}, {step}, 0)"
            },
        )
    bucket_expr = (
        f"if({column} IS NULL, -1, 2 * _passed + int(get(_cuts, _passed) <=> {column}))"
    )
    return with_sql(joined, {"_range": bucket_expr}).drop("_cuts", "_passed")
