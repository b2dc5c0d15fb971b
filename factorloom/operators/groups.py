"""Add group-level aggregates to each row, handling large and skewed groups.

Date and sector groups grow with the market, and a window function processes each group in a single
task. Windows are therefore used only for groups that are known to be small. All others are
aggregated first and joined back, which keeps their rows distributed across the cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from factorloom.operators.columns import with_sql
from factorloom.scratch import pin

GROUP_ROWS_SETTING = "spark.factorloom.maxGroupRowsPerTask"
BROADCAST_BYTES_SETTING = "spark.factorloom.maxBroadcastBytes"

GROUP_ROWS = "_group_rows"

_BYTES_PER_CELL = 16
# A hot group holds more than 1 / _MAX_HOT_GROUPS of all rows, which bounds the number of hot groups.
_MAX_HOT_GROUPS = 10_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group allowed in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "50000"))


def _max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20)))


@dataclass(frozen=True)
class Groups:
    """Grouping keys, and whether every group is known to fit in one task.

    The size guarantee also holds for any subset of the rows and any finer grouping, so one
    measurement can be reused across a chain of operators. To treat a whole table as one group,
    group by a constant column.
    """

    keys: tuple[str, ...]
    small: bool = False

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("Groups need at least one key column")

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Groups":
        """Count rows per group to determine whether each fits in one task. Reads only the key columns."""
        oversized = (
            df.groupBy(*keys)
            .count()
            .filter(f"count > {max_group_rows(df.sparkSession)}")
        )
        return cls(keys, small=oversized.isEmpty())

    @classmethod
    def bounded(cls, *keys: str) -> "Groups":
        """Create groups that are small by construction, such as the holdings of one portfolio."""
        return cls(keys, small=True)

    def within(self, *keys: str) -> "Groups":
        """Return these groups subdivided by additional keys."""
        return Groups((*self.keys, *keys), self.small)

    @property
    def partition_clause(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)}"


def with_group_stats(
    df: DataFrame, groups: Groups, aggregates: Mapping[str, str]
) -> DataFrame:
    """Add group aggregates to every row. Each must be a single SQL aggregate call, such as ``avg(x)``."""
    if groups.small:
        return with_sql(
            df,
            {
                name: f"{sql} OVER ({groups.partition_clause})"
                for name, sql in aggregates.items()
            },
        )
    agg_exprs = {**aggregates, GROUP_ROWS: "count(*)"}
    stats = df.groupBy(*groups.keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return join_group_stats(df, stats, groups.keys)


def join_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join one row of statistics per group onto ``df``, without shuffling a hot group into one task.

    ``stats`` must hold each group's row count in ``GROUP_ROWS``. It is broadcast in full if its estimated
    size is within the limit. Otherwise only its rows for hot groups are, and the rest use a shuffle join.
    """
    spark = df.sparkSession
    stats = pin(stats)
    key_text = f"concat_ws('', {', '.join(f'string({key})' for key in keys)})"
    row_bytes = f"octet_length({key_text}) + {_BYTES_PER_CELL * len(stats.columns)}"
    stats_bytes, n_rows = stats.selectExpr(
        f"sum({row_bytes})", f"sum({GROUP_ROWS})"
    ).first()
    if stats_bytes is None or stats_bytes <= _max_broadcast_bytes(spark):
        return join_null_safe(df, broadcast(stats), keys).drop(GROUP_ROWS)
    hot_stats = broadcast(
        stats.filter(
            f"{GROUP_ROWS} > {max(max_group_rows(spark), n_rows // _MAX_HOT_GROUPS)}"
        )
    )
    non_hot_rows = join_null_safe(df, hot_stats, keys, "left_anti")
    return (
        join_null_safe(df, hot_stats, keys)
        .unionByName(join_null_safe(non_hot_rows, stats, keys))
        .drop(GROUP_ROWS)
    )


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of ``df`` fit within the broadcast limit, assuming narrow rows."""
    return n_rows * len(df.columns) * _BYTES_PER_CELL <= _max_broadcast_bytes(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` narrow rows fit within the limit; otherwise leave ``df`` to a shuffle join."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join keys of ``df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {other_key}" for key, other_key in key_aliases.items()
    )
    return df.join(
        other.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())
