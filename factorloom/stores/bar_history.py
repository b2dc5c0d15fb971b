"""The incremental bar history, and per-symbol tables that follow it."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from factorloom.functions.dates import year_month
from factorloom.operators.bars import (
    VERSION_COLUMNS,
    clean_bars,
    clean_histories,
    filter_by_symbols,
)
from factorloom.operators.groups import broadcast_if_small
from factorloom.operators.histories import (
    SYMBOL_BUCKETS,
    copartition_with_bars,
    repartition_by_symbol,
)
from factorloom.schema import BAR_COLUMNS, BAR_KEY, BAR_NUMERIC_COLUMNS
from factorloom.scratch import pin
from factorloom.sources.files import Location
from factorloom.stores.versioned import PartitionFolders, KeyedTable, Partitions

MONTH_PARTITION_EXPR = year_month("date")


class BarHistory(KeyedTable):
    """The current version of every bar ever received, partitioned by month.

    Each bar keeps the columns that identify its version, so an older fetch never overwrites a newer
    one, and neither repeating a merge nor changing the order of merges makes a difference.
    """

    def __init__(self, root: Location):
        super().__init__(
            root, MONTH_PARTITION_EXPR, BAR_KEY, tuple(VERSION_COLUMNS), gather=False
        )

    def merge(self, raw: DataFrame, **notes: Any) -> list[str]:
        """Take in raw bars or decoded candles, and return the months affected.

        A bar's ``source`` is ``response`` if it came in a broker answer, and ``stored`` otherwise.
        """
        version = [
            name if name in raw.columns else f"{kind}(NULL) AS {name}"
            for name, kind in VERSION_COLUMNS.items()
        ]
        source = "response" if "response_id" in raw.columns else "stored"
        # Candles cost too much to decode for the extra pass over their symbols.
        bars = clean_bars(raw) if source == "response" else clean_histories(raw)
        return self.upsert(
            bars.selectExpr(*BAR_COLUMNS, *version, f"'{source}' AS source"), **notes
        )

    def symbols_changed_since(self, revision: int) -> DataFrame:
        """The symbols with a bar that is new, or has other numbers, since that revision."""
        return self.changes_since(revision).select("symbol")

    def changes_since(self, revision: int) -> DataFrame:
        """Each symbol that has changed since that revision, and a date ``changed_from`` before which it hasn't.

        A fetch that only confirms a bar is no change. If compaction has since dropped versions to compare
        with, every symbol that was fetched again is included, to be safe.
        """
        is_recent = f"revision > {revision}"
        first_change = F.min("date").alias("changed_from")
        recent = self.read_versions().filter(is_recent)
        if not self.remembers(revision):
            return recent.groupBy("symbol").agg(first_change)
        versions = self.read_versions(self.partitions_of(recent))
        spans = pin(
            versions.groupBy(col("symbol").alias("_symbol")).agg(
                expr(f"min(date) FILTER (WHERE {is_recent}) AS _first"),
                expr(f"max(date) FILTER (WHERE NOT {is_recent}) AS _known"),
                expr("max(date) AS _last"),
            )
        )
        # Bars after the last known one are new, so only the days up to that one need comparing.
        extended = spans.filter("NOT _last <=> _known").selectExpr(
            "_symbol", "greatest(_first, date_add(_known, 1))"
        )
        overlaps = spans.filter("_first <= _known").selectExpr(
            "_symbol", "struct(_first, _known) AS _days"
        )
        in_overlap = expr(
            "symbol = _symbol AND date BETWEEN _days._first AND _days._known"
        )
        doubtful = versions.join(
            broadcast_if_small(overlaps, overlaps.count()), in_overlap, "left_semi"
        )
        bar = f"struct({', '.join(self.version)}, struct({', '.join(BAR_NUMERIC_COLUMNS)}) AS numbers)"
        unchanged = f"max({bar}).numbers <=> max(if({is_recent}, NULL, {bar})).numbers AS unchanged"
        changed = (
            repartition_by_symbol(doubtful)
            .groupBy(*BAR_KEY)
            .agg(expr(unchanged))
            .filter("NOT unchanged")
        )
        return (
            changed.select(*BAR_KEY).union(extended).groupBy("symbol").agg(first_change)
        )

    def read_symbols(self, symbols: DataFrame) -> DataFrame:
        """The whole histories of some symbols."""
        return filter_by_symbols(self.read(), symbols)

    def _latest_versions(self, rows: DataFrame) -> DataFrame:
        # Each of the few folders holds one bar per day, so no symbol is hot, and factors can reuse this shuffle.
        return super()._latest_versions(repartition_by_symbol(rows))


def trailing_months(end: date, days: int) -> set[str]:
    """The partitions of a table ``BY_MONTH`` that hold the ``days`` before ``end``, and that day itself."""
    return {f"part={end - timedelta(back):%Y%m}" for back in range(days + 1)}


class PerSymbolTable(KeyedTable):
    """A table in which each symbol's rows are computed from that symbol's bars alone, such as its factors.

    Args:
        compute: turns the whole histories of some symbols into their rows. More bars never take a row away.
        keys: the columns that identify such a row.
        buckets: into how many partitions, each compacted on its own, the symbols of a new table are hashed.
    """

    def __init__(
        self,
        root: Location,
        compute: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = ("symbol",),
        buckets: int = SYMBOL_BUCKETS,
    ):
        # This is the hash that shuffles use, so a task that has computed some symbols holds few buckets.
        super().__init__(root, f"pmod(hash(symbol), {buckets})", keys, gather=False)
        self.compute = compute

    def read(self, partitions: Partitions = None) -> DataFrame:
        return super().read(partitions).drop("revision")

    def refresh(self, history: BarHistory) -> None:
        """Catch up with the history, recomputing and writing only the symbols whose bars changed.

        The revision that the table reflects is committed with its rows, so a repeated refresh does
        nothing and a missed one is made up for by the next.
        """
        if not self.exists:
            self.upsert(self.compute(history.read()), follows=history.revision)
        elif self.notes["follows"] != history.revision:
            changes = pin(history.changes_since(self.notes["follows"]))
            self.upsert(self._recomputed(history, changes), follows=history.revision)

    def _recomputed(self, history: BarHistory, changes: DataFrame) -> DataFrame:
        return self.compute(history.read_symbols(changes.select("symbol")))


class PerBarTable(PerSymbolTable):
    """A per-symbol table whose row for a bar depends on no bar after the next one, as factors and their label do.

    A change then leaves a symbol's earlier rows as they are, so a refresh writes only the rest of its history. Since
    that supersedes everything from its first date on, readers need only that date per symbol to skip the old rows.
    """

    def __init__(self, root: Location, compute: Callable[[DataFrame], DataFrame]):
        super().__init__(root, compute, BAR_KEY)

    def _recomputed(self, history: BarHistory, changes: DataFrame) -> DataFrame:
        """The rows from the last stored one before the symbol's first change, or all if there is no such row."""
        symbols = changes.count()
        stored = (
            self.read_versions()
            .select(*BAR_KEY)
            .join(broadcast_if_small(changes, symbols), "symbol")
        )
        starts = pin(
            stored.filter("date < changed_from")
            .groupBy("symbol")
            .agg(F.max("date").alias("_start"))
        )
        rows = super()._recomputed(history, changes)
        rows = rows.join(
            broadcast_if_small(copartition_with_bars(starts, rows), symbols),
            "symbol",
            "left",
        )
        return rows.filter("_start IS NULL OR date >= _start").drop("_start")

    def _current_rows(self, folders: PartitionFolders) -> DataFrame:
        def layers(first: int, end: int | None = None) -> DataFrame:
            return self._stored_rows(
                {name: paths[first:end] for name, paths in folders.items()}
            )

        newest = max(map(len, folders.values()), default=1) - 1
        current = [layers(newest)]
        for depth in range(newest):
            starts = pin(
                layers(depth + 1)
                .groupBy("symbol")
                .agg(F.min("date"))
                .toDF("_symbol", "_start")
            )
            superseded = expr("symbol = _symbol AND date >= _start")
            starts = broadcast_if_small(starts, starts.count())
            current.append(
                layers(depth, depth + 1).join(starts, superseded, "left_anti")
            )
        return reduce(DataFrame.union, current)
