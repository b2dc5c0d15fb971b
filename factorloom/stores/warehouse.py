"""Storage locations for job outputs."""

from datetime import date

from pyspark.sql import SparkSession

from factorloom.operators.factors import add_factors
from factorloom.sources.files import Location
from factorloom.stores.adjusted_history import AdjustedHistory
from factorloom.stores.bar_history import BarHistory, PerBarTable
from factorloom.stores.snapshots import SnapshotStore
from factorloom.stores.symbol_registry import SymbolRegistry
from factorloom.stores.versioned import VersionedTable


class Warehouse:
    """The layout of tables and exports under an output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)
        self.masters = SnapshotStore(self.root / "symbol_master")
        self.collected_bars = SnapshotStore(self.root / "daily_bars")
        self.collection_outcomes = SnapshotStore(self.root / "collection_outcomes")
        self.features = SnapshotStore(self.root / "features")
        self.exports = self.root / "exports"

    def selections(self, size: int) -> SnapshotStore:
        return SnapshotStore(self.root / "selection" / f"top{size}")

    def published_sizes(self, run_date: date) -> list[int]:
        """Return the portfolio sizes that have a snapshot for the run date."""
        sizes = (
            int(name.removeprefix("top"))
            for name in (self.root / "selection").names("top*")
        )
        return [size for size in sizes if self.selections(size).has(run_date)]

    def category_counts(self, size: int) -> SnapshotStore:
        return SnapshotStore(self.root / "category_counts" / f"top{size}")

    def portfolio_csv(self, run_date: date, size: int) -> Location:
        return self._export(run_date, size, ".csv")

    def symbol_list(self, run_date: date, size: int) -> Location:
        return self._export(run_date, size, "_symbols.txt")

    def diagnostics(self, run_date: date, size: int) -> Location:
        return self._export(run_date, size, "_diagnostics.json")

    def progress(self, run_date: date) -> Location:
        return self.root / "runs" / f"{run_date:%Y%m%d}.json"

    def stream(self, job: str) -> Location:
        return self.root / "streams" / job

    def bar_history(self) -> BarHistory:
        return BarHistory(self.root / "bar_history")

    def adjusted_history(self) -> AdjustedHistory:
        return AdjustedHistory(self.root / "adjusted_history")

    def study(self, name: str) -> VersionedTable:
        return VersionedTable(self.root / "studies" / name)

    def factor_store(self) -> PerBarTable:
        return PerBarTable(self.root / "factor_store", add_factors)

    def symbol_registry(self) -> SymbolRegistry:
        return SymbolRegistry(self.root / "symbol_registry")

    def _export(self, run_date: date, size: int, suffix: str) -> Location:
        return self.exports / f"{run_date:%Y%m%d}_top{size}{suffix}"
