"""An incrementally maintained, split-adjusted copy of the bar history."""

from pyspark.sql import DataFrame

from factorloom.operators.bars import filter_by_symbols
from factorloom.operators.factors import with_daily_return
from factorloom.operators.groups import join_null_safe
from factorloom.operators.splits import RESPONSE_KEY, adjust_for_splits
from factorloom.schema import BAR_COLUMNS, BAR_KEY
from factorloom.scratch import pin
from factorloom.sources.files import Location
from factorloom.stores.bar_history import MONTH_PARTITION_EXPR, BarHistory
from factorloom.stores.versioned import KeyedTable, Partitions

_SCALE_BUCKETS = 4


class AdjustedHistory(KeyedTable):
    """Bars adjusted to the price scale of their symbol's latest response. ``scales`` stores each response's scale."""

    def __init__(self, root: Location):
        super().__init__(root, MONTH_PARTITION_EXPR, BAR_KEY, gather=False)
        self.scales = KeyedTable(
            root / "scales",
            f"pmod(hash(symbol), {_SCALE_BUCKETS})",
            RESPONSE_KEY,
            gather=False,
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        return super().read(partitions).drop("revision")

    def refresh(self, history: BarHistory) -> None:
        """Recompute symbols with a new bar or scale, and upsert only the bars that changed.

        A new day adds one bar per symbol, and a split rewrites one symbol. The source revisions are committed
        with the rows, so the refresh is idempotent and catches up after a missed run.
        """
        sources = (history, self.scales)
        processed_revisions = self.notes.get("follows")
        source_revisions = [source.revision for source in sources]
        if processed_revisions is None:
            self.upsert(
                self._adjusted(history.read(), history), follows=source_revisions
            )
        elif processed_revisions != source_revisions:
            bar_symbols, scale_symbols = (
                source.read_versions().filter(f"revision > {revision}").select("symbol")
                for source, revision in zip(sources, processed_revisions, strict=True)
            )
            changed_symbols = pin(bar_symbols.union(scale_symbols).distinct())
            recomputed_df = self._adjusted(
                history.read_symbols(changed_symbols), history
            )
            existing_df = filter_by_symbols(self.read(), changed_symbols)
            self.upsert(
                join_null_safe(
                    recomputed_df, existing_df, recomputed_df.columns, "left_anti"
                ),
                follows=source_revisions,
            )

    def _adjusted(self, bars: DataFrame, history: BarHistory) -> DataFrame:
        adjusted_df = adjust_for_splits(
            bars, self.scales.read(), history.read_versions()
        )
        return with_daily_return(
            adjusted_df.select(*BAR_COLUMNS, "source", "price_factor")
        )
