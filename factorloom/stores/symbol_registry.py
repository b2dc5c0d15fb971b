"""A registry with the latest record for every symbol ever listed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from factorloom.functions.dates import date_literal
from factorloom.operators.columns import union_batches, with_sql
from factorloom.operators.ranking import first_per_key
from factorloom.stores.versioned import VersionedTable


class SymbolRegistry(VersionedTable):
    """The latest master record for each symbol, with ``first_seen``, ``last_seen`` and ``is_listed``.

    Delisted symbols are flagged rather than deleted. Each master snapshot is about as large as the
    registry, so a merge rewrites the whole table.
    """

    @property
    def merged_dates(self) -> set[date]:
        return {date.fromisoformat(day) for day in self.notes.get("run_dates", ())}

    def merge(self, master: DataFrame, run_date: date) -> None:
        """Merge one run date's master snapshot. Merges are idempotent and order-independent."""
        run_dates = sorted(self.merged_dates | {run_date})
        df = _with_seen_dates(master, date_literal(run_date))
        if self.exists:
            combined_df = union_batches(self.read(), df)
            first_seen_df = with_sql(
                combined_df,
                {"first_seen": "min(first_seen) OVER (PARTITION BY symbol)"},
            )
            df = first_per_key(first_seen_df, ["symbol"], [desc("last_seen")])
        flagged_df = with_sql(
            df, {"is_listed": f"last_seen = {date_literal(run_dates[-1])}"}
        )
        self.commit(flagged_df, run_dates=[day.isoformat() for day in run_dates])

    def start_empty(self, master: DataFrame) -> None:
        """Initialize an empty registry from the master's schema so that it can be read before the first merge."""
        self.commit(_with_seen_dates(master.limit(0), "date(NULL)"))


def _with_seen_dates(master: DataFrame, date_expr: str) -> DataFrame:
    return with_sql(
        master.drop("run_date"),
        {"first_seen": date_expr, "last_seen": date_expr, "is_listed": "true"},
    )
