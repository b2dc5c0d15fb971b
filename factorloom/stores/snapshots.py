"""One Parquet snapshot per run date."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factorloom.functions.dates import format_date_stamp
from factorloom.operators.calendar import collect_distinct_days
from factorloom.operators.columns import with_sql
from factorloom.session import run_concurrently
from factorloom.sources.files import Location, TemporaryFolder
from factorloom.sources.parquet import parquet_writer, partitioned_writer

_FOLDER_FORMAT = "run_date=%Y%m%d"
_COMPLETION_MARKER = "_COMPLETE"
_SUPERSEDED = "_superseded"


class MissingSnapshotError(FileNotFoundError):
    """Raised when a snapshot is missing or incomplete."""


class SnapshotStore:
    """Snapshots partitioned by ``run_date=yyyyMMdd``. A rerun overwrites only its own partition.

    A snapshot is written to a hidden staging folder, given a completion marker with its schema, and then renamed
    into place, so a failed overwrite leaves the previous snapshot readable. Replaced snapshots move to
    ``_superseded``, where a retention policy may delete them.
    """

    def __init__(self, root: Location):
        self.root = root

    def folder(self, run_date: date) -> Location:
        return self.root / run_date.strftime(_FOLDER_FORMAT)

    def has(self, run_date: date) -> bool:
        return self._stored_schema(run_date) is not None

    def run_dates(self) -> list[date]:
        """Return the dates of all complete snapshots in ascending order."""
        names = {
            *self.root.names("run_date=*"),
            *(self.root / _SUPERSEDED).names("run_date=*"),
        }
        partition_dates = (
            datetime.strptime(name, _FOLDER_FORMAT).date() for name in sorted(names)
        )
        return [run_date for run_date in partition_dates if self.has(run_date)]

    def summary(self, run_date: date) -> dict | None:
        """Return the summary stored with the snapshot, if any."""
        return self._marker(run_date).get("summary")

    def write(
        self,
        df: DataFrame,
        run_date: date,
        summarize: Callable[[DataFrame], dict] | None = None,
    ) -> DataFrame:
        """Write the run date's snapshot, even if empty, and return a DataFrame over the written files.

        ``summarize`` is applied to the written rows, and its result is stored in the completion marker.
        """
        df = df.drop("run_date")

        def write_data(staging_dir: Location) -> Location:
            parquet_writer(df).mode("append").parquet(staging_dir.path)
            return staging_dir

        return self.write_files(write_data, df.schema, run_date, summarize)

    def write_files(
        self,
        write_data: Callable[[Location], Location],
        schema: StructType,
        run_date: date,
        summarize: Callable[[DataFrame], dict] | None = None,
    ) -> DataFrame:
        """Like ``write``, but with a callback that writes the data files.

        ``write_data`` receives an empty staging folder and returns it, or a subfolder, to commit as the snapshot.
        """
        with self._draft() as staging_dir:
            data_dir = write_data(staging_dir)
            summary = summarize and summarize(
                self.root.spark.read.schema(schema).parquet(data_dir.path)
            )
            self._install(data_dir, run_date, schema.jsonValue() | {"summary": summary})
        return self.root.spark.read.schema(schema).parquet(self.folder(run_date).path)

    def write_many(self, df: DataFrame) -> list[date]:
        """Write a snapshot for each distinct ``run_date`` in one job, and return those dates."""
        run_dates = collect_distinct_days(df, "run_date")
        marker = df.drop("run_date").schema.jsonValue()
        output_df = with_sql(df, {"run_date": format_date_stamp("run_date")})
        with self._draft() as staging_dir:
            partitioned_writer(output_df, "run_date").mode("append").parquet(
                staging_dir.path
            )
            partition_dirs = {
                day: staging_dir / day.strftime(_FOLDER_FORMAT) for day in run_dates
            }
            run_concurrently(
                self.root.spark,
                {
                    day: partial(self._install, partition_dirs[day], day, marker)
                    for day in run_dates
                },
            )
        return run_dates

    def withdraw(self, run_date: date) -> None:
        """Soft-delete the run date's snapshot, if it exists."""
        if self.has(run_date):
            with self._draft() as staging_dir:
                self._install(staging_dir, run_date, {})

    def read(
        self, run_date: date, schema: StructType | None = None, optional: bool = False
    ) -> DataFrame | None:
        """Read one snapshot using ``schema``, which defaults to the stored schema.

        If the snapshot is missing, return None when ``optional`` is set and raise ``MissingSnapshotError`` otherwise.
        """
        stored_schema = self._stored_schema(run_date)
        if stored_schema is not None:
            return self.root.spark.read.schema(schema or stored_schema).parquet(
                self._current(run_date).path
            )
        if optional:
            return None
        raise MissingSnapshotError(
            f"No complete snapshot for {run_date} in {self.root.path}"
        )

    def read_latest(self) -> DataFrame:
        """Read the latest complete snapshot."""
        return self.read(self._some_run_dates()[-1])

    def read_all(self) -> DataFrame:
        """Read all complete snapshots with a merged schema and ``run_date`` first. Missing columns are NULL."""
        run_dates = self._some_run_dates()
        fields = {
            field.name: field
            for run_date in run_dates
            for field in self._stored_schema(run_date)
        }
        reader = self.root.spark.read.schema(StructType(list(fields.values())))
        run_date_expr = r"regexp_extract(_metadata.file_path, r'.*/run_date=(\d+)/')"
        df = reader.parquet(*(self._current(run_date).path for run_date in run_dates))
        return df.selectExpr(
            f"to_date({run_date_expr}, 'yyyyMMdd') AS run_date", *fields
        )

    def _some_run_dates(self) -> list[date]:
        if run_dates := self.run_dates():
            return run_dates
        raise MissingSnapshotError(f"No complete snapshot in {self.root.path}")

    def _marker(self, run_date: date) -> dict:
        return (self._current(run_date) / _COMPLETION_MARKER).read_json() or {}

    def _stored_schema(self, run_date: date) -> StructType | None:
        return (
            StructType.fromJson(marker) if (marker := self._marker(run_date)) else None
        )

    def _superseded(self, run_date: date) -> Location:
        return self.root / _SUPERSEDED / run_date.strftime(_FOLDER_FORMAT)

    def _current(self, run_date: date) -> Location:
        """Return the run date's folder, or the latest superseded one if an overwrite was interrupted."""
        folder = self.folder(run_date)
        if not folder.exists() and (
            previous_versions := self._superseded(run_date).names()
        ):
            return self._superseded(run_date) / previous_versions[-1]
        return folder

    @contextmanager
    def _draft(self) -> Iterator[Location]:
        staging_dir = TemporaryFolder((self.root / "snapshot").draft())
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def _install(self, staging_dir: Location, run_date: date, marker: dict) -> None:
        (staging_dir / _COMPLETION_MARKER).write_json(marker)
        target_dir = self.folder(run_date)
        superseded_dir = self._superseded(run_date)
        if target_dir.exists():
            target_dir.move_to(
                superseded_dir
                / f"{int(max(superseded_dir.names(), default=0)) + 1:06d}"
            )
        staging_dir.move_to(target_dir)
