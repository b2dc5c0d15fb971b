"""Versioned Parquet tables with atomic commits."""

import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from factorloom.operators.groups import join_null_safe
from factorloom.operators.ranking import first_per_key
from factorloom.scratch import create_small_df
from factorloom.sources.files import Location
from factorloom.sources.parquet import parquet_writer, partitioned_writer

# A partition with this many data folders is compacted before the next append.
COMPACTION_THRESHOLD = 8

Partitions = Collection[str] | None
# The data folders of each partition, oldest first.
PartitionFolders = dict[str, list[str]]


class VersionedTable:
    """A table that writes each update to a new folder, then commits a manifest listing the current folders.

    Readers see the previous version until the manifest is complete, so an interrupted update can be
    retried. Nothing is ever deleted; ``unused_folders`` lists what a retention policy may remove.

    An instance sees the snapshot at its creation plus its own updates. Concurrency is optimistic: if
    another writer has committed since, this instance's next update fails.

    Args:
        root: the table's root folder.
        partition: an integer SQL expression to partition by. An existing table keeps its stored expression.
        gather: whether to rebalance rows by partition before writing. Not worth the shuffle for a few partitions.
        order: columns to sort each partition's files by, so that filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        root: Location,
        partition: str | None = None,
        gather: bool = True,
        order: Sequence[str] = (),
    ):
        self.root = root
        self.gather, self.order = gather, order
        manifest_files = (root / "versions").names("*.json")
        self._version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        manifests = (
            (root / "versions" / name).read_json() for name in reversed(manifest_files)
        )
        initial_state = {
            "schema": None,
            "partition": partition,
            "folders": {},
            "notes": {},
        }
        self._state = next(filter(None, manifests), initial_state)

    @property
    def exists(self) -> bool:
        return self._state["schema"] is not None

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded by writers, such as their processing progress."""
        return self._state["notes"]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows belong to."""
        return [
            f"part={row[0]}"
            for row in rows.selectExpr(self._state["partition"] or "0")
            .distinct()
            .collect()
        ]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default)."""
        return self._current_rows(self._folders(partitions))

    def commit(
        self, rows: DataFrame, replacing: Partitions = None, **notes: Any
    ) -> None:
        """Atomically drop the ``replacing`` partitions (all by default), add ``rows`` and record ``notes``."""
        self._exchange(self._folders(replacing), rows, notes)

    def append(self, rows: DataFrame, **notes: Any) -> list[str]:
        """Append rows and return the affected partitions."""
        self.compact()
        return self._exchange({}, rows, notes)

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], partitions: Partitions
    ) -> None:
        """Append rows whose keys don't exist yet. Only ``partitions`` are checked, so they must cover ``rows``."""
        if self.exists:
            rows = join_null_safe(
                rows, self.read(partitions).select(*keys).distinct(), keys, "left_anti"
            )
        self.append(rows)

    def note(self, **notes: Any) -> None:
        """Commit metadata without changing any rows."""
        self._record({"notes": self.notes | notes})

    def compact(self, fully: bool = False, **notes: Any) -> None:
        """Compact partitions that have reached the threshold, or all with ``fully``. Read results are unchanged.

        By default, an old folder is skipped while it is larger than all newer ones combined. This keeps write
        amplification logarithmic and prevents small appends from triggering a rewrite of a large partition.
        """
        folders_to_compact = {}
        for name, folders in self._folders().items():
            if fully and len(folders) > 1:
                folders_to_compact[name] = folders
            elif len(folders) >= COMPACTION_THRESHOLD:
                sizes = [(self.root / folder).size() for folder in folders]
                eligible_indices = (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                )
                folders_to_compact[name] = folders[next(eligible_indices, -2) :]
        if folders_to_compact:
            self._exchange(
                folders_to_compact, self._current_rows(folders_to_compact), notes
            )

    def unused_folders(self) -> list[str]:
        """Return the data folders that were superseded, or orphaned by an interrupted update."""
        active_folders = {
            folder for folders in self._folders().values() for folder in folders
        }
        update_paths = (f"data/{name}" for name in (self.root / "data").names())
        folder_glob = "{part=*,_temporary}"
        all_folders = (
            f"{path}/{name}"
            for path in update_paths
            for name in (self.root / path).names(folder_glob)
        )
        return [
            (self.root / folder).path
            for folder in all_folders
            if folder not in active_folders
        ]

    def _folders(self, partitions: Partitions = None) -> PartitionFolders:
        folders = self._state["folders"]
        return (
            folders
            if partitions is None
            else {name: folders[name] for name in partitions if name in folders}
        )

    def _stored_rows(self, folders: PartitionFolders) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.root.path}")
        spark = self.root.spark
        schema = StructType.fromJson(self._state["schema"])
        paths = [
            (self.root / folder).path
            for partition in folders.values()
            for folder in partition
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], schema)
        )

    def _current_rows(self, folders: PartitionFolders) -> DataFrame:
        return self._stored_rows(folders)

    def _exchange(
        self, replaced_folders: PartitionFolders, rows: DataFrame, notes: dict[str, Any]
    ) -> list[str]:
        """Write the rows, then commit a manifest in which they supersede ``replaced_folders``."""
        new_folders = self._write(rows)
        folders = {
            name: retained_paths
            for name, paths in self._folders().items()
            if (
                retained_paths := [
                    path for path in paths if path not in replaced_folders.get(name, ())
                ]
            )
        }
        folders |= {
            name: [*folders.get(name, ()), path] for name, path in new_folders.items()
        }
        self._record(
            {
                "schema": rows.schema.jsonValue(),
                "folders": folders,
                "notes": self.notes | notes,
            }
        )
        return list(new_folders)

    def _record(self, changes: dict[str, Any]) -> None:
        state = self._state | changes
        (self.root / "versions" / f"{self._version + 1:010d}.json").write_json(
            state, overwrite=False
        )
        self._version, self._state = self._version + 1, state

    def _write(self, rows: DataFrame) -> dict[str, str]:
        update_path = f"data/{uuid.uuid4().hex}"
        output_dir = self.root / update_path
        if partition := self._state["partition"]:
            output_df = rows.selectExpr("*", f"{partition} AS part")
            partitioned_writer(output_df, "part", self.gather, self.order).parquet(
                output_dir.path
            )
        else:
            parquet_writer(rows).parquet((output_dir / "part=0").path)
        return {name: f"{update_path}/{name}" for name in output_dir.names("part=*")}


class KeyedTable(VersionedTable):
    """A merge-on-read table with one current row per key, where upsert cost scales with the incoming rows.

    Daily corrections are small but touch nearly every partition, so copy-on-write would rewrite the
    whole table. Instead, upserts are appended, reads deduplicate to the latest version per key, and
    compaction eventually drops superseded versions.

    Args:
        keys: the primary key columns.
        version: columns that order a key's versions, with the highest being current. Ties go to the
            later upsert; upserts are numbered in the ``revision`` column.
    """

    def __init__(
        self,
        root: Location,
        partition: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        gather: bool = True,
    ):
        super().__init__(root, partition, gather, order=keys)
        self.keys = keys
        self.version = (*version, "revision")

    @property
    def revision(self) -> int:
        return self.notes.get("revision", 0)

    def upsert(self, rows: DataFrame, **notes: Any) -> list[str]:
        """Insert or update rows by key, and return the affected partitions. Keys must be unique within ``rows``."""
        revision = self.revision + 1
        return self.append(
            rows.selectExpr("*", f"{revision} AS revision"), revision=revision, **notes
        )

    def compact(self, fully: bool = False, **notes: Any) -> None:
        super().compact(fully, compacted_at=self.revision, **notes)

    def read_versions(self, partitions: Partitions = None) -> DataFrame:
        """Read all row versions, including superseded ones that compaction hasn't dropped yet."""
        return self._stored_rows(self._folders(partitions))

    def remembers(self, revision: int) -> bool:
        """Return whether ``read_versions`` still includes every row that was current at ``revision``."""
        return revision >= self.notes.get("compacted_at", 0)

    def _current_rows(self, folders: PartitionFolders) -> DataFrame:
        rows = self._stored_rows(folders)
        if all(len(partition) == 1 for partition in folders.values()):
            return rows
        return self._latest_versions(rows)

    def _latest_versions(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [desc(name) for name in self.version])
