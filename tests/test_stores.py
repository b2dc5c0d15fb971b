from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from factorloom.scratch import materialize, scratch_scope, get_checkpoint_dir
from factorloom.sources.files import Location
from factorloom.sources.landing import RAW_BAR_SCHEMA
from factorloom.stores.bar_history import BarHistory, PerSymbolTable
from factorloom.stores.snapshots import MissingSnapshotError, SnapshotStore
from factorloom.stores.symbol_registry import SymbolRegistry
from factorloom.stores.versioned import COMPACTION_THRESHOLD, KeyedTable, VersionedTable
from tests.landing import make_timestamp, make_raw_bar
from tests.tables import column, day, table


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path))


def pairs(spark, *rows):
    return table(spark, "symbol int, x int", *rows)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when written."""
    return spark.range(1).selectExpr(
        "int(id) AS symbol", "int(raise_error('stopped')) AS x"
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_overwrites_only_its_own_snapshot(spark, root, tmp_path):
    store = SnapshotStore(root)
    store.write_many(
        table(
            spark,
            "run_date date, symbol int, x int",
            *((day(n), n, n) for n in range(3)),
        )
    )
    unchanged_files = sorted((tmp_path / "run_date=20240102").iterdir())
    store.write(pairs(spark, (7, 7)).withColumn("added", lit("new")), day(2))
    store.write(pairs(spark), day(0))
    assert collect_sorted_rows(store.read_all()) == [
        (day(1), 1, 1, None),
        (day(2), 7, 7, "new"),
    ]
    assert collect_sorted_rows(store.read_latest()) == [(7, 7, "new")]
    assert sorted((tmp_path / "run_date=20240102").iterdir()) == unchanged_files
    assert all("run_date=20240102" in file for file in store.read(day(1)).inputFiles())


def test_missing_or_partial_snapshot_is_never_read(spark, root):
    store = SnapshotStore(root)
    with pytest.raises(PySparkException, match="stopped"):
        store.write(make_failing_df(spark), day(0))
    assert store.read(day(0), optional=True) is None
    assert store.run_dates() == []
    with pytest.raises(MissingSnapshotError, match="2024-01-01"):
        store.read(day(0))


def test_failed_overwrite_preserves_previous_snapshot(spark, root, monkeypatch):
    store = SnapshotStore(root)
    original_move_to = Location.move_to
    store.write(pairs(spark, (1, 1)), day(0))
    with pytest.raises(PySparkException, match="stopped"):
        store.write(make_failing_df(spark), day(0))
    assert collect_sorted_rows(store.read(day(0))) == [(1, 1)]

    def fail_between_renames(source, target):
        if source.path.endswith(".draft"):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_between_renames)
        store.write(pairs(spark, (2, 2)), day(0))
    assert collect_sorted_rows(store.read_all()) == [(day(0), 1, 1)]
    store.withdraw(day(0))
    assert store.run_dates() == []
    store.write(pairs(spark, (3, 3)), day(0))
    assert collect_sorted_rows(spark.read.parquet(root.path).drop("run_date")) == [
        (3, 3)
    ]


def test_upserts_write_only_deltas_until_partition_is_compacted(spark, root):
    def open_table():
        return KeyedTable(root, "symbol DIV 10", ["symbol"])

    store = open_table()
    store.upsert(pairs(spark, (1, 1), (2, 2), (11, 11)))
    initial_files = set(store.read().inputFiles())
    unchanged_files = store.read(["part=1"]).inputFiles()
    for x in range(1, COMPACTION_THRESHOLD):
        assert store.upsert(pairs(spark, (2, -x))) == ["part=0"]
    assert initial_files < set(store.read().inputFiles())

    store.upsert(pairs(spark, (3, 30)))
    assert collect_sorted_rows(open_table().read().drop("revision")) == [
        (1, 1),
        (2, 1 - COMPACTION_THRESHOLD),
        (3, 30),
        (11, 11),
    ]
    assert store.read_versions().count() == 4
    assert store.read(["part=1"]).inputFiles() == unchanged_files
    assert [Path(directory).name for directory in store.unused_folders()] == [
        "part=0"
    ] * COMPACTION_THRESHOLD


def test_large_directory_is_rewritten_by_full_compaction_but_not_small_appends(
    spark, root
):
    store = VersionedTable(root)
    store.commit(spark.range(50_000).selectExpr("int(id) AS symbol", "hash(id) AS x"))
    large_files = set(store.read().inputFiles())
    for x in range(COMPACTION_THRESHOLD):
        store.append(pairs(spark, (-x, x)))
    assert large_files < set(store.read().inputFiles())
    assert len(store.unused_folders()) == COMPACTION_THRESHOLD - 1
    store.compact(fully=True)
    assert large_files.isdisjoint(store.read().inputFiles())
    assert store.read().count() == 50_000 + COMPACTION_THRESHOLD


def test_failed_commit_preserves_previous_version(spark, root, tmp_path):
    VersionedTable(root).commit(pairs(spark, (1, 1)), step=1)
    with pytest.raises(PySparkException, match="stopped"):
        VersionedTable(root).commit(make_failing_df(spark), step=2)
    # Simulate a version manifest truncated by an interrupted write.
    (tmp_path / "versions" / "0000000002.json").write_text('{"schema": ')
    reopened_table = VersionedTable(root)
    assert (collect_sorted_rows(reopened_table.read()), reopened_table.notes) == (
        [(1, 1)],
        {"step": 1},
    )
    reopened_table.commit(pairs(spark, (2, 2)))
    assert collect_sorted_rows(VersionedTable(root).read()) == [(2, 2)]


def test_stale_writer_fails_on_commit_conflict(spark, root):
    first_writer = VersionedTable(root)
    stale_writer = VersionedTable(root)
    first_writer.commit(pairs(spark, (1, 1)))
    with pytest.raises(Py4JJavaError, match="already exists"):
        stale_writer.commit(pairs(spark, (2, 2)))


def test_merge_is_order_independent_and_idempotent(spark, root):
    older_df = table(
        spark,
        RAW_BAR_SCHEMA,
        make_raw_bar(1, "A", day(0), 1),
        make_raw_bar(2, "A", day(40), 2),
    )
    newer_df = table(
        spark,
        RAW_BAR_SCHEMA,
        make_raw_bar(0, "A", day(0), None, make_timestamp(day(5))),
        make_raw_bar(4, "B", day(0), 4),
    )
    for name, batches in {
        "forward": [older_df, newer_df],
        "backward": [newer_df, older_df, older_df],
    }.items():
        history = BarHistory(root / name)
        for batch in batches:
            history.merge(batch)
        expected = [("A", day(0), None), ("A", day(40), 2.0), ("B", day(0), 4.0)]
        assert (
            collect_sorted_rows(history.read().select("symbol", "date", "close"))
            == expected
        )


def test_refresh_recomputes_only_symbols_with_changed_values(spark, root, tmp_path):
    history = BarHistory(root / "bars")

    def refresh_and_get_stamps(stamp):
        derived_table = PerSymbolTable(
            root / "derived",
            lambda bars: bars.select("symbol", lit(stamp).alias("stamp")),
        )
        derived_table.refresh(history)
        return column(derived_table.read(), "stamp")

    refetched_at = make_timestamp(day(1))
    history.merge(
        table(
            spark,
            RAW_BAR_SCHEMA,
            *(make_raw_bar(n, symbol, day(0), None) for n, symbol in enumerate("ABC")),
        )
    )
    assert refresh_and_get_stamps(1) == [1, 1, 1]
    history.merge(
        table(
            spark,
            RAW_BAR_SCHEMA,
            make_raw_bar(4, "A", day(0), None, refetched_at),
            make_raw_bar(5, "B", day(0), 9, refetched_at),
        )
    )
    history.merge(table(spark, RAW_BAR_SCHEMA, make_raw_bar(6, "D", day(0), 1)))
    assert refresh_and_get_stamps(2) == [1, 2, 1, 2]
    written_df = (
        PerSymbolTable(root / "derived", compute=None)
        .read_versions()
        .filter("revision = 2")
    )
    assert column(written_df, "symbol") == ["B", "D"]
    assert refresh_and_get_stamps(3) == [1, 2, 1, 2]
    assert len(list((tmp_path / "derived" / "versions").glob("*.json"))) == 2

    history.merge(
        table(spark, RAW_BAR_SCHEMA, make_raw_bar(7, "B", day(0), None, refetched_at))
    )
    history.compact(fully=True)
    assert refresh_and_get_stamps(4) == [1, 4, 1, 2]


def test_registry_marks_delistings_regardless_of_merge_order(spark, root):
    masters = {0: pairs(spark, (1, 1), (2, 2)), 1: pairs(spark, (1, None))}
    registry = SymbolRegistry(root)
    for offset in (1, 0, 1):
        registry.merge(masters[offset], day(offset))
    assert collect_sorted_rows(registry.read()) == [
        (1, None, day(0), day(1), True),
        (2, 2, day(0), day(0), False),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(pairs(spark, (1, 1))).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
