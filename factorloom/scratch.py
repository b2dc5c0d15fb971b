"""Storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.sources.files import Location, TemporaryFolder
from factorloom.sources.parquet import parquet_writer

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_tables: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="factorloom-"))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        Location(spark, get_checkpoint_dir(spark))
        / f"factorloom-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory in shared storage that is deleted on application exit."""
    return _create_temp_folder(spark, label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, so later scans avoid recomputation and prune columns."""
    spark = df.sparkSession
    temp_dir = _create_temp_folder(spark, "table")
    if (scope := _scoped_tables.get()) is not None:
        scope.append(temp_dir)
    parquet_writer(df).mode("append").parquet(temp_dir.path)
    return spark.read.schema(df.schema).parquet(temp_dir.path)


def pin(df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``df`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that ``materialize`` writes in this context and delete them on exit.

    Yields a variant of ``materialize`` bound to the enclosing scope, for results needed after exit.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_tables.set(temp_dirs)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of rows via Arrow, so reading it doesn't start Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
