"""Predefined queries over a landing directory.

Every public function in the topic modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries
that write data use a fresh scratch directory; use ``factorloom.jobs`` to persist the output. Each module
has a matching ``<module>_sql`` that computes the same results in DuckDB SQL, as an independent check.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = ("ingest", "factors", "selection", "research", "models", "streams")


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
