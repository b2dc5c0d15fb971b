from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from factorloom.session import configured


@pytest.fixture(autouse=True)
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that small inputs span multiple batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield
