import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factorloom.operators.groups import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from factorloom.session import configured, get_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample landing datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1 and odd",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small inputs use the large-group plans across multiple tasks."""
    settings = {
        GROUP_ROWS_SETTING: "4",
        BROADCAST_BYTES_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large groups":
        request.getfixturevalue("large_groups")
