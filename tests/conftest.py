"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lanegauge import build_session
from lanegauge.cluster import BROADCAST_THRESHOLD_KEY, MAX_GROUP_ROWS_KEY
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Disable the slower C2 JIT compiler, which does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths for skewed groups and non-broadcast joins."""
    settings = {
        MAX_GROUP_ROWS_KEY: "12",
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["roomy", "tight"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default size limits and once with :func:`tight_limits`."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
