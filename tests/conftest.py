"""Fixtures shared by all tests: a local Spark session and the sample data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marginloom.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_SLICE_SETTING
from marginloom.session import build_session, scoped_settings
from marginloom.sources.tables import SCHEMAS
from tests.dirty_tables import write_dirty_tables
from tests.tables import write_tables

# Force large-table code paths on small inputs: salted keys, sheets split into row bands, many ranges, shuffle joins.
LARGE_DATA_SETTINGS = {
    ROWS_PER_SLICE_SETTING: "4",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Many tests run the same plans, so cache generated code and share it between sessions.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _samples(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _samples("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _samples("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _samples("sf0.1")


@pytest.fixture(scope="session")
def dirty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield
