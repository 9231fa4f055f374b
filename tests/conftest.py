"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from panelprep.session import get_session
from panelprep.sinks.catalog import Warehouse
from panelprep.sources.jdbc import Database
from panelprep.workspace import create_local_dataframe
from tests import tables

pytest.register_assert_rewrite("tests.compare")

# The suite's thousands of tiny jobs run faster without the optimizing JIT compiler and concurrent garbage collector.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Disable automatic broadcast joins and partition coalescing to get the plans used for production-sized tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Each Hypothesis example runs a Spark job, so use a few large, deterministic examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            # Use all cores and retry failed tasks once.
            "spark.master": "local[*,2]",
            "spark.default.parallelism": "2",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write the smallest sample dataset plus the edge-case rows from ``tables``, and return its directory."""
    return tables.write(
        tmp_path_factory.mktemp("awkward"),
        tables.EDGE_CASE_TABLES,
        on_top_of=data_root / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``frame(schema, *rows)``."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield ``configure(key, value)`` to override Spark settings, restoring the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    for key, value in LARGE_INPUT_CONF.items():
        configure(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def database(tmp_path: Path) -> Database:
    """Return an in-memory Derby database embedded in the Spark JVM."""
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true", max_connections=3)
