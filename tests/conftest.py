"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gaugelake.session import get_spark_session
from gaugelake.sinks.lakehouse import Lakehouse
from tests.made_up import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")

TEST_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Test queries are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Use a large UTC offset to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = get_spark_session("gaugelake tests", TEST_SPARK_CONF | warehouse_conf)
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_waiting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable the retry delay so that failed runs retry immediately."""
    monkeypatch.setattr("gaugelake.jobs.runs.sleep", lambda seconds: None)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: ten years of data for about sixty stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(tmp_path) -> Lakehouse:
    """Return a lakehouse whose directories have not been created yet."""
    return Lakehouse(str(tmp_path / "lake"))
