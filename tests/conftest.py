"""Shared fixtures for the Spark session and full source exports."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotelake.lake import Lake
from quotelake.session import build_session
from quotelake.sources.location import Location
from tests.support.rows import write_export
from tests.support.samples import make_clean_source, make_edge_case_source


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "quotelake tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Queries on tiny tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_export() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), make_edge_case_source())


@pytest.fixture(scope="session")
def clean_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("clean"), make_clean_source())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
