"""Shared pytest fixtures for the Spark session and test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests import rough_tables
from tests.support import NO_BROADCAST, data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return rough_tables.write_dirty_tables(
        data_dir("sf0.001"), str(tmp_path_factory.mktemp("rough"))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return rough_tables.write_empty_tables(
        data_dir("sf0.001"), str(tmp_path_factory.mktemp("empty"))
    )
