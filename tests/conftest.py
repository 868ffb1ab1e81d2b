"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quaywatch.operators.ordered import MIN_SPLIT_ROWS_SETTING
from quaywatch.session import build_session
from quaywatch.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a small page size so that tasks with only a few rows don't each zero tens of megabytes of memory.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strict_spark(spark: SparkSession) -> SparkSession:
    """Return a session that uses a time zone far from UTC, disables cross joins and splits even small groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
