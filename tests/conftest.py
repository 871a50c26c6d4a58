"""Shared fixtures for the local Spark session, test datasets and large-data configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lossrun.session import build_session
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_LIMITS, session_options


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: many slices, no broadcasts, tree merges."""
    with session_options(spark, LARGE_DATA_LIMITS):
        yield


@pytest.fixture(params=["small_paths", "large_paths"])
def either_path(request: pytest.FixtureRequest) -> None:
    if request.param == "large_paths":
        request.getfixturevalue("as_if_large")
