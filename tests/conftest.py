"""Shared pytest fixtures for the SparkSession and test datasets."""

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import planned_as_if_large, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with DST transitions to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        f"-Dderby.stream.error.file={os.devnull}"
    ),
}


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", SETTINGS)


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory):
    """Return the operational table directories for the sample, edge-case and empty datasets."""
    return {
        "usual": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield
