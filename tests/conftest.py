"""Shared fixtures: the Spark session, test data directories and Spark config overrides."""

import os
from pathlib import Path

import pytest

from tallyhall.session import build_session
from tallyhall.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def extracts(tmp_path):
    """Provide a function that writes a full set of input tables and returns their directory."""
    return lambda **tables: write_extracts(tmp_path / "extracts", **tables)


@pytest.fixture
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plan(request, spark):
    """Run a test twice, with the query plans for small tables and for large tables."""
    with settings(
        spark, LARGE_DATA_CONFIG if request.param == "large_data_plans" else {}
    ):
        yield
