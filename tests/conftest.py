"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payloom.gold.enrich import Lookups
from payloom.sources.inputs import Inputs, read_history
from payloom.storage.table import Table, Warehouse
from tests.messy import write_messy_tables
from tests.support import LARGE_TABLE_CONF, spark_settings, write_tables


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    """The session's ``spark.checkpoint.dir``."""
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir):
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(shared_dir))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at their three scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def messy_history(spark, messy_dir):
    return read_history(spark, messy_dir)


@pytest.fixture(scope="session")
def messy_arrivals(spark, messy_dir):
    return Inputs(spark, messy_dir).arrivals()


@pytest.fixture(scope="session")
def lookups(spark, messy_dir):
    return Lookups.read(Inputs(spark, messy_dir))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_plans(spark):
    with spark_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("table")
