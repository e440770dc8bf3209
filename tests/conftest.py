import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.landed import LandedTables
from starmart.storage.location import Location
from tests.support.sources import EDGE_CASE_SOURCES, SMALL_SOURCES, write_sources

# The tests run thousands of tiny jobs. These settings reduce the per-job overhead.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.broadcast.compress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
        " -XX:+UseParallelGC -Xms2g -Djdk.lang.Process.launchMechanism=VFORK"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate large dimension tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("small"), SMALL_SOURCES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("awkward"), EDGE_CASE_SOURCES)


@pytest.fixture
def small(spark, small_dir):
    return LandedTables(spark, small_dir)
