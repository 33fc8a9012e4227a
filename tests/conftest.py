"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starloom.session import SPARK_CONF
from tests.compare import Duck
from tests.made_up import write_large_text_tables, write_tables
from tests.roughened import write_edge_case_tables

# The tests write thousands of tiny tables, for which _SUCCESS markers and parallel file listing
# jobs only add overhead.
FAST_LOCAL_IO_CONF = {
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_LOCAL_IO_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the directory containing the smallest sample tables."""
    return str(data_dir / "sf0.001")


@pytest.fixture
def duck(sample) -> Duck:
    return Duck(sample)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths: no broadcasts, salted hot keys, many tasks and directories."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def colliding_hashes(monkeypatch):
    """Force hash collisions by reducing ``xxhash64`` to two possible values."""
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(original_xxhash64(*columns), F.lit(2))
    )


@pytest.fixture(scope="session")
def wordy(tmp_path_factory) -> str:
    return write_large_text_tables(tmp_path_factory.mktemp("wordy"))


@pytest.fixture(scope="session")
def rough(sample, tmp_path_factory) -> str:
    return write_edge_case_tables(sample, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "rough", "empty"])
def tables(request) -> str:
    """Parametrize over sample tables, a skewed, dirty copy treated as large, and empty tables."""
    if request.param == "rough":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
