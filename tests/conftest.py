from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from metrotrek.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import assert_scalable, write_sheets

# Disable broadcast joins and partition coalescing so that small tables are planned like large ones.
_LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a large UTC offset to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tune for many short jobs: fast JIT compilation, a large codegen cache and low memory retention.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    configure(_LARGE_DATA_CONF)


@pytest.fixture
def scalable_writes(monkeypatch):
    """Check the query plan of every write, since a job may return only a scan of its written output."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a separate SparkSession with the ``many_tasks`` settings always applied."""
    session = spark.newSession()
    for key, value in _LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to sample sheets with a few thousand metros."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables as sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to small sheets with many nulls, duplicates, ties and malformed values."""
    return write_sheets(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a folder of empty sheets."""
    return write_sheets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sheets(tmp_path_factory):
    """Return a factory that writes sheets from rows keyed by table name; omitted tables are empty."""
    return lambda **tables: write_sheets(tmp_path_factory.mktemp("sheets"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
