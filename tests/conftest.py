"""Shared Spark session and dataset fixtures. TEST_DATA_DIR contains the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shopgraph.operators.skew import SINGLE_TASK_ROWS_SETTING
from shopgraph.plans.queries import load_graph
from shopgraph.session import build_session
from shopgraph.sources.scratch import CHECKPOINT_DIR_CONF
from shopgraph.sources.store import Store
from tests import datasets

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so test in one with a UTC offset and daylight saving time.
    "spark.sql.session.timeZone": "America/Chicago",
    # Split skewed groups regardless of input size, so the tests exercise the same code paths as large inputs.
    SINGLE_TASK_ROWS_SETTING: "0",
}
# The tests run thousands of tiny jobs, which are fastest with a large heap and only the C1 JIT compiler.
JVM_OPTIONS = (
    "-Xmx8g -XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    os.environ.setdefault("_JAVA_OPTIONS", JVM_OPTIONS)
    session = build_session("shopgraph-tests", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir) -> str:
    """Return the path of the dataset with nulls, duplicate rows and duplicate keys, or ``small_dir`` if missing."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir if os.path.isdir(data_dir) else small_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "graph"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(
        small_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return datasets.write_empty_dataset(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def graph_dir(spark, small_dir, tmp_path_factory) -> str:
    """Load the small dataset into a shared store and return its path. Tests must treat it as read-only."""
    store_dir = str(tmp_path_factory.mktemp("graph"))
    load_graph(spark, small_dir, store_dir)
    return store_dir
