"""Shared fixtures for the Spark session and test feeds."""

import os
import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.feeds import generate_edge_case_rows, write_feeds
from tollbook.plans.layers import Layers
from tollbook.session import build_session
from tollbook.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# Disable partition coalescing and broadcasts so that small inputs behave like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tollbook.broadcastLimitBytes": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fault-injection tests drop shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "40",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic feeds with about 60,000 events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of realistic feeds large enough to evaluate forecasting or sampling."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Layers:
    return Layers(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    for key, value in CLUSTER_LIKE_CONFIG.items():
        configure(key, value)


@pytest.fixture
def losing_shuffle_output(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output, backing off so every stage can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.15

    fault_thread = threading.Thread(target=drop_shuffle_output)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()


@pytest.fixture(scope="session")
def cluster_like_spark(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONFIG.items():
        session.conf.set(key, value)
    return session
