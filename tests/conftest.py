"""Shared fixtures for the Spark session, test warehouses and datasets."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.messy import generate_messy_tables, write_tables
from tillhouse import Warehouse, build_session
from tillhouse.sources.scratch import ScratchDir

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_JVM_OPTIONS = (
    # Test data is tiny, so fast JIT compilation matters more than fully optimized code.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop starts a chmod process for every local file it writes.
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    spark.conf.set(_BROADCAST_THRESHOLD, "-1")
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small datasets keep multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def sample_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(generate_messy_tables(seed=1), tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: [] for name in generate_messy_tables(seed=1)}
    return write_tables(tables, tmp_path_factory.mktemp("empty"))
