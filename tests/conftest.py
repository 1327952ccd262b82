"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tarnhouse.session import build_session
from tarnhouse.sources.lake import Lake
from tests.landing import LandingZone
from tests.spoiling import land_dirty_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the JVM's optimising JIT compiler, and write many small files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one that is far from UTC and observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins, so small inputs are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def spoiled_tables(
    spark: SparkSession, small_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    landing_zone = LandingZone(tmp_path_factory.mktemp("spoiled"))
    land_dirty_data(landing_zone, small_tables)
    return landing_zone.dir


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(tmp_path / "source")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))
