"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.metro import MetroDataset
from tracklight.session import (
    BROADCAST_BYTES_KEY,
    RECOMMENDED_SETTINGS,
    ROWS_PER_TASK_KEY,
)

# The suite runs thousands of tiny jobs, so JVM warm-up time matters more than peak throughput.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with an unusual UTC offset to catch results that depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={tmp_dir} {_FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Create a session with 100 rows per task and no broadcasts, so small tables exercise large-table code paths."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, 100)
    session.conf.set(BROADCAST_BYTES_KEY, 0)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def metro() -> MetroDataset:
    return MetroDataset()


@pytest.fixture(scope="session")
def odd_dir(metro: MetroDataset, tmp_path_factory: pytest.TempPathFactory) -> str:
    return metro.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(metro: MetroDataset, tmp_path_factory: pytest.TempPathFactory) -> str:
    return metro.write(tmp_path_factory.mktemp("empty"), with_rows=False)
