"""Shared Spark session and test warehouse fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from linecycle.session import build_session
from linecycle.sources.folders import cleanup_scratch_folders
from linecycle.sources.tables import literal_table
from tests.support.rough import write_dirty_warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Tests compile thousands of small plans and run each once, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition on 2024-03-10, within the data's date range. Results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Use all cores and allow one retry per task.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch_folders(session)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a warehouse with about 2,000 subscriber lines."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a warehouse large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def rough(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small warehouse with nulls, ties, duplicates and boundary values."""
    return write_dirty_warehouse(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a warehouse with no subscriber lines or activity."""
    return write_dirty_warehouse(tmp_path_factory.mktemp("empty"), seed=1, lines=0)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """``frame(schema, *rows)`` builds a DataFrame."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """``configure(settings)`` overrides the session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
