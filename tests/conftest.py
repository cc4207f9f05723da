"""Shared fixtures for the Spark session, sample data and small per-test datasets."""

import os
from pathlib import Path

import pytest

from shelfline import build_session
from shelfline.operators import ordering
from tests.support.tables import write_dataset

# This time zone has a DST gap on 9 March 2025, which must not affect wall-clock timestamps.
TEST_SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    return build_session(TEST_SPARK_CONFIG)


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that resolves the sample data path for a scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: str(Path(data_dir) / f"sf{scale}")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path_factory):
    """Return a factory that writes a dataset from per-table rows; see `write_dataset`."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_config = {}

    def set_config(key, value):
        original_config.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure, monkeypatch):
    """Simulate large inputs by keeping eight shuffle partitions and splitting small hot groups."""
    monkeypatch.setattr(ordering, "MIN_HOT_ROWS", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
