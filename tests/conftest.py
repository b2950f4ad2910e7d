"""Shared fixtures for the Spark session and test deliveries."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flatsift import build_session
from flatsift.distributed.lookup import BROADCAST_LIMIT_SETTING
from flatsift.jobs import versions
from flatsift.session import overridden
from tests.deliveries import generate_dirty_tables, write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor to the path of its sample delivery."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path of a small delivery with many ties, duplicates, nulls and malformed values."""
    return write_delivery(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture
def deliver(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes the given tables as a new delivery and returns its path."""
    return lambda **tables: write_delivery(
        tmp_path_factory.mktemp("delivery"), **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def log_scans(monkeypatch) -> list[int]:
    """Record the row count of the version log each time a job runs a lookup join on it."""
    row_counts = []
    original_join = versions.lookup_join

    def counting_join(log_df, *args):
        row_counts.append(log_df.count())
        return original_join(log_df, *args)

    monkeypatch.setattr(versions, "lookup_join", counting_join)
    return row_counts


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing so small inputs exercise the large-data code paths."""
    config = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, config):
        yield
