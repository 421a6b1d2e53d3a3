from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from axlecast.operators.skew import MIN_SLICE_ROWS_SETTING
from axlecast.session import build_session
from tests.odd_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low hot-key threshold, so that small inputs trigger slicing and salting."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    return session


def _snapshot_path(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path of the smallest snapshot with enough repairs to train a model."""
    return _snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd_fleet"))
