from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mastline.session import get_session
from mastline.tuning import BROADCAST_BYTES, BUSY_ROWS
from tests.awkward_fleet import write_edge_case_fleet
from tests.builders import tuned

# Small enough that every machine with a few dozen samples is split into partitions of one or two rows.
TINY_SCALE_DIVISOR = 32


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Results are in UTC, so a session time zone with a fractional-hour offset must not change them.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("mastline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(folder)
    return str(folder)


@pytest.fixture
def split(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that nearly every machine is split across tasks."""
    with tuned(spark, {BUSY_ROWS.key: TINY_SCALE_DIVISOR}):
        yield


@pytest.fixture
def salted(spark: SparkSession) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast, forcing salted joins."""
    with tuned(spark, {BROADCAST_BYTES.key: -1}):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test both without and with skew splitting of machines."""
    if request.param == "split":
        request.getfixturevalue("split")
