from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sharetide.runtime import BROADCAST_ROWS, POINTS_PER_TASK, ROWS_PER_TASK
from sharetide.session import build_session
from tests import awkward
from tests.panels import SIX_ACTORS, make_panel, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in awkward.generate_tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task and broadcast thresholds so that a few dozen rows exceed them."""
    limits = {
        ROWS_PER_TASK: 20,
        POINTS_PER_TASK: 40,
        BROADCAST_ROWS: 6,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture
def six_actors(spark: SparkSession) -> DataFrame:
    return make_panel(spark, SIX_ACTORS)
