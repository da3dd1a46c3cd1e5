"""Shared fixtures for the Spark session and source data directories."""

import os

import pytest

from leadhouse.session import build_session
from leadhouse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Beirut's DST gap (00:00 to 01:00 on 2022-03-27) exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Beirut",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as "sf0.001" to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
