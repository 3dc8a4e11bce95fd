"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds the sample data sets."""

import logging
import os
from pathlib import Path

import pytest

from shelfrank.session import start_session
from tests.odd_shop import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "shelfrank tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on codegen compilation errors, which would otherwise only slow the job down.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_log_level():
    """Restore the library's log level so that changes made by the CLI don't leak between tests."""
    logger = logging.getLogger("shelfrank")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


def sample_data_dir(name):
    """Return the directory of a sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture
def data_dir(tmp_path):
    path = tmp_path / "data"
    path.mkdir()
    return str(path)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
