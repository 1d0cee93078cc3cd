import os
from pathlib import Path

import pytest

from tests.market import generate_edge_case_dataset
from tests.support import write_exports
from tillhouse import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_root():
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Export a small edge-case dataset with nulls, duplicates, dirty values and hot keys, and return its directory."""
    return write_exports(tmp_path_factory.mktemp("odd"), **generate_edge_case_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
