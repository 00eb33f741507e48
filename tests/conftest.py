"""Shared pytest fixtures for the Spark session and test data folders."""

import os

import pytest

from larder.session import build_session
from larder.sources.workspace import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", conf)


def get_data_folder(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_data():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data():
    return get_data_folder("sf0.1")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
