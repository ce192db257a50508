from __future__ import annotations

import os

import pytest

from tests import made_up
from tradeflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tradeflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Return a directory with a ``trades`` table built by `made_up.generate_edge_case_feed`."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    made_up.append_table_file(tables_dir, "trades", made_up.generate_edge_case_feed())
    return str(tables_dir)
