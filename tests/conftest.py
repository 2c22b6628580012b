"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from modelmill.session import build_session
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "modelmill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so run the tests in a non-UTC zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tables, output_dir)
    return str(output_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
