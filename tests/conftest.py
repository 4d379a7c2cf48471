"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dukaflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "dukaflow-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dukaflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dukaflow-run-")
