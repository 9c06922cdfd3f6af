"""Shared fixtures: one local session for the whole run, and the test tables.

The folder holding the sf0.001, sf0.01, sf0.1 (and odd) table sets comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from logweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logweave-tests-")
    session = build_session("local[4]", "logweave-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
