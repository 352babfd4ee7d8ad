"""Shared fixtures: a local session pinned to UTC and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from martlake.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="martlake-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="martlake-test-")
