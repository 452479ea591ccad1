"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lakekit.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lakekit-tests-")
    session = build_session(
        "lakekit-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The smallest scale, for fast oracle comparisons."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    """The scale the queries are checked at."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(_data_root(), "odd")


@pytest.fixture
def workdir(spark):
    from lakekit.session import scratch_dir

    return scratch_dir(spark, "test")
