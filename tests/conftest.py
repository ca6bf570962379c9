"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from continuum.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 table sets")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="continuum-tests",
                            extra={"spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="continuum-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="continuum-test-")
