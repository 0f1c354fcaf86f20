"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from statspark.session import build_session, ship_package


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="statspark-tests-")
    session = build_session("local[4]", 4, app_name="statspark-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
