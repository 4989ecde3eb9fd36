"""Shared fixtures: one local Spark session and the input-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from surveycat.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "surveycat-tests", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="surveycat-test-")
    session.conf.set("surveycat.output.dir", os.path.join(scratch, "out"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(data_root, request) -> str:
    """Input tables as they usually are, and with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)
