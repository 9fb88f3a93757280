"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidemark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    if not session.conf.get("spark.tidemark.store.dir", None):
        session.conf.set("spark.tidemark.store.dir", tempfile.mkdtemp(prefix="tidemark-store-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sf_dir("sf0.001")
