"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from souk.config import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf* table folders")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="souk-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = data_root() / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(folder)
