"""Shared fixtures: one local Spark session and the test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from glyphkit.session import build_session
    folder = str(tmp_path_factory.mktemp("shared"))
    session = build_session("glyphkit-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder})
    session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    from tests.compare import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.compare import data_dir
    return data_dir("odd")
