"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
extract folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package too (state functions, pandas steps).
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)



@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from onboardkit.session import build_session, checkpoint_dir
    session = build_session("local[4]", app_name="onboardkit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
