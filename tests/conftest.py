"""Shared fixtures: one local session per test run with a fresh checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from cadenza.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    session = build_session("local[4]", app_name="cadenza-tests", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
