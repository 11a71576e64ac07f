import os
import tempfile
from pathlib import Path

import pytest

from hirelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "hirelake-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="hirelake-test-", dir="/tmp")
