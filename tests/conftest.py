import os
import tempfile
from pathlib import Path

import pytest

from kinlink.session import build_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("kinlink-tests", master="local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kinlink-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return Path(tempfile.mkdtemp(prefix="kinlink-scratch-"))
