import os
import tempfile

import pytest

from geostrata.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="geostrata-test-")
    s = build_session("local[*]", app="geostrata-tests", partitions=8, checkpoint_dir=root)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tiny(data_root):
    """The smallest data folder."""
    return os.path.join(data_root, "sf0.001")
