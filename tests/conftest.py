import os
import tempfile

import pytest

from paylens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, ...) or its sibling ``odd``."""
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "paylens-tests", shuffle_partitions=8, shared=tempfile.mkdtemp(prefix="paylens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
