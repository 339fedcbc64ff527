import os
import tempfile

import pytest

from starload.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="starload-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starload-test-")
