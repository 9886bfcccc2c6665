import os

import pytest

from roster.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[*]", shuffle_partitions=8, app="roster-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
