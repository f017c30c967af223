import os

import pytest

from cohortlab.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="cohortlab-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
