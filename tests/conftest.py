import os

import pytest

from complaintlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="complaintlens-tests", cores="*", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
