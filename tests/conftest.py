import os
import tempfile

import pytest

from cohortlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="cohortlens-tests")
    yield session


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.support import data_dir
    return data_dir("odd")


@pytest.fixture()
def scratch():
    """A fresh folder per test for files the code under test writes."""
    return tempfile.mkdtemp(prefix="cohortlens-test-")


def pytest_configure(config):
    os.environ.setdefault("PYSPARK_PYTHON", "python")
