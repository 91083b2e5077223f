import os

import pytest

from tests.odd_tables import write_tables
from tests.support import LARGE_INPUT_CONF, settings, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield
