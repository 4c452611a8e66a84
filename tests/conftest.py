import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from keyfold import session as keyfold_session


@pytest.fixture(scope="session")
def spark():
    session = keyfold_session.build_session("local[4]", app_name="keyfold-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    # The folder holding sf0.001, sf0.01 and sf0.1; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    # A small copy of the tables with NULLs, repeated rows and repeated keys.
    return os.path.join(data_root, "odd")
