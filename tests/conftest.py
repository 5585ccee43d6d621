import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from theftstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="theftstar-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="theftstar-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
