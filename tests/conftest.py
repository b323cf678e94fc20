import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from claimrisk.session import build_session

    # A local session without spark.checkpoint.dir gets a fresh folder of its own
    # (see claimrisk.session.storage_root); a configured one is used as is.
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="claimrisk-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    from oracle import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from oracle import data_dir

    path = data_dir("odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data set")
    return path
