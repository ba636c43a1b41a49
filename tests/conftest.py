import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from marquee.session import local_session

    session = local_session("*", shuffle_partitions=8, app="marquee-tests")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder inside the session's checkpoint folder for one test."""
    import uuid

    from marquee.session import checkpoint_dir

    return os.path.join(checkpoint_dir(spark), "test-" + uuid.uuid4().hex[:10])
