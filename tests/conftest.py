import os
import tempfile

import pytest

from saleslake.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="saleslake-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        app_name="saleslake-tests",
        extra={"spark.checkpoint.dir": root, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
