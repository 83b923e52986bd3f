import os
import tempfile

import pytest

from blogsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="blogsift-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blogsift-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="blogsift-case-")
