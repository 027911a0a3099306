import os
import tempfile

import pytest

from stallsight.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", 4, app_name="stallsight-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stallsight-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
