import os
import tempfile

import pytest

from replaylens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", 4, app_name="replaylens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="replaylens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
