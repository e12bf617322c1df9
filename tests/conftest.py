import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from flowtally.session import create_session

    session = create_session("flowtally-tests", master="local[4]",
                             conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture()
def scratch(spark) -> str:
    from flowtally.session import scratch_path

    return scratch_path(spark, "test")
