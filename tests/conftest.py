import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("loanscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with daylight saving: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root):
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_root):
    return os.path.join(test_data_root, "odd")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="loanscope-test-")
