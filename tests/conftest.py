import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tallyhouse.config import apply_recommended_conf


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("tallyhouse-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    apply_recommended_conf(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine; a real cluster names its own shared folder.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tallyhouse-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_dir(request):
    """The regular tables and, when present, the small copy with NULLs and repeated keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not available")
    return path
