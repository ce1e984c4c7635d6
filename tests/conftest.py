import os
import tempfile

import pytest

from cadenza.session import get_session
from cadenza.sources.store import Store


def data_dir() -> str:
    # The folder that holds sf0.001, sf0.01 and sf0.1; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    spark = get_session("local[8]", "cadenza-tests", extra={"spark.sql.shuffle.partitions": "8"})
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-ckpt-"))
    yield spark


@pytest.fixture(scope="session")
def sf001(spark):
    return Store(spark, os.path.join(data_dir(), "sf0.01"))


@pytest.fixture(scope="session")
def sf0001(spark):
    return Store(spark, os.path.join(data_dir(), "sf0.001"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cadenza-test-")
