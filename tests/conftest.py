import os
import tempfile

import pytest

from stratum.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="stratum-tests")
    # plans are compared as text, so they must not be shortened
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir(spark):
    from stratum.session import work_folder
    return work_folder(spark, "test")
