import os

import pytest

from fleetlife.operators.joins import BROADCAST_SETTING
from fleetlife.session import get_session
from tests import awkward

SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward_dir", "data_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins by treating every table as over the size threshold."""
    configure(BROADCAST_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE partition coalescing so that small shuffles still span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
