import os
from pathlib import Path

import pytest

from foldbook import Tracker, settings
from foldbook.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture
def tracker(spark, tmp_path) -> Tracker:
    return Tracker(spark, str(tmp_path / "tracker"))


@pytest.fixture
def configure(spark):
    """Set Spark session config values for the duration of one test."""
    changed_keys = []

    def set_value(key: str, value) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_value
    for key in reversed(changed_keys):
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths on small inputs by splitting groups and disabling broadcast joins."""
    configure(settings.MIN_BLOCK_ROWS, 4)
    configure(settings.MAX_BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
