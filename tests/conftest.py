import os
from pathlib import Path

import pytest

from tests import sites
from threadlens.operators import skew
from threadlens.session import build_session, session_settings
from threadlens.sources.scratch import CHECKPOINT_DIR_CONF

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # DST skips midnight in this zone on some test dates, so unintended time shifts fail a test.
    settings = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: disable auto-broadcast and lower the hot-key threshold."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_site(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return sites.write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory):
    return sites.write_site(
        tmp_path_factory.mktemp("awkward"), **sites.generate_edge_case_tables(seed=1)
    )
