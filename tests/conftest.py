import os

import pytest

from starcart.operators import timeline
from starcart.plans.queries import build_warehouse
from starcart.session import get_session
from starcart.sources.datasets import open_warehouse
from tests import awkward
from tests.support import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def every_key_busy(monkeypatch):
    """Treat every key as skewed, so all timelines are split as they are for hot keys in large tables."""
    find_hot_keys = timeline._busy_keys
    monkeypatch.setattr(
        timeline,
        "_busy_keys",
        lambda df, keys, config: find_hot_keys(df, keys, config._replace(busy_rows=0)),
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def shop_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return awkward.tables(seed=int(os.environ.get("TEST_SEED", "1")))


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def built_warehouse(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    build_warehouse(spark, awkward_dir, warehouse_dir)
    return open_warehouse(spark, warehouse_dir)
