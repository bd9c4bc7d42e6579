from __future__ import annotations

import pytest

from tallyhouse.warehouse.store import Warehouse
from tests import support
from tests.awkward import write_edge_case_deliveries


@pytest.fixture(scope="session")
def spark():
    return support.start_session()


@pytest.fixture(scope="session")
def supplied() -> str:
    return support.data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_deliveries(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Disable partition coalescing and auto-broadcast joins to mimic plans for large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
