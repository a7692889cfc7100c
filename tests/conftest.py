import os

import pytest

from tests.odd_data import write_edge_case_data
from tillhouse.session import build_session
from tillhouse.sources import folders
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Compilation dominates small queries, so limit JIT compilation and cache generated code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_data(data_root):
    """Path to a dataset with a few thousand purchases."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_shop_data(data_root):
    """Path to a dataset with enough history for model evaluation."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to a small edge-case dataset with many nulls, ties and duplicate keys."""
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def runner(spark, tmp_path):
    return StreamRunner(spark, str(tmp_path / "checkpoints"))


@pytest.fixture
def start_new_run(monkeypatch):
    """Return a callable that simulates a restart, attributing existing output to a previous run."""
    return lambda: monkeypatch.setattr(folders, "_made_in_this_run", set())


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large tables."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
