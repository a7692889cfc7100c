from types import SimpleNamespace

import pytest

from tillhouse.relational.frames import ensure_parallelism
from tillhouse.session import get_checkpoint_dir, workspace


def test_workspaces_have_unique_paths_under_checkpoint_dir(spark):
    with workspace(spark, "job") as first_path, workspace(spark, "job") as second_path:
        assert first_path != second_path
        assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_applies_defaults_without_overriding_existing_config(spark):
    session = spark.newSession()
    configured_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    unset_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(configured_key, "false")
    session.conf.unset(unset_key)
    with workspace(session, "job"):
        assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
            "false",
            "TIMESTAMP_MICROS",
        )
    assert (session.conf.get(configured_key), session.conf.get(unset_key, None)) == (
        "false",
        None,
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        2 * ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        >= parallelism
    )
