"""Helpers for caching, checkpointing, writing and repartitioning DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tillhouse.session import new_scratch_path, get_checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_stable_partitions(rows: DataFrame) -> DataFrame:
    """Ensure that each row stays in the same partition every time `rows` is evaluated.

    Row-wise transformations of file scans or ranges are already stable. Any other plan is
    materialized.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    is_file_scan = plan.nodeName() == "LogicalRelation" and rows.inputFiles()
    return rows if is_file_scan or plan.nodeName() == "Range" else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is inflated by every join in a loop.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "rows"))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Unlike with `createDataFrame`, the result has a known size and needs no Python workers.
    """
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    struct_array = array(*structs).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def ensure_parallelism(source: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a source with too few partitions for costly per-row work, such as JSON parsing.

    A source with enough partitions for half of the cores is returned unchanged, which avoids
    shuffling large inputs. A stream has no partition count yet, so the count is taken from the
    batch DataFrame `like`.
    """
    num_cores = source.sparkSession.sparkContext.defaultParallelism
    num_partitions = (source if like is None else like).rdd.getNumPartitions()
    return (
        source.repartition(num_cores) if 0 < 2 * num_partitions < num_cores else source
    )
