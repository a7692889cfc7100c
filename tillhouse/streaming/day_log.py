"""A day-partitioned log of streamed rows, used to look up the history of a batch's keys.

Keys are random, so no file ordering could avoid a full scan. Instead, the streaming state indexes
each key's hash to the days on which it was logged, and a batch reads only those partitions. The
state holds no values or plaintext keys and is used only for partition pruning: erased rows and
hash collisions cause extra reads, but never change a result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillhouse.relational.frames import cached
from tillhouse.relational.skew import KeySet
from tillhouse.schemas import LONG, STRING, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import PARTITION_COL, Commit, KeyedTable
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import ASC, TableSpec

LOG_DAY = "log_day"

_KEY_DAY_SCHEMA = build_schema(key_hash=LONG, **{LOG_DAY: STRING})

# Receives a log commit and all logged versions of the keys in that commit.
ChangeHandler = Callable[[Commit, DataFrame], None]


def build_day_log_spec(
    name: str, schema: StructType, key_cols: Sequence[str]
) -> TableSpec:
    """Build a table spec partitioned by `LOG_DAY`, with one current row per key in each partition."""
    log_schema = StructType([StructField(LOG_DAY, STRING), *schema])
    clustering = tuple((column, ASC) for column in key_cols)
    return TableSpec(name, log_schema, LOG_DAY, clustering, folder_of=lambda day: day)


def start_log_stream(
    runner: StreamRunner,
    name: str,
    updates: DataFrame,
    log_table: KeyedTable,
    key_cols: Sequence[str],
    handler: ChangeHandler,
    upkeep: Sequence[KeyedTable] = (),
) -> StreamingQuery:
    """Start a query that upserts `updates` into `log_table` and passes each commit to `handler`.

    Each batch collects a list of distinct days to the driver, which is bounded by the date range.
    """
    days_per_key = (
        _sightings(updates, key_cols)
        .unionByName(
            _build_bootstrap_stream(runner.checkpoint(name), log_table, key_cols)
        )
        .groupBy("key_hash")
        .agg(collect_set(LOG_DAY).alias("_days"))
        .select("_days")
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            (days,) = batch.select(explode("_days")).agg(collect_set("col")).first()
            commit = log_table.upsert(batch.where(col("_days").isNull()), write_id)
        history = log_table.versions(folders=col(PARTITION_COL).isin(days)).where(
            col(LOG_DAY).isin(days)
        )
        handler(commit, KeySet.of(log_table.written(commit), key_cols).rows_of(history))

    combined_df = updates.unionByName(days_per_key, allowMissingColumns=True)
    return runner.for_each_batch(
        name, combined_df, process_batch, [log_table, *upkeep], mode="update"
    )


def _sightings(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*key_cols).alias("key_hash"), LOG_DAY)


def _build_bootstrap_stream(
    checkpoint: str, log_table: KeyedTable, key_cols: Sequence[str]
) -> DataFrame:
    """Build a stream whose first batch seeds a new checkpoint's state from the existing log."""
    bootstrap_dir = Folder(log_table.spark, f"{checkpoint}/inherited")
    bootstrap_dir.create()
    has_started = any(
        map(str.isdigit, Folder(log_table.spark, f"{checkpoint}/offsets").names())
    )
    if log_table.commits() and not has_started:
        _sightings(log_table.versions(), key_cols).write.mode("append").parquet(
            bootstrap_dir.path
        )
    return log_table.spark.readStream.schema(_KEY_DAY_SCHEMA).parquet(
        bootstrap_dir.path
    )
