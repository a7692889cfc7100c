"""Helpers for state across micro-batches: stateful deduplication and day-partitioned log reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.times import utc_day_text
from tillhouse.schemas import LONG
from tillhouse.sources.keyed_table import PARTITION_COL, KeyedTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, causing skew if a stuck
    producer floods a batch with them. An aggregation combines them before the shuffle. In a
    stream, `current_timestamp` is the batch timestamp and is stable across replays.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def read_log_range(
    log_table: KeyedTable, intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Read log rows from the minimum `start_col` to the maximum `end_col` of `intervals`, inclusive.

    Rows are not deduplicated. The log's partition key is a timestamp and its files are partitioned
    by day, so days outside the range are pruned.
    """
    bounds = intervals.agg(
        unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
    ).first()
    start_ts, end_ts = (timestamp_micros(lit(micros).cast(LONG)) for micros in bounds)
    df = log_table.versions(
        folders=col(PARTITION_COL).between(utc_day_text(start_ts), utc_day_text(end_ts))
    )
    return df.where(col(log_table.spec.partition_key).between(start_ts, end_ts)).select(
        *log_table.spec.columns
    )
