"""Message topics backed by a Kafka cluster or by a Parquet directory that emulates one.

Both return DataFrames matching `schemas.MESSAGE_SCHEMA`, so every job runs on either backend.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    map_from_arrays,
    pmod,
    raise_error,
    spark_partition_id,
    try_element_at,
    unix_micros,
    when,
)

from tillhouse.functions.times import timestamp_lit
from tillhouse.relational.frames import (
    create_literal_df,
    ensure_parallelism,
    ensure_stable_partitions,
)
from tillhouse.relational.ordered import add_row_numbers_without_shuffle
from tillhouse.schemas import INT, LONG, MESSAGE_SCHEMA, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.tables import TableSpec

StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]

# Producer settings: wait for all replicas, retry, and send compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.buffer.memory": "33554432",
    "kafka.compression.type": "gzip",
    "kafka.request.timeout.ms": "30000",
    "kafka.retry.backoff.ms": "100",
}

# Approximate per-core micro-batch limits when processing a backlog.
BATCH_MESSAGES_PER_CORE = 1_000_000
BATCH_BYTES_PER_CORE = 128 * 2**20

# Maps message column names to the Kafka connector's column names.
KAFKA_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}

_STARTING_OFFSETS_SPEC = TableSpec(
    "starting_offsets",
    build_schema(msg_partition=INT, msg_offset=LONG),
    "msg_partition",
)


@dataclass(frozen=True)
class PublishCounts:
    """Counts of messages sent and of oversized messages quarantined in `rejects`."""

    sent: int
    errors: int


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    By default, a new consumer starts at the latest offsets and does not fail on data loss.
    Messages over `max_message_bytes` are appended to the Parquet directory `rejects`. If `rejects`
    is not set, publishing fails instead; oversized messages are never dropped.
    """

    name: str
    bootstrap_servers: str
    starting_offsets: StartingOffsets = "latest"
    max_message_bytes: int | None = 1_000_000
    source_options: Mapping[str, str] = field(default_factory=dict)
    sink_options: Mapping[str, str] = field(default_factory=dict)
    rejects: str | None = None

    def reader_options(
        self, starting_offsets: StartingOffsets, tasks: int
    ) -> dict[str, str]:
        """Return Kafka source options that split the topic into at least `tasks` Spark partitions."""
        if not isinstance(starting_offsets, str):
            starting_offsets = json.dumps({self.name: dict(starting_offsets)})
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(tasks),
            **self.source_options,
        }

    def writer_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        return {**connection_options, **PRODUCER_OPTIONS, **self.sink_options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        options = self.reader_options("earliest", spark.sparkContext.defaultParallelism)
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**options).load()
        )

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. The connector tracks its own offsets in the checkpoint."""
        num_cores = spark.sparkContext.defaultParallelism
        options = self.reader_options(self.starting_offsets, num_cores)
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", num_cores * BATCH_MESSAGES_PER_CORE
        )
        return kafka_records_to_messages(
            reader.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> PublishCounts:
        """Publish encoded messages. The broker assigns their partition, offset and timestamp."""
        valid_df, rejected_count = _quarantine_oversized(messages, self)
        records = valid_df.withColumnsRenamed(KAFKA_COLUMNS).select("key", "value")
        return PublishCounts(
            _append_and_count(records, "kafka", self.writer_options()), rejected_count
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet at `<root>/<name>`, used as an archive or to emulate a broker.

    Concurrent publishers are not supported. By default, a new consumer starts at the earliest
    offsets. `max_message_bytes` works as in `KafkaTopic`.
    """

    name: str
    root: str
    starting_offsets: StartingOffsets = "earliest"
    partitions: int = 3
    max_message_bytes: int | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    sink_options: Mapping[str, str] = field(default_factory=dict)
    rejects: str | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return ensure_parallelism(self._scan(spark))

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Read the topic as a stream.

        As with Kafka, `starting_offsets` applies only when starting from a new checkpoint.
        """
        path = self.path
        if Folder(spark, self.root).is_file(self.name):
            # The file source accepts a single file only as a glob pattern.
            path = f"{self.root}/{{{self.name}}}"
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if "maxFilesPerTrigger" not in self.source_options:
            num_cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        file_stream = reader.options(**self.source_options).parquet(path)
        messages = ensure_parallelism(file_stream, like=self._scan(spark))
        start_offsets = self._subscription(spark, checkpoint)
        if not start_offsets:
            return messages
        start_offset = _offset_for_partition(start_offsets)
        return messages.where(
            start_offset.isNull() | (col("msg_offset") >= start_offset)
        )

    def publish(self, messages: DataFrame) -> PublishCounts:
        """Append encoded messages, hash-partitioned by key and assigned contiguous offsets."""
        valid_df, rejected_count = _quarantine_oversized(messages, self)
        key = col("msg_key")
        partition_hash = when(key.isNull(), spark_partition_id()).otherwise(F.hash(key))
        partitioned_df = ensure_stable_partitions(valid_df).withColumn(
            "msg_partition", pmod(partition_hash, self.partitions)
        )
        numbered_df = add_row_numbers_without_shuffle(
            partitioned_df, "msg_partition", "number"
        )
        end_offsets = self.end_offsets(messages.sparkSession, remember=True)
        base_offset = coalesce(_offset_for_partition(end_offsets), lit(0))
        output_df = numbered_df.withColumn(
            "msg_offset", base_offset + col("number") - 1
        )
        options = {**self.sink_options, "path": self.path}
        return PublishCounts(
            _append_and_count(
                output_df.select(*MESSAGE_SCHEMA.names), "parquet", options
            ),
            rejected_count,
        )

    def end_offsets(
        self, spark: SparkSession, remember: bool = False
    ) -> dict[int, int]:
        """Return the next offset to be assigned in each partition.

        Publishers set `remember` to persist a snapshot, so later calls can skip older files.
        """
        if not Folder(spark, self.root).exists(self.name):
            return {}
        snapshot_dir = Folder(spark, f"{self.path}/_end_offsets")
        complete_snapshots = filter(
            None, map(snapshot_dir.read, reversed(snapshot_dir.names()))
        )
        last_mtime, saved_offsets = next(map(json.loads, complete_snapshots), (0, []))
        file_mtime = unix_micros("_metadata.file_modification_time")
        recent_by_partition = (
            self._scan(spark).where(file_mtime >= last_mtime).groupBy("msg_partition")
        )
        offsets = dict(saved_offsets)
        for partition, end_offset, mtime in recent_by_partition.agg(
            F.max("msg_offset") + 1, F.max(file_mtime)
        ).collect():
            offsets[partition], last_mtime = max(
                end_offset, offsets.get(partition, 0)
            ), max(last_mtime, mtime)
        if remember:
            snapshot = json.dumps([last_mtime, list(offsets.items())]).encode()
            snapshot_dir.write(f"{last_mtime:020d}-{uuid.uuid4().hex}.json", snapshot)
        return offsets

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def _subscription(self, spark: SparkSession, checkpoint: str) -> dict[int, int]:
        """Load or initialize this checkpoint's starting offsets. An empty dict means earliest."""
        offsets_table = KeyedTable(
            spark, f"{checkpoint}/subscriptions/{self.name}", _STARTING_OFFSETS_SPEC
        )
        if offsets_table.commits():
            return dict(offsets_table.read().collect())
        if self.starting_offsets == "earliest" or Folder(spark, checkpoint).exists(
            "offsets"
        ):
            return {}
        from_latest = self.starting_offsets == "latest"
        start_offsets = (
            self.end_offsets(spark) if from_latest else dict(self.starting_offsets)
        )
        offsets_table.upsert(
            create_literal_df(
                spark, list(start_offsets.items()), _STARTING_OFFSETS_SPEC.schema
            )
        )
        return start_offsets


Topic = KafkaTopic | FolderTopic


def get_offsets_at_time(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return the offset of the first message sent at or after `timestamp` in each partition.

    Falls back to the end offset for partitions with no such message.
    """
    first_offset = F.min(
        when(col("msg_time") >= timestamp_lit(timestamp), col("msg_offset"))
    )
    offsets_df = messages.groupBy("msg_partition").agg(
        coalesce(first_offset, F.max("msg_offset") + 1)
    )
    return dict(offsets_df.collect())


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Select and rename Kafka connector columns to match `MESSAGE_SCHEMA`."""
    return records.select(
        *(
            col(kafka_col).alias(message_col)
            for message_col, kafka_col in KAFKA_COLUMNS.items()
        )
    )


def _quarantine_oversized(messages: DataFrame, topic: Topic) -> tuple[DataFrame, int]:
    """Write oversized messages to `topic.rejects`; return the valid messages and rejected count."""
    if topic.max_message_bytes is None:
        return messages, 0
    is_oversized = (length("msg_value") > topic.max_message_bytes).eqNullSafe(True)
    if topic.rejects is None:
        size_error = raise_error(
            f"a message is too large for {topic.name}, which has no rejects"
        )
        return messages.where(when(is_oversized, size_error).otherwise(True)), 0
    rejected_count = _append_and_count(
        messages.where(is_oversized), "parquet", {"path": topic.rejects}
    )
    return messages.where(~is_oversized), rejected_count


def _append_and_count(
    df: DataFrame, sink_format: str, options: Mapping[str, str]
) -> int:
    """Append `df` to a sink and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.format(sink_format).options(**options).mode("append").save()
    return observation.get["rows"]


def _offset_for_partition(offsets: Mapping[int, int]) -> Column:
    """Look up each row's partition in `offsets`, returning null if it is missing."""
    partitions = lit(list(offsets)).cast("array<int>")
    values = lit(list(offsets.values())).cast("array<bigint>")
    return try_element_at(map_from_arrays(partitions, values), "msg_partition")
