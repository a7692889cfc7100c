"""Helpers to start checkpointed streaming queries and supervise them as a single job."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import workspace
from tillhouse.sources.keyed_table import Commit, KeyedTable
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import ConnectorTable, Warehouse

POLL_SECONDS = 0.05

# Receives a micro-batch and a write ID that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamRunner:
    """Starts named streaming queries, each with its own checkpoint under `checkpoint_root`.

    With a trigger `interval` such as "30 seconds", queries run until stopped. Without one, they
    process all available input and then terminate, which suits a scheduled job.
    """

    spark: SparkSession
    checkpoint_root: str
    interval: str | None = None

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root}/{name}"

    def subscribe(self, name: str, topic: Topic) -> DataFrame:
        """Read `topic` as a stream, using the checkpoint of the query `name`."""
        return topic.read_stream(self.spark, self.checkpoint(name))

    def writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer with the query's checkpoint and trigger set. The caller adds the sink."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint(name))
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        upkeep: Sequence[KeyedTable | ConnectorTable] = (),
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query `name`, passing each micro-batch to `handler`.

        The tables in `upkeep` are compacted when due, but only after a batch is fully written.
        Until then, a replay may still need the row versions that compaction removes.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but gets a new query ID, so write IDs stay unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch, f"{query_id}.{batch_id}")
            for table in upkeep:
                table.compact_if_due()

        return (
            self.writer(name, df).outputMode(mode).foreachBatch(process_batch).start()
        )

    def into_table(
        self, df: DataFrame, table: KeyedTable, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query, named after `table`, that upserts `df` into the table."""
        return self.for_each_batch(
            table.spec.name, df, partial(write_once, table), [table], mode
        )


def write_once(table: KeyedTable, batch: DataFrame, write_id: str) -> Commit:
    """Upsert a batch idempotently. Replays are still evaluated so that Spark commits their state."""
    if table.find(write_id):
        batch.write.format("noop").mode("append").save()
    return table.upsert(batch, write_id)


def await_streams(
    *queries: StreamingQuery, stop: threading.Event | None = None
) -> None:
    """Block until all queries terminate or `stop` is set, then stop any that are still running.

    If a query fails, the others are stopped and its error is raised. An interrupted batch is
    replayed on restart.
    """
    stop = stop or threading.Event()
    try:
        active_queries = list(queries)
        while active_queries and not stop.is_set():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list for tracking started queries, and stop them all if a later one fails to start."""
    started_queries: list[StreamingQuery] = []
    try:
        yield started_queries
    except BaseException:
        for query in started_queries:
            query.stop()
        raise


@contextmanager
def stream_workspace(
    spark: SparkSession, name: str
) -> Iterator[tuple[StreamRunner, Warehouse]]:
    """Yield a runner and an empty warehouse in a fresh workspace, for a one-off run."""
    with workspace(spark, name) as workspace_dir:
        yield StreamRunner(spark, f"{workspace_dir}/checkpoints"), Warehouse(
            spark, workspace_dir
        )
