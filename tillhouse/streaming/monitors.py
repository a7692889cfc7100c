"""Streaming counts over event-time windows, backed by Spark's state store.

There is no watermark, because messages must be counted however late they arrive. State therefore
grows without bound, so use the RocksDB state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import total
from tillhouse.functions.times import MICROS_PER_MINUTE, floor_timestamp, utc_day_text
from tillhouse.operators.envelopes import decode, transform_and_union_topics
from tillhouse.operators.topic_health import deliveries
from tillhouse.relational.skew import KeySet
from tillhouse.schemas import TIMESTAMP, LONG, PURCHASE_RECORDS, STRING, build_schema
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.memory import deduplicate_stream, read_log_range
from tillhouse.streaming.runner import StreamRunner, write_once
from tillhouse.tables import ASC, PURCHASES, TableSpec

TOPIC_THROUGHPUT = TableSpec(
    "topic_throughput",
    build_schema(
        topic=STRING,
        window_start=TIMESTAMP,
        deliveries=LONG,
        accepted=LONG,
        rejected=LONG,
        value_bytes=LONG,
    ),
    "topic",
    clustering=(("window_start", ASC),),
)

VELOCITY_ALERTS = TableSpec(
    "velocity_alerts",
    build_schema(
        customer_id=STRING, window_start=TIMESTAMP, purchases=LONG, stores=LONG
    ),
    "customer_id",
    clustering=(("window_start", ASC),),
)

_VELOCITY_COUNTS = TableSpec(
    "velocity_alerts_tallies",
    build_schema(
        window_start=TIMESTAMP,
        customer_id=STRING,
        write_id=STRING,
        purchases=LONG,
        stores=LONG,
    ),
    "window_start",
    clustering=(("customer_id", ASC), ("write_id", ASC)),
    folder_of=utc_day_text,
)

WORKING_TABLES = (_VELOCITY_COUNTS,)


def start_throughput(
    runner: StreamRunner,
    customer_topic: Topic,
    purchase_topic: Topic,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Track deliveries, rejections and bytes per topic and minute in `TOPIC_THROUGHPUT`."""
    streams = (
        runner.subscribe(TOPIC_THROUGHPUT.name, topic)
        for topic in (customer_topic, purchase_topic)
    )
    metrics_per_minute = (
        transform_and_union_topics(*streams, deliveries)
        .groupBy(
            "topic",
            floor_timestamp("msg_time", MICROS_PER_MINUTE).alias("window_start"),
        )
        .agg(
            count("*").alias("deliveries"),
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
            total("value_bytes").alias("value_bytes"),
        )
    )
    return runner.into_table(
        metrics_per_minute, warehouse.table(TOPIC_THROUGHPUT), mode="update"
    )


def start_velocity_alerts(
    runner: StreamRunner,
    topic: Topic,
    warehouse: Warehouse,
    min_purchases: int = 5,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> StreamingQuery:
    """Flag customers with at least `min_purchases` distinct purchases per window in `VELOCITY_ALERTS`.

    Streaming does not support distinct aggregations, so purchase IDs and stores are unpivoted into
    separate rows and deduplicated. Each batch then adds its new values to the window's counts.
    This also distributes a hot customer's state across all tasks.
    """
    messages = runner.subscribe(VELOCITY_ALERTS.name, topic)
    purchases = decode(messages, PURCHASE_RECORDS.only("customer_id", "store_location"))
    key_cols = VELOCITY_ALERTS.key
    unpivoted_df = (
        purchases.where(PURCHASES.has_usable_key())
        .withColumn(
            "window_start", window("msg_time", window_duration, slide_duration)["start"]
        )
        .unpivot(key_cols, ["purchase_id", "store_location"], "field", "value")
        .dropna()
    )
    counts_table, alerts_table = map(
        warehouse.table, (_VELOCITY_COUNTS, VELOCITY_ALERTS)
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        batch_counts = batch.groupBy(*key_cols).agg(
            lit(write_id).alias("write_id"),
            count_if(col("field") == "purchase_id").alias("purchases"),
            count_if(col("field") == "store_location").alias("stores"),
        )
        new_counts = counts_table.written(
            write_once(counts_table, batch_counts, write_id)
        )
        totals = (
            KeySet.of(new_counts, key_cols)
            .rows_of(
                read_log_range(counts_table, new_counts, "window_start", "window_start")
            )
            .groupBy(*key_cols)
            .agg(F.sum("purchases").alias("purchases"), F.sum("stores").alias("stores"))
        )
        alerts_table.upsert(totals.where(col("purchases") >= min_purchases), write_id)

    deduplicated_df = deduplicate_stream(unpivoted_df)
    return runner.for_each_batch(
        alerts_table.spec.name,
        deduplicated_df,
        process_batch,
        [counts_table, alerts_table],
        mode="update",
    )
