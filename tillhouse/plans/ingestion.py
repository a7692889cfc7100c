"""Consumer jobs that decode messages and stream them into the warehouse."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators import envelopes
from tillhouse.operators.copies import TARGET_TABLES_BY_KIND
from tillhouse.operators.producer import publish_records
from tillhouse.operators.reports import rank_categories_by_revenue
from tillhouse.relational.frames import ensure_parallelism
from tillhouse.relational.versions import POSITION_COL
from tillhouse.schemas import CUSTOMER_RECORDS, PURCHASE_RECORDS, RecordKind
from tillhouse.sources.dataset import (
    get_input_topic,
    get_input_topics,
    read_input,
    read_messages,
)
from tillhouse.sources.topics import FolderTopic, get_offsets_at_time
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import start_event_log, start_topic_ingest
from tillhouse.streaming.relays import MESSAGE_ARCHIVE, start_archive
from tillhouse.streaming.runner import await_streams, stream_workspace
from tillhouse.tables import CUSTOMERS, PURCHASES, STREAMING_EVENTS


def decode_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted customer messages into typed rows with their partition and offset."""
    messages = read_messages(spark, data_dir, CUSTOMER_RECORDS)
    return envelopes.decode(messages, CUSTOMER_RECORDS).drop("topic")


def decode_purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted purchase messages into typed rows with their partition and offset."""
    messages = read_messages(spark, data_dir, PURCHASE_RECORDS)
    return envelopes.decode(messages, PURCHASE_RECORDS).drop("topic")


def known_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs on the customer topic, which purchase generation samples from."""
    return envelopes.get_known_customer_ids(
        read_messages(spark, data_dir, CUSTOMER_RECORDS)
    )


def ingest_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer topic into a table with one current row per customer."""
    return _run_ingestion(spark, data_dir, CUSTOMER_RECORDS).table(CUSTOMERS).read()


def ingest_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase topic into its three tables; return their union with `table_name`."""
    warehouse = _run_ingestion(spark, data_dir, PURCHASE_RECORDS)
    table_dfs = [
        warehouse.table(spec)
        .read()
        .withColumn("table_name", lit(spec.name))
        .withColumnRenamed("purchase_time", "purchase_date")
        for spec in TARGET_TABLES_BY_KIND[PURCHASE_RECORDS.name]
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
    )
    return combined_df.select("table_name", "date_bucket", *PURCHASES.columns)


def records_to_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the stored purchases, ingest them and rank categories by revenue."""
    purchases = ensure_parallelism(read_input(spark, data_dir, "stored_purchases"))
    with stream_workspace(spark, "end-to-end") as (runner, warehouse):
        topic = FolderTopic(PURCHASE_RECORDS.name, f"{warehouse.root}/topics")
        publish_records(topic, purchases, PURCHASE_RECORDS)
        await_streams(
            start_topic_ingest(runner, topic, PURCHASE_RECORDS, warehouse, (PURCHASES,))
        )
        return rank_categories_by_revenue(warehouse.table(PURCHASES).read())


def subscribe_from_latest(
    spark: SparkSession, data_dir: str, joined_at: datetime = datetime(2025, 1, 8)
) -> DataFrame:
    """Archive raw purchase messages, starting from the latest offsets as of `joined_at`."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    subscribed_topic = replace(
        topic, starting_offsets=get_offsets_at_time(topic.read(spark), joined_at)
    )
    with stream_workspace(spark, "archive") as (runner, warehouse):
        await_streams(start_archive(runner, subscribed_topic, warehouse))
        return warehouse.table(MESSAGE_ARCHIVE).read()


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics' envelopes into the event log and return it with source message IDs."""
    with stream_workspace(spark, "event-log") as (runner, warehouse):
        await_streams(start_event_log(runner, *get_input_topics(data_dir), warehouse))
        event_log = warehouse.table(STREAMING_EVENTS).read(bookkeeping=True)
    message_id_cols = [
        f"{POSITION_COL}.{name}" for name in envelopes.MESSAGE_ID_COLUMNS
    ]
    return event_log.select(*message_id_cols, *STREAMING_EVENTS.columns)


def _run_ingestion(spark: SparkSession, data_dir: str, kind: RecordKind) -> Warehouse:
    with stream_workspace(spark, "ingest") as (runner, warehouse):
        await_streams(
            start_topic_ingest(runner, get_input_topic(data_dir, kind), kind, warehouse)
        )
        return warehouse
