"""Readers for a data directory: stored tables, topic archives and side inputs as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.schemas import RECORD_KINDS, RecordKind
from tillhouse.sources.topics import FolderTopic
from tillhouse.tables import CUSTOMERS, PURCHASES, STREAMING_EVENTS, TableSpec

INPUT_TABLES = {
    "stored_customers": schemas.CUSTOMER_SCHEMA,
    "stored_purchases": schemas.PURCHASE_SCHEMA,
    "stored_events": schemas.EVENT_SCHEMA,
    "customer_messages": schemas.MESSAGE_SCHEMA,
    "purchase_messages": schemas.MESSAGE_SCHEMA,
    "dump_files": schemas.DUMP_FILE_SCHEMA,
    "order_lines": schemas.ORDER_LINE_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "category_rules": schemas.CATEGORY_RULE_SCHEMA,
}

_TOPIC_ARCHIVE_TABLES = {
    "customers": "customer_messages",
    "purchases": "purchase_messages",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory using its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> list[tuple[TableSpec, DataFrame]]:
    """Read the three stored warehouse tables as (spec, DataFrame) pairs for `Warehouse.load`."""
    return [
        (CUSTOMERS, read_input(spark, data_dir, "stored_customers")),
        (PURCHASES, read_input(spark, data_dir, "stored_purchases")),
        (STREAMING_EVENTS, read_input(spark, data_dir, "stored_events")),
    ]


def get_input_topic(data_dir: str, kind: RecordKind) -> FolderTopic:
    """Return the archived topic for a record kind."""
    return FolderTopic(
        f"{_TOPIC_ARCHIVE_TABLES[kind.name]}.parquet", data_dir.rstrip("/")
    )


def get_input_topics(data_dir: str) -> list[FolderTopic]:
    """Return the archived customer and purchase topics."""
    return [get_input_topic(data_dir, kind) for kind in RECORD_KINDS]


def read_messages(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read all messages from the archived topic for a record kind."""
    return get_input_topic(data_dir, kind).read(spark)


def read_requests(spark: SparkSession, data_dir: str, request_kind: str) -> DataFrame:
    """Read pending requests of one kind: `customer`, `email`, `purchases` or `erase`."""
    return read_input(spark, data_dir, "lookup_requests").where(
        col("request_kind") == request_kind
    )
