"""Streaming queries that publish, archive, deduplicate or enrich records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.envelopes import decode
from tillhouse.operators.producer import publish_records
from tillhouse.relational.frames import cached
from tillhouse.relational.skew import KeySet, salted_join
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    BOOLEAN,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
    RecordKind,
    build_schema,
    get_column_types,
)
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.memory import deduplicate_stream
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import ASC, TableSpec

BUYER_COLUMNS = ("city", "state", "gender")
_SALE_COLUMNS = (
    "purchase_id",
    "customer_id",
    "product_category",
    "purchase_date",
    "total_amount",
)

# These two tables are keyed by partition and offset, so redelivery is idempotent without state.
MESSAGE_ARCHIVE = TableSpec(
    "message_archive",
    MESSAGE_SCHEMA,
    "msg_partition",
    clustering=(("msg_offset", ASC),),
)

ENRICHED_PURCHASES = TableSpec(
    "enriched_purchases",
    build_schema(
        **get_column_types(MESSAGE_SCHEMA, "msg_partition", "msg_offset"),
        **get_column_types(PURCHASE_SCHEMA, *_SALE_COLUMNS),
        known_customer=BOOLEAN,
        **get_column_types(CUSTOMER_SCHEMA, *BUYER_COLUMNS),
    ),
    "msg_partition",
    clustering=(("msg_offset", ASC),),
)

PURCHASE_VERSIONS = TableSpec(
    "purchase_versions",
    PURCHASE_SCHEMA,
    "customer_id",
    clustering=tuple(
        (name, ASC) for name in PURCHASE_SCHEMA.fieldNames() if name != "customer_id"
    ),
)


def start_publishing(
    runner: StreamRunner, records: DataFrame, kind: RecordKind, topic: Topic
) -> StreamingQuery:
    """Publish a stream of records at least once. Ingestion deduplicates replayed batches."""
    return runner.for_each_batch(
        f"publish_{topic.name}",
        records,
        lambda batch, _: publish_records(topic, batch, kind),
    )


def start_archive(
    runner: StreamRunner, topic: Topic, warehouse: Warehouse
) -> StreamingQuery:
    """Copy a topic's raw messages into `MESSAGE_ARCHIVE`, beginning at its starting offsets."""
    messages = runner.subscribe(MESSAGE_ARCHIVE.name, topic)
    return runner.into_table(messages, warehouse.table(MESSAGE_ARCHIVE))


def start_deduplication(
    runner: StreamRunner, topic: Topic, warehouse: Warehouse
) -> StreamingQuery:
    """Append each distinct version of a purchase to `PURCHASE_VERSIONS` exactly once.

    Duplicates are dropped however late they arrive, so every version stays in state indefinitely.
    """
    purchases = decode(
        runner.subscribe(PURCHASE_VERSIONS.name, topic), PURCHASE_RECORDS
    )
    versions = deduplicate_stream(purchases.select(*PURCHASE_VERSIONS.columns))
    return runner.into_table(
        versions, warehouse.table(PURCHASE_VERSIONS), mode="update"
    )


def start_enrichment(
    runner: StreamRunner,
    topic: Topic,
    read_customers: Callable[[], DataFrame],
    warehouse: Warehouse,
) -> StreamingQuery:
    """Enrich each accepted purchase with customer attributes and write it to `ENRICHED_PURCHASES`.

    `read_customers` is called for every batch, so the join uses the latest customer data.
    """
    table = warehouse.table(ENRICHED_PURCHASES)

    def process_batch(messages: DataFrame, write_id: str) -> None:
        is_known_customer = lit(True).alias("known_customer")
        customers = read_customers().select(
            "customer_id", is_known_customer, *BUYER_COLUMNS
        )
        with cached(
            decode(messages, PURCHASE_RECORDS.only(*_SALE_COLUMNS))
        ) as purchases:
            matched_customers = KeySet.of(purchases, ["customer_id"]).rows_of(customers)
            enriched_df = salted_join(
                purchases, matched_customers, ["customer_id"], "left"
            )
            table.upsert(enriched_df.fillna({"known_customer": False}), write_id)

    name = table.spec.name
    return runner.for_each_batch(
        name, runner.subscribe(name, topic), process_batch, upkeep=[table]
    )
