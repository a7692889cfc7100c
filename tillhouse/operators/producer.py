"""Publish records, JSON files or synthetic data to topics, and audit the published messages."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
    map_contains_key,
    when,
)
from pyspark.sql.types import MapType

from tillhouse.operators.envelopes import (
    encode,
    get_known_customer_ids,
    parse_envelopes,
    transform_and_union_topics,
    wrap_payloads,
)
from tillhouse.operators.generate import (
    CustomerPool,
    generate_customers,
    generate_purchases,
    generate_row_ids,
)
from tillhouse.relational.frames import (
    materialize_as_parquet,
    create_literal_df,
    materialize,
)
from tillhouse.relational.skew import salted_join
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    PURCHASE_RECORDS,
    RECORD_KINDS,
    STRING,
    RecordKind,
    build_schema,
)
from tillhouse.sources.json_files import explode_dump_files
from tillhouse.sources.topics import PublishCounts, Topic

_LOG = logging.getLogger(__name__)


class FilePublishResult(NamedTuple):
    """Sent and error counts for a topic, and the files skipped as unreadable."""

    counts: PublishCounts
    unreadable_files: DataFrame


def publish_records(
    topic: Topic, records: DataFrame, kind: RecordKind
) -> PublishCounts:
    """Wrap records in envelopes and publish them, keyed by customer."""
    counts = topic.publish(encode(records, kind))
    _LOG.info("%s: %d messages sent, %d errors", topic.name, counts.sent, counts.errors)
    return counts


def publish_files(
    customer_topic: Topic,
    purchase_topic: Topic,
    customer_files: DataFrame | None,
    purchase_files: DataFrame | None,
) -> dict[str, FilePublishResult]:
    """Publish the elements of JSON array files unchanged and return the results by topic name.

    Customers are published first. Each input has `file_name` and `file_text` columns, as returned
    by `read_dump_folder`. An element is published if it is an object with a `customer_id` field,
    even if the value is null. All other elements count as errors.
    """
    sources = zip(
        RECORD_KINDS, (customer_topic, purchase_topic), (customer_files, purchase_files)
    )
    return {
        topic.name: _publish_elements(topic, explode_dump_files(files), kind)
        for kind, topic, files in sources
        if files is not None
    }


def seed_topics(
    spark: SparkSession,
    customer_topic: Topic,
    purchase_topic: Topic,
    num_customers: int,
    num_purchases: int,
    seed: int,
    as_of: datetime,
    rules: DataFrame | None = None,
) -> tuple[PublishCounts, PublishCounts]:
    """Publish synthetic customers, then synthetic purchases using IDs from the customer topic."""
    customers = generate_customers(generate_row_ids(spark, num_customers), seed, as_of)
    customer_counts = publish_records(customer_topic, customers, CUSTOMER_RECORDS)
    pool = CustomerPool.of(get_known_customer_ids(customer_topic.read(spark)))
    purchases = generate_purchases(
        generate_row_ids(spark, num_purchases), seed, as_of, pool, rules
    )
    return customer_counts, publish_records(purchase_topic, purchases, PURCHASE_RECORDS)


def check_topics(
    customer_messages: DataFrame, purchase_messages: DataFrame
) -> DataFrame:
    """Count messages, distinct IDs, rejects, key mismatches and unknown customers per topic.

    `event_type` is the type shared by all of a topic's messages, or null if they differ. An empty
    topic reports its expected event type and zero counts.
    """
    messages = materialize(
        transform_and_union_topics(
            customer_messages, purchase_messages, _extract_audit_fields
        )
    )
    known_ids = (
        messages.where(col("topic") == CUSTOMER_RECORDS.name)
        .select("customer_id")
        .distinct()
    )
    joined = salted_join(
        messages, known_ids.withColumn("known", lit(True)), ["customer_id"], "left"
    )
    counts = joined.groupBy("topic").agg(
        F.min("event_type").alias("least_type"),
        F.max("event_type").alias("greatest_type"),
        count("*").alias("messages"),
        count_distinct("record_id").alias("distinct_ids"),
        count_if(col("record_id").isNull()).alias("rejected"),
        count_if("miskeyed").alias("key_mismatches"),
        count_if(col("known").isNull()).alias("unknown_customers"),
    )
    expected_types = [(kind.name, kind.event_type) for kind in RECORD_KINDS]
    topics = create_literal_df(
        messages.sparkSession,
        expected_types,
        build_schema(topic=STRING, event_type=STRING),
    )
    has_single_type = col("least_type").eqNullSafe(col("greatest_type"))
    return (
        topics.join(counts, "topic", "left")
        .withColumn(
            "event_type", when(has_single_type, coalesce("least_type", "event_type"))
        )
        .drop("least_type", "greatest_type")
        .fillna(0)
    )


def _publish_elements(
    topic: Topic, elements: DataFrame, kind: RecordKind
) -> FilePublishResult:
    fields = col("fields")
    parsed = materialize_as_parquet(
        elements.withColumn(
            "fields", from_json("element", MapType(STRING, STRING))
        ).select(
            "file_name",
            "is_readable",
            "record_no",
            fields["customer_id"].alias("customer_id"),
            when(map_contains_key(fields, "customer_id"), col("element")).alias(
                "payload"
            ),
        )
    )
    counts = topic.publish(wrap_payloads(parsed.dropna(subset="payload"), kind))
    invalid_count = parsed.where(
        col("record_no").isNotNull() & col("payload").isNull()
    ).count()
    counts = PublishCounts(counts.sent, counts.errors + invalid_count)
    _LOG.info("%s: %d messages sent, %d errors", topic.name, counts.sent, counts.errors)
    return FilePublishResult(
        counts, parsed.where(~col("is_readable")).select("file_name")
    )


def _extract_audit_fields(messages: DataFrame, kind: RecordKind) -> DataFrame:
    payload = col("envelope.data")
    return parse_envelopes(messages, kind.only("customer_id")).select(
        "topic",
        "envelope.event_type",
        payload["customer_id"].alias("customer_id"),
        payload[kind.id_column].alias("record_id"),
        (~col("msg_key").cast(STRING).eqNullSafe(payload["customer_id"])).alias(
            "miskeyed"
        ),
    )
