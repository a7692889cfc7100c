"""Streaming sign-up conversion: purchases made by new customers in their first 24 hours.

A purchase may arrive before its customer, and a late message may change a sign-up time, so a
stream-stream join could never evict state. Instead, the query logs each purchase's ID, customer
and timestamp, and recomputes only the customers and days affected by a batch. The log is
partitioned by day, so older partitions are pruned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import MICROS_PER_DAY, add_micros, utc_day_text
from tillhouse.operators.envelopes import decode, transform_and_union_topics
from tillhouse.relational.frames import cached
from tillhouse.relational.skew import KeySet, salted_join
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    TIMESTAMP,
    LONG,
    STRING,
    RecordKind,
    build_schema,
)
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.memory import read_log_range
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import ASC, CUSTOMERS, PURCHASES, TableSpec

SIGNUP_CONVERSION = TableSpec(
    "signup_conversion",
    build_schema(
        customer_id=STRING,
        signed_up_at=TIMESTAMP,
        purchases_24h=LONG,
        first_purchase_at=TIMESTAMP,
    ),
    "customer_id",
)

_ACTIVITY = TableSpec(
    "signup_conversion_activity",
    build_schema(msg_time=TIMESTAMP, customer_id=STRING, purchase_id=STRING),
    "msg_time",
    clustering=(("customer_id", ASC), ("purchase_id", ASC)),
    folder_of=utc_day_text,
)

WORKING_TABLES = (_ACTIVITY,)


def start_signup_conversion(
    runner: StreamRunner,
    customer_topic: Topic,
    purchase_topic: Topic,
    existing_customers: DataFrame,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Track each new customer's purchases within 24 hours of sign-up in `SIGNUP_CONVERSION`.

    Customers in `existing_customers` are excluded. A customer's sign-up time is the timestamp of
    their earliest message on the customer topic.
    """
    activity_log, conversion_table = map(
        warehouse.table, (_ACTIVITY, SIGNUP_CONVERSION)
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        with cached(batch), cached(
            _get_affected_signups(batch, conversion_table, existing_customers)
        ) as signups:
            activity_log.upsert(batch.dropna(subset="purchase_id"), write_id)
            conversions = signups.join(
                _aggregate_first_day_purchases(activity_log, signups),
                "customer_id",
                "left",
            )
            conversion_table.upsert(conversions.fillna({"purchases_24h": 0}), write_id)

    name = conversion_table.spec.name
    streams = (
        runner.subscribe(name, topic) for topic in (customer_topic, purchase_topic)
    )
    activity = transform_and_union_topics(*streams, _extract_activity)
    return runner.for_each_batch(
        name, activity, process_batch, upkeep=[activity_log, conversion_table]
    )


def _extract_activity(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Extract activity from messages with valid keys. `purchase_id` is null for customer messages."""
    records = decode(messages, kind.only("customer_id"))
    if kind == CUSTOMER_RECORDS:
        signups = records.where(CUSTOMERS.has_usable_key())
        return signups.withColumn("purchase_id", lit(None).cast(STRING)).select(
            *_ACTIVITY.columns
        )
    return records.where(PURCHASES.has_usable_key()).select(*_ACTIVITY.columns)


def _get_affected_signups(
    batch: DataFrame, conversion_table: KeyedTable, existing_customers: DataFrame
) -> DataFrame:
    """Return new customers with a message in `batch` sent before their 24-hour window ends."""
    customer_keys = KeySet.of(batch, ["customer_id"])
    signup_time = when(col("purchase_id").isNull(), col("msg_time"))
    return (
        batch.groupBy("customer_id")
        .agg(F.min("msg_time").alias("earliest"), F.min(signup_time).alias("announced"))
        .join(conversion_table.read(among=customer_keys), "customer_id", "left")
        .withColumn("signed_up_at", least("announced", "signed_up_at"))
        .withColumn("day_ends", add_micros("signed_up_at", MICROS_PER_DAY))
        .where(col("earliest") < col("day_ends"))
        .select("customer_id", "signed_up_at", "day_ends")
        .join(
            customer_keys.rows_of(existing_customers.select("customer_id")),
            "customer_id",
            "left_anti",
        )
    )


def _aggregate_first_day_purchases(
    activity_log: KeyedTable, signups: DataFrame
) -> DataFrame:
    purchases = read_log_range(activity_log, signups, "signed_up_at", "day_ends")
    event_time = col("msg_time")
    return (
        salted_join(purchases, signups, ["customer_id"])
        .where((event_time >= col("signed_up_at")) & (event_time < col("day_ends")))
        .groupBy("customer_id")
        .agg(
            count_distinct("purchase_id").alias("purchases_24h"),
            F.min(event_time).alias("first_purchase_at"),
        )
    )
