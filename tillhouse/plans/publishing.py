"""Producer jobs that generate synthetic records, price order lines and publish messages."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import wire
from tillhouse.operators import envelopes, generate, pricing, producer, reports
from tillhouse.plans import AS_OF, SEED
from tillhouse.relational.frames import ensure_parallelism, write_table
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    PURCHASE_RECORDS,
    RECORD_KINDS,
    STRING,
    RecordKind,
)
from tillhouse.session import workspace
from tillhouse.shop import TAX_RATE
from tillhouse.sources import json_files
from tillhouse.sources.dataset import read_input
from tillhouse.sources.topics import FolderTopic


def publish_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored customers and return each message with its decoded record."""
    return _publish(spark, data_dir, CUSTOMER_RECORDS)


def publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored purchases and return each message with its decoded record."""
    return _publish(spark, data_dir, PURCHASE_RECORDS)


def publish_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records in the dump files unchanged and return the messages from both topics."""
    dump_files = ensure_parallelism(read_input(spark, data_dir, "dump_files"))
    files_by_kind = [
        dump_files.where(col("record_kind") == kind.name) for kind in RECORD_KINDS
    ]
    with workspace(spark, "topics") as output_dir:
        topics = [FolderTopic(kind.name, output_dir) for kind in RECORD_KINDS]
        for name, result in producer.publish_files(*topics, *files_by_kind).items():
            write_table(result.unreadable_files, f"{output_dir}/unreadable_{name}")

    def select_message_fields(messages: DataFrame, kind: RecordKind) -> DataFrame:
        return envelopes.parse_envelopes(messages, kind.only()).select(
            "topic",
            col("msg_key").cast(STRING),
            "envelope.event_type",
            col(f"envelope.data.{kind.id_column}").alias("record_id"),
            col("msg_value").cast(STRING),
        )

    return envelopes.transform_and_union_topics(
        *(topic.read(spark) for topic in topics), select_message_fields
    )


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate as many synthetic customers as are stored, save them as JSON and write a report."""
    ids = generate.generate_row_ids(
        spark, read_input(spark, data_dir, "stored_customers").count()
    )
    customers = generate.generate_customers(ids, seed, AS_OF)
    return _save_with_report(customers, CUSTOMER_RECORDS, reports.customer_report)


def generate_purchases(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate as many synthetic purchases as are stored, save them as JSON and write a report."""
    ids = generate.generate_row_ids(
        spark, read_input(spark, data_dir, "stored_purchases").count()
    )
    pool = generate.CustomerPool.of(read_input(spark, data_dir, "stored_customers"))
    rules = read_input(spark, data_dir, "category_rules")
    purchases = generate.generate_purchases(ids, seed, AS_OF, pool, rules)
    return _save_with_report(purchases, PURCHASE_RECORDS, reports.purchase_report)


def fill_topics(
    spark: SparkSession, data_dir: str, purchases_each: int = 4, seed: int = SEED
) -> DataFrame:
    """Seed the topics with synthetic customers, then their purchases, and validate both topics.

    The number of generated customers matches the number of stored customers.
    """
    customer_count = read_input(spark, data_dir, "stored_customers").count()
    rules = read_input(spark, data_dir, "category_rules")
    with workspace(spark, "topics") as output_dir:
        topics = [FolderTopic(kind.name, output_dir) for kind in RECORD_KINDS]
        purchase_count = purchases_each * customer_count
        producer.seed_topics(
            spark, *topics, customer_count, purchase_count, seed, AS_OF, rules
        )
        return producer.check_topics(*(topic.read(spark) for topic in topics))


def assign_customers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign a randomly sampled stored customer to each order line that has none."""
    lines = read_input(spark, data_dir, "order_lines").select("line_id", "customer_id")
    pool = generate.CustomerPool.of(read_input(spark, data_dir, "stored_customers"))
    return generate.assign_customers(lines, pool, seed)


def price_order_lines(
    spark: SparkSession, data_dir: str, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Calculate each order line's subtotal, discount, tax and total."""
    priced_lines = pricing.price_lines(
        read_input(spark, data_dir, "order_lines"), tax_rate=tax_rate
    )
    return priced_lines.select(
        "line_id", "subtotal", "discount_amount", "tax_amount", "total_amount"
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw price to its category's range and round it to a price point."""
    lines = read_input(spark, data_dir, "order_lines")
    rules = read_input(spark, data_dir, "category_rules")
    return pricing.normalize_prices(
        lines.select("line_id", "product_category", "raw_price"), rules
    )


def _publish(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    records = ensure_parallelism(read_input(spark, data_dir, f"stored_{kind.name}"))
    with workspace(spark, "topics") as output_dir:
        topic = FolderTopic(kind.name, output_dir)
        producer.publish_records(topic, records, kind)
    return envelopes.parse_envelopes(topic.read(spark), kind).select(
        col("msg_key").cast(STRING),
        "msg_partition",
        col("msg_value").cast(STRING),
        "envelope.event_type",
        *wire.cast_fields(col("envelope.data"), kind.schema),
    )


def _save_with_report(
    records: DataFrame, kind: RecordKind, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = records.sparkSession
    with workspace(spark, "synthetic") as output_dir:
        json_files.export_json(records, kind, output_dir)
        exported_df = json_files.read_export(spark, kind, output_dir)
        write_table(build_report(exported_df), f"{output_dir}/{kind.name}_report")
        return exported_df
