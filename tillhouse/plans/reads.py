"""Jobs that read by key, by index or by time range. Naive timestamps are treated as UTC."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import history, lookups, serving
from tillhouse.operators.copies import build_table_writes
from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import write_table
from tillhouse.relational.versions import filter_current_rows
from tillhouse.schemas import CUSTOMER_RECORDS, PURCHASE_RECORDS, RecordKind
from tillhouse.sources.dataset import (
    get_input_topics,
    read_input,
    read_messages,
    read_requests,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.runner import await_streams, stream_workspace
from tillhouse.tables import CUSTOMERS, PURCHASES, TableSpec


def customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested customers by ID."""
    customers = read_input(spark, data_dir, "stored_customers")
    return lookups.lookup_by_customer_id(
        customers, read_requests(spark, data_dir, "customer")
    )


def customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested customers by email. An email may match multiple customers."""
    customers = read_input(spark, data_dir, "stored_customers")
    return lookups.lookup_by_email(customers, read_requests(spark, data_dir, "email"))


def customers_by_city(
    spark: SparkSession, data_dir: str, city: str = "Varnmouth"
) -> DataFrame:
    """Return the customers in `city` after all updates, excluding those who moved away."""
    return _read_current_rows(
        spark, data_dir, CUSTOMER_RECORDS, CUSTOMERS, col("city") == city
    )


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up purchases for the requested customers, applying each request's row limit."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return lookups.batch_lookup_purchases(
        purchases, read_requests(spark, data_dir, "purchases")
    )


def purchases_with_category(
    spark: SparkSession, data_dir: str, category: str = "Gadgets"
) -> DataFrame:
    """Return the full purchase records in `category` after applying all corrections."""
    predicate = col("product_category") == category
    return _read_current_rows(spark, data_dir, PURCHASE_RECORDS, PURCHASES, predicate)


def purchases_at_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 11, 29, 9)
) -> DataFrame:
    """Return the full purchase records whose `purchase_date` equals `moment`."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return lookups.filter_by_value(purchases, "purchase_date", moment)


def purchases_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 11, 25, 12),
    end: datetime = datetime(2024, 12, 9, 6),
    limit: int | None = None,
) -> DataFrame:
    """Return stored purchases in a time range from the by-date copy, newest first."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return lookups.lookup_purchases_in_range(purchases, start, end, limit)


def category_purchases_in_range(
    spark: SparkSession,
    data_dir: str,
    category: str = "House & Yard",
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 9, 1),
    limit: int | None = None,
) -> DataFrame:
    """Return a category's purchases in a time range from the by-category copy, newest first."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return lookups.lookup_category_purchases_in_range(
        purchases, category, start, end, limit
    )


def events_by_type(
    spark: SparkSession,
    data_dir: str,
    event_type: str = PURCHASE_RECORDS.event_type,
    start: datetime = datetime(2024, 11, 15),
    end: datetime = datetime(2024, 12, 15),
    limit: int | None = None,
) -> DataFrame:
    """Return the logged events of `event_type` in a time range, newest first."""
    events = read_input(spark, data_dir, "stored_events")
    return lookups.lookup_events_by_type(events, event_type, start, end, limit)


def purchases_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed purchase to its customer's city and state as of the message time."""
    return history.purchases_with_customer_as_of(
        read_messages(spark, data_dir, PURCHASE_RECORDS),
        read_messages(spark, data_dir, CUSTOMER_RECORDS),
        read_input(spark, data_dir, "stored_customers"),
    )


def serve_live_lookups(
    spark: SparkSession, data_dir: str, answers: str | None = None
) -> DataFrame:
    """Load history and topics into a warehouse, then serve all lookups from its current rows."""
    with stream_workspace(spark, "serving") as (runner, warehouse):
        warehouse.load(
            (CUSTOMERS, read_input(spark, data_dir, "stored_customers")),
            (PURCHASES, read_input(spark, data_dir, "stored_purchases")),
        )
        await_streams(*start_ingest(runner, *get_input_topics(data_dir), warehouse))
        requests = read_input(spark, data_dir, "lookup_requests")
        results = serving.look_up(
            Warehouse(spark, warehouse.location), requests=requests
        )
        return write_table(results, answers or f"{warehouse.location}/answers")


def _read_current_rows(
    spark: SparkSession,
    data_dir: str,
    kind: RecordKind,
    spec: TableSpec,
    wanted: Column,
) -> DataFrame:
    updates = build_table_writes(
        decode(read_messages(spark, data_dir, kind), kind), spec
    )
    stored = read_input(spark, data_dir, f"stored_{kind.name}")
    return filter_current_rows(stored, updates, spec.key, wanted)
