"""Jobs that create, load, merge, rewrite, export and import warehouse tables."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import event_log, history, mart, restatement, summary, upkeep
from tillhouse.plans import AS_OF
from tillhouse.relational.frames import create_literal_df, write_table
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    LONG,
    PURCHASE_RECORDS,
    STRING,
    RecordKind,
    build_schema,
)
from tillhouse.session import run_in_parallel, workspace
from tillhouse.sources import json_files
from tillhouse.sources.dataset import (
    read_input,
    read_messages,
    read_requests,
    read_stored_tables,
)
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    TableSpec,
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace with its six tables, load the stored history, and describe the result."""
    with workspace(spark, "warehouse") as work_dir:
        warehouse = Warehouse(spark, work_dir, f"shop_{uuid.uuid4().hex[:12]}")
        warehouse.create()
        warehouse.load(*read_stored_tables(spark, data_dir))
        # create() is idempotent: it runs on every deployment startup and preserves existing data.
        warehouse.create()
        return warehouse.describe()


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer messages into the stored customers (last write wins)."""
    return _merge(spark, data_dir, CUSTOMER_RECORDS, CUSTOMERS)


def upsert_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected purchases into the stored purchases (last write wins)."""
    return _merge(spark, data_dir, PURCHASE_RECORDS, PURCHASES)


def snapshot_purchases(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compact purchase writes into a snapshot with each key's latest write and write count.

    Runs that share a `location` are incremental: each applies only the new messages.
    """
    messages = read_messages(spark, data_dir, PURCHASE_RECORDS)
    with workspace(spark, "snapshot") as work_dir:
        warehouse = Warehouse(spark, location or work_dir)
        return upkeep.snapshot_messages(
            warehouse, PURCHASES, messages, PURCHASE_RECORDS
        )


def backfill_purchases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the copy of the purchase history that serves time range queries."""
    return _backfill(spark, data_dir, PURCHASES_BY_DATE)


def backfill_purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the copy of the purchase history that serves queries by category."""
    return _backfill(spark, data_dir, PURCHASES_BY_CATEGORY)


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the per-customer summary table from the stored purchases."""
    with workspace(spark, "summary") as work_dir:
        table = KeyedTable(spark, work_dir, CUSTOMER_SUMMARY)
        table.replace(
            summary.summarize(read_input(spark, data_dir, "stored_purchases"), as_of)
        )
        return table.read()


def refresh_customer_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Incrementally refresh the summary for only the customers affected by purchase messages."""
    stored = read_input(spark, data_dir, "stored_purchases")
    messages = read_messages(spark, data_dir, PURCHASE_RECORDS)
    with workspace(spark, "summary") as work_dir:
        warehouse = Warehouse(spark, work_dir)
        warehouse.load(
            (PURCHASES, stored), (CUSTOMER_SUMMARY, summary.summarize(stored, AS_OF))
        )
        purchases = warehouse.table(PURCHASES)
        summary_table = warehouse.table(CUSTOMER_SUMMARY)
        change = upkeep.apply_messages(purchases, messages, PURCHASE_RECORDS)
        summary.refresh_summary(summary_table, purchases, change, as_of)
        return summary_table.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's contact history with validity intervals (SCD Type 2)."""
    stored = read_input(spark, data_dir, "stored_customers")
    messages = read_messages(spark, data_dir, CUSTOMER_RECORDS)
    with workspace(spark, "history") as work_dir:
        return write_table(
            history.build_contact_history(stored, messages),
            f"{work_dir}/customer_history",
        )


def build_sales_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a sales star schema, new or at `location`, and return facts joined to dimensions."""
    inputs = [
        read_input(spark, data_dir, f"stored_{name}")
        for name in ("purchases", "customers")
    ]
    with workspace(spark, "mart") as work_dir:
        sales_mart = Warehouse(spark, location or work_dir, "sales_mart")
        mart.load_mart(sales_mart, *inputs)
        return mart.read_mart(sales_mart)


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue changes caused by purchase messages, by month and category."""
    stored = read_input(spark, data_dir, "stored_purchases")
    return restatement.restate_revenue(
        stored, read_messages(spark, data_dir, PURCHASE_RECORDS)
    )


def replay_unprocessed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay unprocessed events from the event log to recover from an outage."""
    with workspace(spark, "replay") as work_dir:
        warehouse = Warehouse(spark, work_dir)
        warehouse.load(*read_stored_tables(spark, data_dir))
        return event_log.replay_unprocessed(warehouse)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to all populated tables and report deleted row counts per table."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    stored_tables = read_stored_tables(spark, data_dir)
    requests = read_requests(spark, data_dir, "erase")
    with workspace(spark, "erasure") as work_dir:
        warehouse = Warehouse(spark, work_dir)
        warehouse.load(*stored_tables)
        copies = [
            warehouse.table(PURCHASES_BY_DATE),
            warehouse.table(PURCHASES_BY_CATEGORY),
        ]
        run_in_parallel(
            spark, lambda table: upkeep.backfill_copy(table, purchases), copies
        )
        erasures = upkeep.erase_customers(
            [warehouse.table(spec) for spec, _ in stored_tables] + copies,
            requests.withColumnRenamed("lookup_value", "customer_id"),
        )
    return create_literal_df(
        spark,
        [(e.table_name, e.rows_before, e.rows_removed, e.rows_after) for e in erasures],
        build_schema(
            table_name=STRING, rows_before=LONG, rows_removed=LONG, rows_after=LONG
        ),
    )


def export_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored customers as JSON Lines."""
    return _export(spark, data_dir, CUSTOMER_RECORDS)


def export_purchases_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored purchases as JSON Lines, preserving exact monetary amounts."""
    return _export(spark, data_dir, PURCHASE_RECORDS)


def import_customer_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON array dumps of customers into a table, quarantining malformed files."""
    return _import(spark, data_dir, CUSTOMER_RECORDS)


def import_purchase_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON array dumps of purchases into a table, quarantining malformed files."""
    return _import(spark, data_dir, PURCHASE_RECORDS)


def _merge(
    spark: SparkSession, data_dir: str, kind: RecordKind, spec: TableSpec
) -> DataFrame:
    with workspace(spark, "merge") as work_dir:
        table = KeyedTable(spark, work_dir, spec)
        table.adopt(read_input(spark, data_dir, f"stored_{kind.name}"))
        return upkeep.merge_messages(table, read_messages(spark, data_dir, kind), kind)


def _backfill(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    with workspace(spark, "backfill") as work_dir:
        table = KeyedTable(spark, work_dir, spec)
        upkeep.backfill_copy(table, read_input(spark, data_dir, "stored_purchases"))
        return table.read()


def _export(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    with workspace(spark, "export") as work_dir:
        json_files.export_json(
            read_input(spark, data_dir, f"stored_{kind.name}"), kind, work_dir
        )
        return json_files.read_export(spark, kind, work_dir)


def _import(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    files = read_input(spark, data_dir, "dump_files").where(
        col("record_kind") == kind.name
    )
    with workspace(spark, "import") as work_dir:
        return json_files.import_dumps(files, kind, work_dir).records
