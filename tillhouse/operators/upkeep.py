"""Batch maintenance of warehouse tables: merges, backfills and customer data erasure."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.functions import wire
from tillhouse.functions.text import first_match
from tillhouse.operators.copies import (
    TARGET_TABLES_BY_KIND,
    with_date_key_columns,
    build_table_writes,
)
from tillhouse.operators.envelopes import decode
from tillhouse.relational.skew import KeySet, find_hot_keys_where
from tillhouse.relational.versions import POSITION_COL
from tillhouse.schemas import INT, LONG, STRING, RecordKind, build_schema
from tillhouse.session import run_in_parallel
from tillhouse.sources.keyed_table import (
    COMMIT_COL,
    FIRST_COMMIT_COL,
    VERSION_COUNT_COL,
    Commit,
    KeyedTable,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ASC, TableSpec

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Result of erasing customer data from one table.

    `old_folders` were written by earlier runs and are no longer part of the table. They may still
    contain erased rows, so the erasure is complete only after they are deleted manually.
    """

    table_name: str
    rows_before: int
    rows_after: int
    old_folders: list[str]

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


def upsert_records(warehouse: Warehouse, records: DataFrame, kind: RecordKind) -> None:
    """Upsert records into each target table for `kind`, skipping rows without a valid key."""
    keyed_df = with_date_key_columns(records)
    tables = [warehouse.table(spec) for spec in TARGET_TABLES_BY_KIND[kind.name]]
    run_in_parallel(
        warehouse.spark,
        lambda t: t.upsert(keyed_df.where(t.spec.has_usable_key())),
        tables,
    )


def apply_messages(table: KeyedTable, messages: DataFrame, kind: RecordKind) -> Commit:
    """Decode a batch of messages and upsert the records into a table."""
    return table.upsert(build_table_writes(decode(messages, kind), table.spec))


def merge_messages(
    table: KeyedTable, messages: DataFrame, kind: RecordKind
) -> DataFrame:
    """Merge a batch of messages into a new snapshot and return it with each row's `outcome`.

    The outcome is `inserted`, `replaced` or `kept`. If the merge fails, the table stays readable.
    """
    commit = apply_messages(table, messages, kind)
    table.merge()
    outcome = first_match(
        {
            "inserted": col(FIRST_COMMIT_COL) == commit.number,
            "replaced": col(COMMIT_COL) == commit.number,
        },
        otherwise="kept",
    )
    return table.read(bookkeeping=True).select(
        *table.spec.columns, outcome.alias("outcome")
    )


def snapshot_messages(
    warehouse: Warehouse, spec: TableSpec, messages: DataFrame, kind: RecordKind
) -> DataFrame:
    """Compact messages into a new snapshot and return its rows with `written_at` and `versions`.

    Compaction discards superseded messages, so processed offsets are tracked in a receipts table
    to deduplicate redeliveries across calls. A failed call is safe to retry.
    """
    table = warehouse.table(spec)
    receipts = warehouse.table(_build_receipts_spec(spec))
    if receipts.commits():
        min_offset, max_offset = messages.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        processed_offsets = receipts.versions().where(
            col("msg_offset").between(min_offset, max_offset)
        )
        messages = KeySet.of(processed_offsets, receipts.spec.key).other_rows_of(
            messages
        )
    commit = apply_messages(table, messages, kind)
    receipts.upsert(table.written(commit).select(f"{POSITION_COL}.*"))
    table.compact()
    receipts.compact_if_due()
    return table.read(bookkeeping=True).select(
        *spec.columns,
        col(POSITION_COL)["msg_time"].alias("written_at"),
        col(VERSION_COUNT_COL).alias("versions"),
    )


def backfill_copy(target: KeyedTable, purchases: DataFrame) -> int:
    """Rebuild the by-date or by-category table; return the count of purchases missing its key.

    These denormalized tables are not keyed by customer, so a purchase stored under several
    customers is deduplicated to the row with the greatest `customer_id`.
    """
    keyed_df = with_date_key_columns(purchases)
    has_valid_key = target.spec.has_usable_key()
    hot_keys, skipped_count = find_hot_keys_where(
        keyed_df, target.spec.key, has_valid_key
    )
    target.replace(keyed_df.where(has_valid_key), prefer=["customer_id"], hot=hot_keys)
    _LOG.info(
        "%s: skipped %d purchases without a usable key", target.spec.name, skipped_count
    )
    return skipped_count


def erase_customers(
    tables: list[KeyedTable], customer_ids: DataFrame
) -> list[ErasureResult]:
    """Rewrite each table to delete all rows for the customers in `customer_ids`.

    Also deletes historical versions and events that reference these customers only in the payload.
    Each table switches to its new snapshot atomically, so an interrupted run is safe to retry.
    Stop any streams that write to the tables first.
    """
    ids_to_erase = KeySet.of(customer_ids.dropna(subset="customer_id"), ["customer_id"])

    def erase_from_table(table: KeyedTable) -> ErasureResult:
        rows_before = table.read().count()
        table.retain(
            lambda df: _exclude_customers(df, ids_to_erase),
            shuffles=not ids_to_erase.is_small,
        )
        old_folders = table.remove_superseded()
        if old_folders:
            _LOG.warning(
                "remove these folders to finish the erasure: %s", ", ".join(old_folders)
            )
        return ErasureResult(
            table.spec.name, rows_before, table.read().count(), old_folders
        )

    return run_in_parallel(customer_ids.sparkSession, erase_from_table, tables)


def _build_receipts_spec(spec: TableSpec) -> TableSpec:
    offset_schema = build_schema(msg_partition=INT, msg_offset=LONG)
    return TableSpec(
        f"{spec.name}_receipts", offset_schema, "msg_partition", (("msg_offset", ASC),)
    )


def _exclude_customers(df: DataFrame, customer_ids: KeySet) -> DataFrame:
    """Drop rows that reference these customers in `customer_id`, the message key or the payload."""
    if "customer_id" in df.columns:
        df = customer_ids.other_rows_of(df)
    payload_schema = build_schema(customer_id=STRING)
    envelope = wire.parse_json_text(
        wire.decode_utf8("msg_value"), build_schema(data=payload_schema)
    )
    id_sources = {
        "event_data": (
            wire.parse_json_text(col("event_data"), payload_schema),
            "found.customer_id",
        ),
        "msg_value": (envelope, "found.data.customer_id"),
        "msg_key": (wire.decode_utf8("msg_key"), "found"),
    }
    for column, (parse_expr, id_path) in id_sources.items():
        if column in df.columns:
            parsed_df = df.select(struct("*").alias("row"), parse_expr.alias("found"))
            keyed_df = parsed_df.select("row", col(id_path).alias("customer_id"))
            df = customer_ids.other_rows_of(keyed_df).select("row.*")
    return df
