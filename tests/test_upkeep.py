"""Verify that backfill and snapshot row counts stay exact across reruns and failures."""

import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df, make_message, purchase, collect_sorted
from tillhouse.operators.upkeep import backfill_copy, snapshot_messages
from tillhouse.relational.skew import find_hot_keys_where
from tillhouse.schemas import MESSAGE_SCHEMA, PURCHASE_SCHEMA, PURCHASE_RECORDS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.tables import PURCHASES, PURCHASES_BY_DATE

FIRST, SECOND, THIRD = (
    make_message(n, purchase(quantity=n), minute=n) for n in (1, 2, 3)
)


@pytest.fixture
def snapshot(spark, warehouse):
    def run_snapshot(*messages: dict) -> list[tuple]:
        messages_df = make_df(spark, list(messages), MESSAGE_SCHEMA)
        snapshot_df = snapshot_messages(
            warehouse, PURCHASES, messages_df, PURCHASE_RECORDS
        )
        return collect_sorted(snapshot_df, "quantity", "versions")

    return run_snapshot


def test_superseded_message_is_counted_once_when_redelivered(snapshot):
    assert snapshot(FIRST, FIRST, THIRD) == [(3, 2)]
    assert snapshot(FIRST, SECOND, THIRD) == [(3, 3)]
    assert snapshot() == [(3, 3)]


def test_snapshot_retry_is_idempotent_after_failing_to_record_processed_messages(
    snapshot, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, df):
        if table.spec is not PURCHASES:
            raise OSError("the disk went away")
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        snapshot(FIRST, SECOND)
    assert snapshot(FIRST, SECOND) == [(2, 2)]


def test_find_hot_keys_where_detects_hot_key_and_counts_excluded_rows(spark):
    id_col = col("id")
    key_col = when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col)
    df = spark.range(300_000).select(key_col.alias("key"))
    hot_keys, excluded_count = find_hot_keys_where(df, ["key"], col("key") != 1)
    assert excluded_count == 100_001
    assert collect_sorted(df.where(hot_keys.test).distinct()) == [(-1,)]


def test_backfill_counts_purchases_with_missing_keys(spark, warehouse):
    table = warehouse.table(PURCHASES_BY_DATE)
    assert backfill_copy(table, make_df(spark, [], PURCHASE_SCHEMA)) == 0
    purchases = [
        purchase(),
        purchase(customer_id="c2"),
        purchase(""),
        purchase(purchase_date=None),
    ]
    assert backfill_copy(table, make_df(spark, purchases, PURCHASE_SCHEMA)) == 2
    assert collect_sorted(table.read(), "purchase_id", "customer_id") == [("p1", "c2")]
