from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.builders import (
    customer,
    make_df,
    make_message,
    get_physical_plan,
    purchase,
    rows,
    collect_sorted,
    utc,
)
from tillhouse.operators.upkeep import apply_messages, backfill_copy, merge_messages
from tillhouse.relational import skew
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_RECORDS,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
)
from tillhouse.sources import keyed_table
from tillhouse.sources.dataset import read_input
from tillhouse.sources.keyed_table import DELETED_COL, VERSION_COUNT_COL, KeyedTable
from tillhouse.streaming.totals import DAILY_CATEGORY_REVENUE
from tillhouse.tables import CUSTOMERS, PURCHASES, PURCHASES_BY_CATEGORY


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), CUSTOMERS)


def make_customers_df(spark, **cities):
    return make_df(
        spark,
        [customer(key, city=city) for key, city in cities.items()],
        CUSTOMER_SCHEMA,
    )


def apply_customer_messages(table, *messages):
    apply_messages(
        table, make_df(table.spark, list(messages), MESSAGE_SCHEMA), CUSTOMER_RECORDS
    )


def read_cities(table):
    return dict(collect_sorted(table.read(), "customer_id", "city"))


def list_folders(table):
    return sorted(entry.name for entry in Path(table.folder.path).iterdir())


def test_new_table_is_empty_with_expected_schema(table):
    table.compact()
    assert table.read().count() == 0
    assert table.read().schema == CUSTOMER_SCHEMA


def test_latest_message_replaces_entire_row_regardless_of_arrival_order(spark, table):
    table.replace(make_customers_df(spark, c1="stored"))
    latest = customer("c1", city=None, updated_at=utc(2000, 1, 1))
    apply_customer_messages(
        table,
        make_message(2, latest, minute=5, partition=1),
        make_message(9, customer("c1"), minute=5),
    )
    table.compact()
    apply_customer_messages(
        table,
        make_message(1, customer("c1"), 5, partition=1),
        make_message(50, customer("c1"), 4, 2),
    )
    assert rows(table.read()) == [latest]


def test_version_count_accumulates_across_compactions_and_ignores_redeliveries(table):
    first, retry, correction = (
        make_message(n, customer("c1"), minute=n) for n in range(3)
    )
    apply_customer_messages(table, first, first, retry)
    table.compact()
    apply_customer_messages(table, retry, correction)
    table.compact()
    assert collect_sorted(table.read(bookkeeping=True), VERSION_COUNT_COL) == [(3,)]


def test_upsert_skips_already_committed_write_id(spark, table):
    commit = table.upsert(make_customers_df(spark, c1="first"), "batch.0")
    table.compact()
    assert table.upsert(make_customers_df(spark, c1="replayed"), "batch.0") == commit
    assert read_cities(table) == {"c1": "first"}


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(make_customers_df(spark, c1="stored"))
    error_expr = raise_error(lit("a task fails"))
    failing_df = (
        make_customers_df(spark, c1="new").repartition(1).withColumn("city", error_expr)
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert read_cities(table) == {"c1": "stored"}
    write(table, make_customers_df(spark, c1="retried"))
    assert read_cities(table) == {"c1": "retried"}


def test_read_ignores_folder_without_success_marker(spark, table, tmp_path):
    table.replace(make_customers_df(spark, c1="stored"))
    uncommitted_dir = Path(table.folder.path) / "0000000002.0-snapshot-crashed"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"cut off for the test")
    assert read_cities(KeyedTable(spark, str(tmp_path), CUSTOMERS)) == {"c1": "stored"}


def test_read_is_isolated_from_later_writes(spark, table):
    table.replace(make_customers_df(spark, c1="old"))
    snapshot_df = table.read()
    table.replace(make_customers_df(spark, c2="new"))
    assert collect_sorted(snapshot_df, "city") == [("old",)]
    assert read_cities(table) == {"c2": "new"}


def test_upsert_updates_and_deletes_rows_with_null_keys(spark, tmp_path):
    totals = KeyedTable(spark, str(tmp_path), DAILY_CATEGORY_REVENUE)

    def make_totals_df(purchase_count):
        return make_df(
            spark,
            [{"purchases": purchase_count, "revenue": Decimal(1)}],
            totals.spec.schema,
        )

    totals.replace(make_totals_df(1))
    totals.upsert(make_totals_df(2))
    assert collect_sorted(totals.read(), "purchases") == [(2,)]
    totals.upsert(make_totals_df(0).withColumn(DELETED_COL, lit(True)))
    assert totals.read().count() == 0
    totals.compact()
    assert totals.read().count() == 0


def test_remove_superseded_deletes_only_folders_from_current_run(
    spark, table, tmp_path, start_new_run
):
    previous_commit = table.replace(make_customers_df(spark, c1="earlier run"))
    start_new_run()
    reopened_table = KeyedTable(spark, str(tmp_path), CUSTOMERS)
    reopened_table.upsert(make_customers_df(spark, c2="this run"))
    reopened_table.compact()
    assert reopened_table.remove_superseded() == [
        table.folder.child(previous_commit.name)
    ]
    assert list_folders(table) == [
        previous_commit.name,
        reopened_table.commits()[0].name,
    ]
    assert read_cities(reopened_table) == {"c1": "earlier run", "c2": "this run"}


def test_periodic_compaction_bounds_folder_count(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_COMMITS", 2)
    for n in range(8):
        table.upsert(make_customers_df(spark, c1=str(n)))
        table.compact_if_due()
    assert read_cities(table) == {"c1": "7"}
    assert len(list_folders(table)) <= 4


def test_merge_messages_is_idempotent(spark, table):
    table.replace(make_customers_df(spark, c1="a", c2="b"))
    batch_df = make_df(
        spark,
        [make_message(0, customer("c2")), make_message(1, customer("c3"))],
        MESSAGE_SCHEMA,
    )
    first_result = merge_messages(table, batch_df, CUSTOMER_RECORDS)
    second_result = merge_messages(table, batch_df, CUSTOMER_RECORDS)
    assert [r["outcome"] for r in rows(first_result, "customer_id")] == [
        "kept",
        "replaced",
        "inserted",
    ]
    assert collect_sorted(first_result.drop("outcome")) == collect_sorted(
        second_result.drop("outcome")
    )


def test_predicate_pushdown_to_snapshot_excludes_superseded_rows(spark, table):
    table.replace(make_customers_df(spark, c1="Oakport", c2="Oakport"))
    table.upsert(make_customers_df(spark, c1="Elmford"))
    result = table.read().where("city = 'Oakport'")
    assert collect_sorted(result, "customer_id") == [("c2",)]
    assert "EqualTo(city,Oakport)" in get_physical_plan(result)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_unchanged_rows_are_not_shuffled_above_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    table.adopt(
        make_customers_df(spark, **{f"c{n}": "Oakport" for n in range(99)}).coalesce(1)
    )
    table.upsert(make_customers_df(spark, c1="Elmford"))
    result = table.read().where("city = 'Oakport'")
    assert "EqualTo(city,Oakport)" in get_physical_plan(result)
    assert (
        collect_sorted(result.select(spark_partition_id().alias("task"))) == [(0,)] * 98
    )

    table.merge()
    files = Path(table.snapshot_path()).glob("*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 98]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_where_matches_only_latest_row_versions(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    initial_cities = {
        "stays": "Oakport",
        "leaves": "Oakport",
        "comes": "Elmford",
        "left": "Elmford",
    }
    apply_customer_messages(
        table,
        *(
            make_message(0, customer(key, city=city), 5)
            for key, city in initial_cities.items()
        ),
    )
    table.compact()
    updates = [("leaves", None, 9), ("comes", "Oakport", 9), ("left", "Oakport", 1)] * 2
    apply_customer_messages(
        table,
        *(
            make_message(1, customer(key, city=city), minute)
            for key, city, minute in updates
        ),
    )
    result = table.where(col("city") == "Oakport")
    assert rows(result, "customer_id") == [
        customer(key, city="Oakport") for key in ("comes", "stays")
    ]
    assert get_physical_plan(result).count("EqualTo(city,Oakport)") >= 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_snapshot_follows_clustering_order_and_splits_hot_key(spark, tmp_path):
    purchases = [
        purchase(f"p{n:03d}", customer_id=f"c{min(n % 9, 2)}") for n in range(300)
    ]
    table = KeyedTable(spark, str(tmp_path), PURCHASES)
    table.replace(make_df(spark, purchases, PURCHASE_SCHEMA))
    files = [
        pq.read_table(path)
        for path in sorted(Path(table.snapshot_path()).glob("*.parquet"))
    ]
    stored_keys = [
        (row["customer_id"], row["purchase_id"]) for f in files for row in f.to_pylist()
    ]
    assert stored_keys == sorted(
        sorted(stored_keys, reverse=True), key=lambda key: key[0]
    )
    assert len(stored_keys) == 300 and max(file.num_rows for file in files) < 100


def test_backfill_sorts_each_partition_newest_first(spark, tmp_path, odd_data):
    table = KeyedTable(spark, str(tmp_path), PURCHASES_BY_CATEGORY)
    backfill_copy(table, read_input(spark, odd_data, "stored_purchases"))
    files = list(Path(table.snapshot_path()).rglob("*.parquet"))
    assert len(files) > 1
    for arrow_table in map(pq.read_table, files):
        sort_order = [("purchase_date", "descending"), ("purchase_id", "ascending")]
        assert arrow_table.equals(arrow_table.sort_by(sort_order))


def test_delta_compaction_does_not_supersede_concurrent_snapshot(table):
    commit_names = [
        "01.0-snapshot-a",
        "02.0-since2-b",
        "02.1-snapshot-c",
        "03.0-since3-d",
        "03.1-since2-e",
    ]
    for name in commit_names:
        Path(table.folder.path, f"00000000{name}").mkdir(parents=True)
        Path(table.folder.path, f"00000000{name}", "_SUCCESS").touch()
    Path(table.folder.path, "0000000003.2-snapshot-still-being-written").mkdir()
    assert [commit.write_id for commit in table.commits()] == ["c", "e"]
    assert [path[-1] for path in table.remove_superseded()] == ["a", "b", "d"]


def test_partitioning_preserves_arbitrary_category_names(spark, tmp_path):
    categories = [
        "a/b",
        "50%: off",
        "Café",
        "Café",
        "toys",
        "Toys",
        "Toys ",
        "007",
        "x" * 500,
    ]
    purchases = [
        purchase(f"p{n}", product_category=name)
        for n, name in enumerate([*categories, "", None])
    ]
    table = KeyedTable(spark, str(tmp_path), PURCHASES_BY_CATEGORY)
    assert [
        backfill_copy(table, make_df(spark, purchases, PURCHASE_SCHEMA))
        for _ in range(2)
    ] == [2, 2]
    assert collect_sorted(table.read(), "product_category") == [
        (name,) for name in sorted(categories)
    ]
    assert len(list(Path(table.snapshot_path()).glob("*=*"))) == len(categories)
