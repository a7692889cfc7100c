import os
import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    to_json_string,
    customer,
    make_df,
    make_message,
    get_physical_plan,
    purchase,
    rows,
    count_parquet_scans,
    collect_sorted,
    utc,
)
from tillhouse.operators import mart, serving
from tillhouse.operators.event_log import replay_unprocessed
from tillhouse.operators.serving import look_up
from tillhouse.operators.summary import refresh_summary, summarize
from tillhouse.operators.upkeep import (
    upsert_records,
    apply_messages,
    backfill_copy,
    erase_customers,
)
from tillhouse.plans import storage
from tillhouse.relational import skew
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_RECORDS,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
)
from tillhouse.sources import keyed_table
from tillhouse.sources.dataset import read_input
from tillhouse.sources.statements import build_keyspace_cql
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_DATE,
    STREAMING_EVENTS,
    WAREHOUSE_TABLES,
)


def event(event_id, payload, day=1, **overrides):
    return {
        "event_id": event_id,
        "event_type": (
            "purchase_made" if "purchase_id" in payload else "customer_created"
        ),
        "event_timestamp": utc(2024, 12, day),
        "event_data": to_json_string(payload),
        "processed": False,
    } | overrides


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


def test_loaded_tables_are_queryable_and_create_is_idempotent(
    spark, tmp_path, namespace
):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "the shop's folder"), namespace
    )
    warehouse.create()
    assert spark.table(f"{namespace}.purchases").schema == PURCHASE_SCHEMA
    for event_ids in (["old"], ["e1", "e2"]):
        warehouse.load(
            (
                STREAMING_EVENTS,
                make_df(spark, [event(e, {}) for e in event_ids], EVENT_SCHEMA),
            )
        )
    warehouse.table(CUSTOMERS).upsert(make_df(spark, [customer()], CUSTOMER_SCHEMA))
    warehouse.create()

    assert collect_sorted(spark.table(f"{namespace}.streaming_events"), "event_id") == [
        ("e1",),
        ("e2",),
    ]
    counts = dict(collect_sorted(warehouse.describe(), "table_name", "row_count"))
    assert counts == {spec.name: 0 for spec in WAREHOUSE_TABLES} | {
        "customers": 1,
        "streaming_events": 2,
    }


@pytest.mark.parametrize("history", [[], [purchase("p1"), purchase("p2")]])
def test_sql_reflects_writes_without_compaction(spark, tmp_path, namespace, history):
    warehouse = Warehouse(spark, str(tmp_path), namespace)
    warehouse.create()
    by_date_table = warehouse.table(PURCHASES_BY_DATE)
    backfill_copy(by_date_table, make_df(spark, history, PURCHASE_SCHEMA))
    for minute in (5, 1):
        messages = [make_message(minute, purchase("p1", quantity=minute), minute)]
        messages += [] if history else [make_message(0, purchase("p2"))]
        apply_messages(
            by_date_table, make_df(spark, messages, MESSAGE_SCHEMA), PURCHASE_RECORDS
        )
        result_df = warehouse.sql(
            "SELECT purchase_id, quantity FROM {namespace}.purchases_by_date"
        )
        assert collect_sorted(result_df) == [("p1", 5), ("p2", 2)]


def test_sql_scans_heavily_updated_table_once(spark, tmp_path, namespace, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), namespace)
    warehouse.create()
    warehouse.load((CUSTOMERS, make_df(spark, [customer("c1")], CUSTOMER_SCHEMA)))
    updates = [customer(f"c{n}") for n in range(5_000)]
    warehouse.table(CUSTOMERS).upsert(make_df(spark, updates, CUSTOMER_SCHEMA))
    query = "SELECT city FROM {namespace}.customers WHERE customer_id = 'c1'"
    plan = get_physical_plan(warehouse.sql(query))
    assert (
        count_parquet_scans(warehouse.sql(query))
        == plan.count("EqualTo(customer_id,c1)")
        == 2
    )
    assert "Join" not in plan and ", 1, Partial" in plan

    monkeypatch.setattr(keyed_table, "COMPACT_AT_SHARE", 1_000)
    warehouse.create()
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(warehouse.sql(query))
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_BYTES", 0)
    warehouse.create()
    assert count_parquet_scans(warehouse.sql(query)) == 2


@pytest.mark.parametrize("share", [0, 1_000], ids=["many changes", "few changes"])
def test_sql_matches_table_read_on_edge_case_rows(
    spark, tmp_path, namespace, monkeypatch, share
):
    monkeypatch.setattr(keyed_table, "COMPACT_AT_SHARE", share)
    warehouse = Warehouse(spark, str(tmp_path), namespace)
    warehouse.create()
    table = warehouse.table(CUSTOMERS)

    def apply_duplicated_messages(minute, city, *customer_ids):
        messages = [
            make_message(n, customer(customer_id, city=city), minute)
            for n, customer_id in enumerate(customer_ids)
        ]
        apply_messages(
            table, make_df(spark, messages * 2, MESSAGE_SCHEMA), CUSTOMER_RECORDS
        )

    def query_and_verify_cities():
        sql_rows = collect_sorted(
            warehouse.sql("SELECT customer_id, city FROM {namespace}.customers")
        )
        assert sql_rows == collect_sorted(table.read(), "customer_id", "city")
        return sql_rows

    stored_customers = [
        customer(customer_id, city="stored")
        for customer_id in ("", "gone", "kept", "sent", None)
    ]
    table.replace(
        make_df(spark, stored_customers + stored_customers[1:], CUSTOMER_SCHEMA)
    )
    apply_duplicated_messages(5, None, "new", "sent")
    changes_df = make_df(
        spark, [customer("gone"), customer(None, city="edited")] * 2, CUSTOMER_SCHEMA
    )
    table.upsert(
        changes_df.withColumn(keyed_table.DELETED_COL, col("customer_id").isNotNull())
    )
    empty_id_row = ("", "stored")
    unchanged_row = ("kept", "stored")
    null_id_row = (None, "edited")
    assert query_and_verify_cities() == [
        empty_id_row,
        unchanged_row,
        unchanged_row,
        ("new", None),
        ("sent", None),
        null_id_row,
    ]

    table.compact()
    apply_duplicated_messages(1, "late", "kept", "sent")
    table.upsert(make_df(spark, [], CUSTOMER_SCHEMA))
    assert query_and_verify_cities() == [
        empty_id_row,
        ("kept", "late"),
        ("new", None),
        ("sent", None),
        null_id_row,
    ]


def test_cql_defines_keyspace_six_tables_and_four_indexes():
    statements = [
        " ".join(text.split()) for text in build_keyspace_cql("shop", 3).split(";")[:-1]
    ]
    counts_by_type = Counter(text.split()[1] for text in statements)
    assert counts_by_type == {"KEYSPACE": 1, "TABLE": 6, "INDEX": 4}
    assert statements[0].endswith(
        "{'class': 'SimpleStrategy', 'replication_factor': 3}"
    )
    assert "CREATE INDEX IF NOT EXISTS ON shop.customers (email)" in statements
    (by_date_ddl,) = [text for text in statements if "shop.purchases_by_date" in text]
    assert (
        "( date_bucket text, purchase_time timestamp, purchase_id text," in by_date_ddl
    )
    assert by_date_ddl.endswith(
        "PRIMARY KEY (date_bucket, purchase_time, purchase_id) ) "
        "WITH CLUSTERING ORDER BY (purchase_time DESC, purchase_id ASC)"
    )


def test_single_lookups_return_current_rows(spark, warehouse):
    purchase_date = purchase()["purchase_date"]
    warehouse.load(
        (
            CUSTOMERS,
            make_df(spark, [customer("c1", email="old@shop.example")], CUSTOMER_SCHEMA),
        )
    )
    upsert_records(
        warehouse, make_df(spark, [customer("c1")], CUSTOMER_SCHEMA), CUSTOMER_RECORDS
    )
    upsert_records(
        warehouse, make_df(spark, [purchase()], PURCHASE_SCHEMA), PURCHASE_RECORDS
    )
    period = (purchase_date, utc(2025, 1, 1))
    for filters in (
        {"customer_id": "c1"},
        {"email": "c1@shop.example"},
        {"city": "Varnmouth"},
        {"purchases_of": "c1"},
        {"category": "House & Yard"},
        {"instant": purchase_date},
        {"period": period},
        {"period": period, "category": "House & Yard"},
    ):
        assert collect_sorted(look_up(warehouse, **filters), "customer_id") == [("c1",)]
    assert look_up(warehouse, email="old@shop.example").isEmpty()
    with pytest.raises(ValueError, match="exactly one"):
        look_up(warehouse, email="a", city="b")


def make_requests_df(spark, *requests):
    request_rows = [
        (request_id, *request, None) for request_id, request in enumerate(requests)
    ]
    schema = "request_id long, request_kind string, lookup_value string, row_limit int"
    return spark.createDataFrame(request_rows, schema)


def test_batch_lookup_resolves_each_table_in_one_scan(spark, warehouse, monkeypatch):
    for spec, record in ((CUSTOMERS, customer()), (PURCHASES, purchase())):
        warehouse.load((spec, make_df(spark, [record], spec.schema)))
        warehouse.table(spec).upsert(make_df(spark, [record], spec.schema))
    original_materialize = serving.materialize
    scan_counts = []

    def materialize_spy(df):
        scan_counts.append(count_parquet_scans(df))
        return original_materialize(df)

    monkeypatch.setattr(serving, "materialize", materialize_spy)
    requests = ("customer", "c1"), ("email", "c1@shop.example"), ("purchases", "c1")
    result_df = look_up(warehouse, requests=make_requests_df(spark, *requests))
    # One snapshot scan and one change scan each for the email lookup, customers and purchases.
    assert sum(scan_counts) + count_parquet_scans(result_df) == 6
    assert collect_sorted(result_df, "request_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_batch_lookup_handles_edge_case_rows(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    emails = {"twice": "a", "leaves": "a", "comes": "b", "gone": "a", "": "", None: "c"}
    customers = [
        customer(customer_id, email=emails[customer_id])
        for customer_id in [*emails, "twice", "comes"]
    ]
    purchases = [purchase("p1"), purchase("p2"), purchase("p3", customer_id=None)]
    warehouse.load((CUSTOMERS, make_df(spark, customers, CUSTOMER_SCHEMA)))
    warehouse.load((PURCHASES, make_df(spark, purchases, PURCHASE_SCHEMA)))
    customers_table = warehouse.table(CUSTOMERS)
    purchases_table = warehouse.table(PURCHASES)
    email_updates = [
        make_message(0, customer("leaves", email=None)),
        make_message(1, customer("comes", email="a")),
    ]
    apply_messages(
        customers_table,
        make_df(spark, email_updates * 2, MESSAGE_SCHEMA),
        CUSTOMER_RECORDS,
    )
    deletes_df = make_df(spark, [customer("gone", email="a")], CUSTOMER_SCHEMA)
    customers_table.upsert(deletes_df.withColumn(keyed_table.DELETED_COL, lit(True)))
    for minute, category in ((5, "newer"), (1, "older")):
        purchases_table.compact()
        messages = [
            make_message(minute, purchase("p1", product_category=category), minute)
        ]
        apply_messages(
            purchases_table,
            make_df(spark, messages * 2, MESSAGE_SCHEMA),
            PURCHASE_RECORDS,
        )

    requests = [
        *(("email", email) for email in ("a", "b", "c", "", None)),
        *(
            ("customer", customer_id)
            for customer_id in ("leaves", "leaves", "gone", None)
        ),
        *(("purchases", customer_id) for customer_id in ("c1", None)),
    ]
    result_df = look_up(warehouse, requests=make_requests_df(spark, *requests))
    assert collect_sorted(
        result_df, "request_id", "row_no", "customer_id", "product_category"
    ) == [
        (0, 1, "comes", None),
        (0, 2, "twice", None),
        (0, 3, "twice", None),
        (2, 1, None, None),
        (3, 1, "", None),
        (5, 1, "leaves", None),
        (6, 1, "leaves", None),
        (9, 1, "c1", "House & Yard"),
        (9, 2, "c1", "newer"),
    ]


def test_mart_reload_preserves_surrogate_keys(spark, warehouse):
    null_fields = dict.fromkeys(
        ["product_name", "product_category", "store_location", "purchase_date"]
    )
    first_load = [purchase("p1"), purchase("p2", customer_id="c9", **null_fields)]
    second_load = [
        *first_load,
        purchase("p3", customer_id="a0", product_name="", store_location="Aby, AB"),
    ]
    mart_rows = []
    for purchases, customer_ids in (
        (first_load, ["c1", "idle"]),
        (second_load, ["c1", "idle", "c9"]),
    ):
        customers_df = make_df(
            spark, list(map(customer, customer_ids)), CUSTOMER_SCHEMA
        )
        mart.load_mart(
            warehouse, make_df(spark, purchases, PURCHASE_SCHEMA), customers_df
        )
        key_columns = [dimension.key for dimension in mart.DIMENSIONS]
        mart_rows += collect_sorted(
            mart.read_mart(warehouse), "purchase_id", "known_customer", *key_columns
        )
    assert mart_rows == [
        ("p1", True, 1, 2, 2, 20240301),
        ("p2", False, 2, 1, 1, 0),
        ("p1", True, 1, 2, 2, 20240301),
        ("p2", True, 2, 1, 1, 0),
        ("p3", False, 4, 3, 3, 20240301),
    ]


def test_mart_contains_each_purchase_once_and_unchanged(spark, odd_data):
    mart_df = storage.build_sales_mart(spark, odd_data)
    stored_df = read_input(spark, odd_data, "stored_purchases")
    common_columns = [name for name in stored_df.columns if name in mart_df.columns]
    assert collect_sorted(mart_df, *common_columns) == collect_sorted(
        stored_df, *common_columns
    )
    facts = rows(mart_df)
    for dimension in mart.DIMENSIONS:
        key_member_pairs = {
            (row[dimension.key], tuple(map(row.get, dimension.member))) for row in facts
        }
        assert [len(set(values)) for values in zip(*key_member_pairs)] == [
            len(key_member_pairs)
        ] * 2


def test_load_does_not_overwrite_unrelated_table_with_same_name(
    spark, tmp_path, namespace
):
    spark.sql(f"CREATE DATABASE {namespace}")
    spark.range(3).write.saveAsTable(f"{namespace}.customers")
    Warehouse(spark, str(tmp_path), namespace).load(
        (CUSTOMERS, make_df(spark, [], CUSTOMER_SCHEMA))
    )
    assert spark.table(f"{namespace}.customers").count() == 3


def test_rejects_invalid_namespace(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "../elsewhere")


def test_erasure_purges_customer_from_all_files(spark, warehouse):
    events = [
        event("own", {}, customer_id="gone"),
        event("payload only", customer("gone")),
        event("kept", customer("stays")),
    ]
    warehouse.load((STREAMING_EVENTS, make_df(spark, events, EVENT_SCHEMA)))
    customers_table = warehouse.table(CUSTOMERS)
    for city in ("first", "second"):
        customers_table.upsert(
            make_df(
                spark,
                [customer(c, city=city) for c in ("gone", "stays")],
                CUSTOMER_SCHEMA,
            )
        )
    tables = [
        customers_table,
        warehouse.table(STREAMING_EVENTS),
        warehouse.table(PURCHASES),
    ]
    ids_df = spark.sql("VALUES ('gone'), ('gone'), ('STAYS'), (NULL) AS t(customer_id)")

    erasures = erase_customers(tables, ids_df)
    assert [(e.rows_removed, e.old_folders) for e in erasures] == [
        (1, []),
        (2, []),
        (0, []),
    ]
    assert rows(customers_table.read()) == [customer("stays", city="second")]
    for path in Path(warehouse.root).rglob("*.parquet"):
        assert "gone" not in str(pq.read_table(path).to_pylist())
    assert [erasure.rows_removed for erasure in erase_customers(tables, ids_df)] == [
        0,
        0,
        0,
    ]


def test_erasure_reports_folders_from_previous_runs(spark, tmp_path, start_new_run):
    previous_warehouse = Warehouse(spark, str(tmp_path))
    previous_warehouse.load(
        (CUSTOMERS, make_df(spark, [customer("gone")], CUSTOMER_SCHEMA))
    )
    old_snapshot = previous_warehouse.table(CUSTOMERS).snapshot_path()
    start_new_run()
    table = Warehouse(spark, str(tmp_path)).table(CUSTOMERS)
    (erasure,) = erase_customers([table], spark.sql("SELECT 'gone' AS customer_id"))
    assert (erasure.rows_after, erasure.old_folders) == (0, [old_snapshot])


def test_replay_applies_latest_events_and_is_idempotent(spark, warehouse):
    events = [
        event("a", customer("c1", city="superseded"), day=1),
        event("b", customer("c1", city="replayed"), day=2, processed=None),
        event("c", customer("c2", city="superseded"), day=1),
        event("d", customer("c2", city="done"), day=1, processed=True),
        event("e", customer("c3", city="older than the message")),
        event("f", purchase("p1")),
        event("g", purchase("")),
    ]
    customers = [customer("c1", city="stored"), customer("c2", city="done")]
    warehouse.load(
        (CUSTOMERS, make_df(spark, customers, CUSTOMER_SCHEMA)),
        (STREAMING_EVENTS, make_df(spark, events, EVENT_SCHEMA)),
    )
    newer_message_df = make_df(
        spark, [make_message(0, customer("c3", city="from the topic"))], MESSAGE_SCHEMA
    )
    apply_messages(warehouse.table(CUSTOMERS), newer_message_df, CUSTOMER_RECORDS)

    for expected_ids in ("abcefg", "g"):
        assert collect_sorted(replay_unprocessed(warehouse), "event_id") == [
            (event_id,) for event_id in expected_ids
        ]
        assert dict(
            collect_sorted(warehouse.table(CUSTOMERS).read(), "customer_id", "city")
        ) == {
            "c1": "replayed",
            "c2": "done",
            "c3": "from the topic",
        }
        assert rows(warehouse.table(PURCHASES).read()) == [purchase("p1")]
        assert collect_sorted(
            warehouse.table(PURCHASES_BY_DATE).read(), "date_bucket"
        ) == [("2024-03-01",)]
        processed_flags = dict(
            collect_sorted(
                warehouse.table(STREAMING_EVENTS).read(), "event_id", "processed"
            )
        )
        assert processed_flags == dict.fromkeys("abcdef", True) | {"g": False}


def test_summary_refresh_is_incremental_and_idempotent(spark, warehouse):
    stored_df = make_df(
        spark, [purchase("p1"), purchase("p2", customer_id="c2")], PURCHASE_SCHEMA
    )
    warehouse.load(
        (PURCHASES, stored_df),
        (CUSTOMER_SUMMARY, summarize(stored_df, utc(2025, 1, 1))),
    )
    purchases_table = warehouse.table(PURCHASES)
    summary_table = warehouse.table(CUSTOMER_SUMMARY)
    correction_df = make_df(
        spark,
        [make_message(0, purchase("p1", product_category="Reading"))],
        MESSAGE_SCHEMA,
    )
    change = apply_messages(purchases_table, correction_df, PURCHASE_RECORDS)
    for _ in range(2):
        refresh_summary(summary_table, purchases_table, change, utc(2025, 1, 15))

    _, refresh_commit = summary_table.commits()
    assert collect_sorted(summary_table.written(refresh_commit), "customer_id") == [
        ("c1",)
    ]
    assert collect_sorted(
        summary_table.read(), "customer_id", "total_purchases", "favorite_category"
    ) == [
        ("c1", 1, "Reading"),
        ("c2", 1, "House & Yard"),
    ]
