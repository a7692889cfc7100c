import re
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.builders import make_df, get_physical_plan, purchase, collect_sorted, utc
from tillhouse.operators import lookups
from tillhouse.operators.copies import with_date_key_columns
from tillhouse.operators.summary import summarize
from tillhouse.operators.upkeep import backfill_copy
from tillhouse.plans import reads
from tillhouse.schemas import PURCHASE_SCHEMA
from tillhouse.sources.dataset import read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import PURCHASES_BY_CATEGORY, PURCHASES_BY_DATE, STREAMING_EVENTS

SALES = [
    purchase("a", purchase_date=utc(2024, 1, 31, 23, 59, 59, 999999)),
    purchase("c", purchase_date=utc(2024, 2, 1)),
    purchase("b", purchase_date=utc(2024, 2, 1)),
    purchase("d", purchase_date=utc(2024, 2, 1, 12), product_category="house & yard"),
    purchase("e", purchase_date=utc(2024, 2, 2)),
    purchase("f", purchase_date=utc(2024, 6, 1)),
]
LATE_SALE = purchase("late", purchase_date=utc(2024, 2, 1, 6))


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    """Return the by-date and by-category tables, each with a snapshot and one later upsert."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("copies")))
    tables = [
        warehouse.table(spec) for spec in (PURCHASES_BY_DATE, PURCHASES_BY_CATEGORY)
    ]
    for table in tables:
        backfill_copy(table, make_df(spark, SALES, PURCHASE_SCHEMA))
        table.upsert(
            with_date_key_columns(make_df(spark, [LATE_SALE], PURCHASE_SCHEMA))
        )
    return tables


def ids(df) -> list[str]:
    numbered_rows = collect_sorted(df, "row_no", "purchase_id")
    assert [row_no for row_no, _ in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )
    return [purchase_id for _, purchase_id in numbered_rows]


def test_day_lookup_sorts_newest_first_then_by_id(copies):
    assert ids(lookups.lookup_purchases_on_day(copies[0], date(2024, 2, 1))) == [
        "d",
        "late",
        "b",
        "c",
    ]


@pytest.mark.parametrize("limit", [0, 3, 5_000])
def test_limit_returns_latest_rows(copies, limit):
    result = lookups.lookup_purchases_in_range(
        copies[0], utc(2024, 1, 1), utc(2024, 6, 1), limit
    )
    assert ids(result) == ["e", "d", "late", "b", "c", "a"][:limit]


def test_adjacent_ranges_do_not_overlap(copies):
    boundary = datetime(2024, 1, 31, 19, tzinfo=timezone(timedelta(hours=-5)))
    assert ids(
        lookups.lookup_purchases_in_range(copies[0], utc(2024, 1, 1), boundary)
    ) == ["a"]
    assert ids(
        lookups.lookup_purchases_in_range(copies[0], boundary, utc(2024, 2, 1, 1))
    ) == ["b", "c"]


def test_category_lookup_requires_exact_match(copies):
    time_range = (utc(2024, 2, 1), utc(2024, 2, 2))
    assert ids(
        lookups.lookup_category_purchases_in_range(
            copies[1], "house & yard", *time_range
        )
    ) == ["d"]


def test_range_lookups_prune_partitions_and_row_groups(copies, monkeypatch):
    # Row numbering truncates the lineage, so bypass it to inspect the scan in the plan.
    monkeypatch.setattr(lookups, "_numbered", lambda df, order, limit: df)
    time_range = (utc(2024, 2, 1), utc(2024, 2, 2))
    date_plan = get_physical_plan(
        lookups.lookup_purchases_in_range(copies[0], *time_range)
    )
    category_plan = get_physical_plan(
        lookups.lookup_category_purchases_in_range(
            copies[1], "House & Yard", *time_range
        )
    )
    assert re.search(r"PartitionFilters: .*key_folder#\d+ >= 2024-02", date_plan)
    assert re.search(r"PartitionFilters: .*key_folder#\d+ = house-yard-", category_plan)
    assert (
        "LessThan(purchase_time," in date_plan
        and "LessThan(purchase_date," in category_plan
    )


def test_timestamp_filter_is_pushed_down(spark, odd_data):
    assert "EqualTo(purchase_date," in get_physical_plan(
        reads.purchases_at_time(spark, odd_data)
    )


def test_customer_lookup_accepts_single_id_or_requests_df(spark):
    purchases_df = make_df(
        spark, [*SALES, purchase("z", customer_id="c2")], PURCHASE_SCHEMA
    )
    assert ids(lookups.lookup_customer_purchases(purchases_df, "c1", limit=2)) == [
        "f",
        "e",
    ]
    summary_df = summarize(purchases_df, utc(2025, 1, 1))
    requests_df = spark.sql(
        "VALUES (1, 'c2'), (2, 'c2'), (3, NULL) AS t(request_id, lookup_value)"
    )
    assert collect_sorted(
        lookups.lookup_by_customer_id(summary_df, "c1"), "total_purchases"
    ) == [(6,)]
    assert collect_sorted(
        lookups.lookup_by_customer_id(summary_df, requests_df), "request_id"
    ) == [(1,), (2,)]


def test_event_lookup_returns_same_rows_from_keyed_table_and_df(
    spark, odd_data, warehouse
):
    events_df = read_input(spark, odd_data, "stored_events")
    warehouse.load((STREAMING_EVENTS, events_df))
    lookup_args = ("purchase_made", utc(2024, 11, 1), utc(2024, 12, 1))
    result = lookups.lookup_events_by_type(
        warehouse.table(STREAMING_EVENTS), *lookup_args
    )
    assert (
        collect_sorted(result)
        == collect_sorted(lookups.lookup_events_by_type(events_df, *lookup_args))
        != []
    )
