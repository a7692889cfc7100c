"""Tests for audits and set-based reports, using small inputs with hand-computed results.

All messages, including the malformed ones, are synthetic.
"""

import pytest

from tests.builders import (
    customer,
    make_df,
    make_message,
    purchase,
    collect_sorted,
    utc,
)
from tests.odd_data import category_rules
from tillhouse.operators import baskets, topic_health
from tillhouse.operators.identities import resolve_identities
from tillhouse.operators.reconcile import find_mismatches, build_purchase_tables
from tillhouse.schemas import (
    CATEGORY_RULE_SCHEMA,
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
)


@pytest.fixture
def sent(spark):
    """Return a factory for DataFrames of messages one minute apart, with the first duplicated."""

    def build(*payloads):
        messages = [
            make_message(n, payload, minute=n) for n, payload in enumerate(payloads)
        ]
        return make_df(spark, messages + messages[:1], MESSAGE_SCHEMA)

    return build


def test_category_set_with_exactly_ten_percent_support_is_frequent(spark):
    buyers_by_category = {
        "Gadgets": range(20),
        "House & Yard": (0, 0, 1),
        "gadgets": range(20, 30),
    }
    purchases = [
        purchase(f"{category}-{n}", customer_id=f"c{buyer}", product_category=category)
        for category, buyers in buyers_by_category.items()
        for n, buyer in enumerate(buyers)
    ]
    rules_df = make_df(spark, category_rules(), CATEGORY_RULE_SCHEMA)

    def collect_frequent_sets(rows):
        result_df = baskets.find_frequent_category_sets(
            make_df(spark, rows, PURCHASE_SCHEMA), rules_df
        )
        return collect_sorted(
            result_df, "categories", "set_size", "customers", "support"
        )

    assert collect_frequent_sets(purchases) == [
        ("Gadgets", 1, 20, 1.0),
        ("Gadgets | House & Yard", 2, 2, 0.1),
        ("House & Yard", 1, 2, 0.1),
    ]
    new_customer_purchase = purchase(customer_id="c99", product_category="Gadgets")
    assert collect_frequent_sets([*purchases, new_customer_purchase]) == [
        ("Gadgets", 1, 21, 1.0)
    ]


def test_quarantine_reports_only_first_rejection_reason(sent):
    messages_df = sent(
        b"",
        "[1]",
        '{"data": []}',
        purchase(None, customer_id=None),
        purchase("", customer_id=None),
        purchase(customer_id="", purchase_date=None),
        purchase(purchase_date="2024-02-30", product_category=None),
        purchase(product_category=""),
        purchase(" ", customer_id=" ", product_category=" "),
    )
    quarantined_df = topic_health.quarantined(messages_df, PURCHASE_RECORDS)
    assert collect_sorted(quarantined_df, "msg_offset", "reason") == [
        (0, "empty_value"),
        (1, "not_json_object"),
        (2, "no_payload"),
        (3, "missing_id"),
        (4, "empty_id"),
        (5, "missing_customer"),
        (6, "missing_date"),
        (7, "missing_category"),
    ]


def test_purchase_tables_mismatch_only_when_correction_changes_key(sent):
    corrections = {
        "amount": {},
        "category": {"product_category": "Gadgets"},
        "customer": {"customer_id": "c2"},
        "date": {"purchase_date": utc(2024, 5, 1)},
        "undated": {"purchase_date": None},
    }
    messages_df = sent(
        *(purchase(purchase_id, total_amount=10) for purchase_id in corrections),
        *(
            purchase(purchase_id, total_amount=3, **overrides)
            for purchase_id, overrides in corrections.items()
        ),
    )
    metric_columns = [
        f"{table}_{metric}"
        for metric in ("rows", "amount")
        for table in ("main", "date", "category")
    ]
    assert collect_sorted(
        find_mismatches(*build_purchase_tables(messages_df)),
        "purchase_id",
        *metric_columns,
    ) == [
        ("category", 1, 1, 2, 3, 3, 13),
        ("customer", 2, 1, 1, 13, 3, 3),
        ("date", 1, 2, 2, 3, 13, 13),
        ("undated", 1, 1, 1, 3, 10, 10),
    ]


def test_ingest_duration_includes_rejected_messages_and_zero_duration_gives_zero_rate(
    sent,
):
    columns = ("customers_sent", "purchases_sent", "errors", "purchases_per_minute")
    purchase_messages_df = sent(
        purchase(), purchase(), purchase(""), purchase(None), "cut off {"
    )
    stats_df = topic_health.compute_ingest_statistics(
        sent(customer()), purchase_messages_df
    )
    assert collect_sorted(stats_df, *columns, "duration_minutes") == [
        (1, 3, 2, 0.75, 4)
    ]
    stats_df = topic_health.compute_ingest_statistics(sent(), sent(purchase()))
    assert collect_sorted(stats_df, *columns, "duration_minutes") == [(0, 1, 0, 0, 0)]


def test_identity_resolution_ignores_phones_shared_by_more_than_ten_accounts(spark):
    accounts = [
        *(customer(f"ten-{n}", phone=f"555{'-' * n}0100") for n in range(10)),
        *(customer(f"eleven-{n}", phone="5550199") for n in range(11)),
        customer("chained", email=" TEN-9@shop.example "),
        *(customer(f"short-{n}", phone="555010") for n in range(2)),
    ]
    identities_df = resolve_identities(make_df(spark, accounts, CUSTOMER_SCHEMA))
    actual = collect_sorted(identities_df, "customer_id", "person_id", "accounts")
    linked_ids = ["chained", *(f"ten-{n}" for n in range(10))]
    assert actual == [
        (
            (customer_id, "chained", 11)
            if customer_id in linked_ids
            else (customer_id, customer_id, 1)
        )
        for customer_id in sorted(account["customer_id"] for account in accounts)
    ]
