"""Tests on small inputs with hand-computed results, mostly covering boundary conditions."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from tests.builders import (
    NEW_YEAR,
    customer,
    make_df,
    make_message,
    purchase,
    collect_sorted,
    utc,
)
from tests.odd_data import category_rules
from tillhouse.operators import (
    baskets,
    buyers,
    pricing,
    quality,
    reports,
    sales,
    topic_health,
)
from tillhouse.operators.restatement import restate_revenue
from tillhouse.operators.summary import summarize
from tillhouse.schemas import (
    CATEGORY_RULE_SCHEMA,
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_LINE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
)

TODAY = NEW_YEAR.date()
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def sold(spark):
    """Return a purchase DataFrame factory taking space-separated column names and a tuple per row."""

    def build(columns: str, *rows: tuple):
        row_overrides = (dict(zip(columns.split(), row)) for row in rows)
        return make_df(
            spark,
            [
                purchase(f"p{n}", **overrides)
                for n, overrides in enumerate(row_overrides)
            ],
            PURCHASE_SCHEMA,
        )

    return build


@pytest.fixture
def rules(spark):
    return make_df(spark, category_rules(), CATEGORY_RULE_SCHEMA)


def test_price_normalization_rounds_half_to_even(spark, rules):
    cases = [
        ("Gadgets", "9.995", "10.00", False),
        ("Gadgets", "9.985", "9.98", False),
        ("Gadgets", "10.25", "10.00", False),
        ("Gadgets", "10.75", "11.00", False),
        ("Gadgets", "100.5", "100.00", False),
        ("Gadgets", "150.0001", "150.00", True),
        ("gadgets", "9.5", "10.00", True),
        (None, "101", "100.00", True),
    ]
    lines = [
        {"line_id": n, "product_category": category, "raw_price": D(price)}
        for n, (category, price, *_) in enumerate(cases)
    ]
    result_df = pricing.normalize_prices(
        make_df(spark, [*lines, {"line_id": 8}], ORDER_LINE_SCHEMA), rules
    )
    assert collect_sorted(result_df, "line_id", "product_price", "clamped") == [
        *((n, D(price), clamped) for n, (*_, price, clamped) in enumerate(cases)),
        (8, None, None),
    ]


def test_line_amounts_round_and_overflow_independently(spark):
    inputs = [
        (D("24.50"), 2, D("0.1")),
        (D("0.005"), -1, None),
        (D(60_000_000), 2, D("0.5")),
    ]
    lines = [
        dict(zip(("raw_price", "quantity", "discount_rate"), values))
        for values in inputs
    ]
    result_df = pricing.price_lines(make_df(spark, lines, ORDER_LINE_SCHEMA))
    assert collect_sorted(
        result_df, "subtotal", "discount_amount", "tax_amount", "total_amount"
    ) == [
        (D("-0.01"), 0, 0, D("-0.01")),
        (49, D("4.90"), D("3.53"), D("47.63")),
        (None, 60_000_000, 4_800_000, 64_800_000),
    ]


def test_charges_exactly_one_minute_apart_are_duplicates(sold):
    timestamps = [
        (NEW_YEAR + timedelta(seconds=s),) for s in (0, 0, 60, 119.9, 179.900001)
    ]
    duplicates_df = quality.find_duplicate_charges(
        sold("purchase_date", *timestamps, (None,))
    )
    assert collect_sorted(
        duplicates_df, "purchase_id", "previous_purchase_id", "gap_seconds"
    ) == [
        ("p1", "p0", 0),
        ("p2", "p1", 60),
        ("p3", "p2", 59),
    ]


def test_discount_band_upper_bounds_are_inclusive(sold):
    discounts = ("-0.01", "0", "0.01", "10", "10.01", "25", "25.01")
    lines = [(D(50), D(discount)) for discount in discounts] + [(D(0), D(0))]
    result_df = sales.compute_discount_impact(
        sold("product_price discount_amount", *lines)
    )
    assert collect_sorted(
        result_df, "discount_band", "discounts", "purchase_share"
    ) == [
        ("none", 0, 1 / 8),
        ("over_25", D("25.01"), 1 / 8),
        ("unknown", D("-0.01"), 2 / 8),
        ("up_to_10", D("10.01"), 2 / 8),
        ("up_to_25", D("35.01"), 2 / 8),
    ]


def test_tied_customers_get_equal_rfm_scores(sold):
    purchases_df = sold(
        "customer_id purchase_date total_amount",
        ("a", utc(2024, 12, 31, 23, 59), D(5)),
        ("a", utc(2024, 1, 1), D(5)),
        ("b", utc(2024, 12, 31), D(10)),
        ("c", utc(2024, 12, 1), None),
        ("c", NEW_YEAR, D(99)),
    )
    assert collect_sorted(buyers.compute_rfm_scores(purchases_df, TODAY)) == [
        ("a", 1, 2, 10, 2, 4, 2),
        ("b", 1, 1, 10, 2, 1, 2),
        ("c", 31, 1, 0, 1, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months(sold):
    purchases_df = sold(
        "customer_id purchase_date total_amount",
        ("a", utc(2024, 1, 31, 23, 59), D(1)),
        ("a", utc(2024, 2, 1), D(2)),
        ("a", utc(2024, 2, 29), D(4)),
        ("b", utc(2024, 1, 1), None),
        ("b", None, D(8)),
    )
    assert collect_sorted(buyers.compute_cohort_retention(purchases_df)) == [
        (JANUARY, 0, 2, 2, 1.0, 1),
        (JANUARY, 1, 2, 1, 0.5, 6),
    ]


def test_cube_distinguishes_null_category_from_rollup(sold):
    cube_df = sales.build_revenue_cube(
        sold("product_category total_amount", (None, D(1)), ("Toys", D(2)))
    )
    assert cube_df.count() == 8 * 2 + 8
    totals_df = cube_df.where("rolled_up IN (11, 15)")
    assert collect_sorted(totals_df, "rolled_up", "product_category", "revenue") == [
        (11, "Toys", 2),
        (11, None, 1),
        (15, None, 3),
    ]


def test_seasonal_shares(sold, rules):
    category_months = [
        ("Gadgets", 1),
        ("House & Yard", 1),
        ("Gadgets", 11),
        ("Gadgets", 11),
        ("Other", 5),
    ]
    purchases_df = sold(
        "product_category purchase_date",
        *((c, utc(2024, m, 1)) for c, m in category_months),
    )
    assert collect_sorted(sales.compute_category_seasonality(purchases_df, rules)) == [
        pytest.approx(row)
        for row in [
            ("Gadgets", 1, 1, 1 / 2, 1 / 3, 2 / 3),
            ("Gadgets", 11, 2, 1, 9 / 14, 4 / 3),
            ("House & Yard", 1, 1, 1 / 2, 1 / 3, 2),
            ("House & Yard", 11, 0, 0, 3 / 14, 0),
            ("Unsold", 1, 0, 0, 1 / 3, None),
            ("Unsold", 11, 0, 0, 2 / 14, None),
        ]
    ]


def test_tied_stores_share_rank_and_previous_rank_is_null_after_missing_month(sold):
    monthly_revenue = [
        (1, "A", 10),
        (1, "B", 10),
        (1, "C", 0),
        (2, "A", 15),
        (2, "C", 20),
        (4, "A", 1),
    ]
    lines = (
        (utc(2024, month, 1), store, D(amount))
        for month, store, amount in monthly_revenue
    )
    result_df = sales.rank_stores_by_month(
        sold("purchase_date store_location total_amount", *lines)
    )
    assert collect_sorted(result_df.drop("purchases", "revenue")) == [
        (JANUARY, "A", 1, None, None),
        (JANUARY, "B", 1, None, None),
        (JANUARY, "C", 3, None, None),
        (FEBRUARY, "A", 2, 1, 0.5),
        (FEBRUARY, "C", 1, 3, None),
        (APRIL, "A", 1, None, None),
    ]


def test_null_city_is_counted_and_ranks_last_in_ties(spark):
    customers = [
        customer(f"c{n}", city=city)
        for n, city in enumerate(["b", "b", None, "a", "B"])
    ]
    report_df = reports.customer_report(make_df(spark, customers, CUSTOMER_SCHEMA))
    assert collect_sorted(
        report_df.where("section LIKE '%cities'"), "rank_no", "label", "figure"
    ) == [
        (1, "b", 2),
        (2, "B", 1),
        (3, "a", 1),
        (4, None, 1),
        (None, None, 4),
    ]


def test_average_order_value_counts_null_amounts_and_rounds_half_up(sold):
    purchases_df = sold("total_amount product_category", (D("0.05"), "b"), (None, ""))
    average_df = reports.purchase_report(purchases_df).where(
        "section = 'average_order_value'"
    )
    assert collect_sorted(average_df, "figure") == [(D("0.03"),)]
    summary_df = summarize(purchases_df, NEW_YEAR)
    assert collect_sorted(summary_df, "average_order_value", "favorite_category") == [
        (D("0.03"), "")
    ]


def test_age_band_changes_on_birthday(spark, sold):
    birth_dates = [
        date(2007, 1, 2),
        date(2007, 1, 1),
        date(1944, 1, 2),
        date(1944, 1, 1),
        None,
    ]
    customers = [
        customer(f"c{n}", date_of_birth=birth_date)
        for n, birth_date in enumerate(birth_dates)
    ]
    purchases_df = sold(
        "customer_id total_amount", *((f"c{n}", D(n)) for n in range(6))
    )
    result_df = buyers.compute_revenue_by_demographics(
        purchases_df, make_df(spark, customers, CUSTOMER_SCHEMA), TODAY
    )
    bands = ["under_18", "18_29", "60_80", "over_80", "unknown", "unknown"]
    expected = [(n, band, n < 5) for n, band in enumerate(bands)]
    assert (
        collect_sorted(result_df, "revenue", "age_band", "known_customer") == expected
    )


def test_running_spend_breaks_ties_by_id(sold):
    later_timestamp = NEW_YEAR + timedelta(seconds=1.9)
    purchases_df = sold(
        "purchase_date total_amount",
        (later_timestamp, D(-2)),
        (NEW_YEAR, None),
        (NEW_YEAR, D(5)),
    )
    assert collect_sorted(
        buyers.compute_running_spend(purchases_df).drop("customer_id", "purchase_date")
    ) == [
        ("p0", 3, 3, 1),
        ("p1", 1, 0, None),
        ("p2", 2, 5, 0),
    ]


def test_revenue_concentration_includes_only_positive_spend(sold):
    purchases_df = sold(
        "customer_id total_amount", ("b", D(1)), ("a", D(1)), ("c", D(2)), ("d", D(0))
    )
    assert collect_sorted(buyers.compute_revenue_concentration(purchases_df)) == [
        ("a", 2, 1, 3, 0.75),
        ("b", 3, 1, 4, 1.0),
        ("c", 1, 2, 2, 0.5),
    ]


def test_rolling_seven_day_window_excludes_same_day_last_week(sold):
    daily_revenue = (
        (utc(2024, 3, day), D(amount)) for day, amount in [(1, 1), (7, 2), (8, 4)]
    )
    result_df = sales.compute_daily_revenue_trend(
        sold("purchase_date total_amount", *daily_revenue)
    )
    assert collect_sorted(result_df, "revenue", "revenue_7d", "revenue_week_ago") == [
        (1, 1, 0),
        (2, 3, 0),
        (4, 6, 1),
    ]


def test_top_products_are_grouped_by_trimmed_name(sold):
    lines = [(" lamp ", D(1)), ("lamp", D(1)), ("Lamp", D(2)), ("  ", D(9))]
    result_df = sales.get_top_products_per_category(
        sold("product_name total_amount", *lines)
    )
    assert collect_sorted(result_df, "rank_no", "product_name", "purchases") == [
        (1, "Lamp", 1),
        (2, "lamp", 2),
    ]


def test_offset_audit_counts_redelivery_only_as_duplicate(spark):
    messages = [
        make_message(offset, None, minute)
        for offset, minute in [(3, 5), (3, 5), (4, 4), (8, 4)]
    ]
    audit_df = topic_health.offset_audit(
        make_df(spark, messages, MESSAGE_SCHEMA), PURCHASE_RECORDS
    )
    assert collect_sorted(audit_df) == [("purchases", 0, 4, 3, 3, 8, 3, 1, 1)]


def test_lag_band_upper_bounds_are_exclusive(spark):
    lag_minutes = [-1, 0, 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60]
    messages = [
        make_message(n, purchase(purchase_date=NEW_YEAR, total_amount=n), minute)
        for n, minute in enumerate(lag_minutes)
    ]
    profile_df = topic_health.profile_late_arrivals(
        make_df(spark, messages, MESSAGE_SCHEMA)
    )
    actual = collect_sorted(profile_df, "amount", "lag_band")
    assert actual == list(
        enumerate(["future", "hour", "day", "week", "month", "older"])
    )


def test_revenue_restatement_reconciles_exactly(spark, sold):
    stored_df = sold(
        "product_category total_amount", ("A", D(1)), ("A", D(20)), ("A", D(300))
    )
    updates = [("p0", "A", 3), ("p1", None, 25), ("p9", "A", 4000), ("p9", "A", 4000)]
    messages = [
        make_message(
            n, purchase(purchase_id, product_category=category, total_amount=amount)
        )
        for n, (purchase_id, category, amount) in enumerate(updates)
    ]
    assert collect_sorted(
        restate_revenue(stored_df, make_df(spark, messages, MESSAGE_SCHEMA))
    ) == [
        (MARCH, "A", 321, 4000, 0, 20, 2, 4303),
        (MARCH, None, 0, 0, 25, 0, 0, 25),
    ]


def test_customer_validation_edge_cases(spark):
    cases = {
        "eighteen": ({"date_of_birth": date(2007, 1, 1)}, None),
        "seventeen": ({"date_of_birth": date(2007, 1, 2)}, "bad_age"),
        "eighty": ({"date_of_birth": date(1944, 1, 2)}, None),
        "eighty-one": ({"date_of_birth": date(1944, 1, 1)}, "bad_age"),
        "line-break": ({"zip_code": "01970\n"}, "bad_zip"),
        "recased": ({"email": "Twin@shop.example"}, "bad_email"),
        "twin-1": ({"email": "twin@shop.example"}, "shared_email"),
        "twin-2": ({"email": "twin@shop.example"}, "shared_email"),
        "empty-1": ({"email": ""}, "bad_email"),
        "empty-2": ({"email": ""}, "bad_email"),
        "nulls": ({"email": None, "gender": None, "country": None}, "missing_value"),
        "padded": ({"country": "USA "}, "bad_country"),
        "lower-case": ({"gender": "other"}, "bad_gender"),
        "unedited": ({"updated_at": customer()["created_at"]}, None),
        "backdated": ({"updated_at": utc(2023, 4, 5)}, "updated_before_created"),
    }
    customers = [
        customer(name, phone="555 0100", **overrides)
        for name, (overrides, _) in cases.items()
    ]
    violations_df = quality.find_customer_violations(
        make_df(spark, customers, CUSTOMER_SCHEMA), TODAY
    )
    assert collect_sorted(violations_df) == sorted(
        (name, rule) for name, (_, rule) in cases.items() if rule
    )


def test_amount_validation_has_one_cent_tolerance(spark, rules):
    # Discount, tax and total of two units at 50.00.
    cases = {
        "least discount": ("4.99", "7.60", "102.61", None),
        "too little discount": ("4.98", "7.60", "102.62", "bad_discount"),
        "most discount": ("25.01", "6.00", "80.99", None),
        "too much discount": ("25.02", "6.00", "80.98", "bad_discount"),
        "a cent more of each": ("0.00", "8.01", "108.02", None),
        "two cents more tax": ("0.00", "8.02", "108.02", "bad_tax"),
        "two cents less in all": ("0.00", "8.00", "107.98", "bad_total"),
    }
    columns = ("discount_amount", "tax_amount", "total_amount")
    base_fields = {"product_category": "Gadgets", "product_price": D("50.00")}
    purchases = [
        purchase(name, **base_fields, **dict(zip(columns, map(D, amounts))))
        for name, (*amounts, _) in cases.items()
    ]
    customers_df = make_df(spark, [customer()], CUSTOMER_SCHEMA)
    violations_df = quality.find_purchase_violations(
        make_df(spark, purchases, PURCHASE_SCHEMA), customers_df, rules
    )
    expected = sorted((name, rule) for name, (*_, rule) in cases.items() if rule)
    assert collect_sorted(violations_df, "purchase_id", "rule_name") == expected


def test_lift_includes_single_product_baskets_and_deduplicates_items(sold):
    products_by_customer = {
        "c1": "aab",
        "c2": "abc",
        "c3": "a",
        "c4": "d",
        "c5": [None],
    }
    lines = [
        (customer_id, product)
        for customer_id, products in products_by_customer.items()
        for product in products
    ]
    result_df = baskets.find_co_purchased_products(
        sold("customer_id product_name", *lines)
    )
    assert collect_sorted(result_df) == [("a", "b", 2, 3, 2, pytest.approx(4 / 3))]


def test_field_drift_distinguishes_numeric_string_from_number_and_null_from_missing(
    spark,
):
    payloads = [
        {"quantity": 2},
        {"quantity": 2.5},
        {"quantity": "2"},
        {"Quantity": None},
        {},
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    drift_df = topic_health.field_drift(
        make_df(spark, messages + messages[:1], MESSAGE_SCHEMA), PURCHASE_RECORDS
    )
    assert collect_sorted(
        drift_df, "field_name", "json_type", "messages", "in_schema"
    ) == [
        ("Quantity", "null", 1, False),
        ("quantity", "number", 2, True),
        ("quantity", "string", 1, True),
    ]
