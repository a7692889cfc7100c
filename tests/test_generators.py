import math
import re
import uuid
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, format_string

from tests.builders import (
    NEW_YEAR,
    customer,
    make_df,
    make_message,
    purchase,
    rows,
    collect_sorted,
    utc,
)
from tillhouse import shop
from tillhouse.operators import vocabulary
from tillhouse.operators.generate import (
    CustomerPool,
    assign_customers,
    generate_customers,
    generate_purchases,
)
from tillhouse.operators.pricing import price_lines
from tillhouse.operators.producer import check_topics
from tillhouse.operators.quality import (
    find_customer_violations,
    find_purchase_violations,
)
from tillhouse.plans import publishing
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_LINE_SCHEMA,
    PURCHASE_SCHEMA,
)
from tillhouse.sources.dataset import read_input
from tillhouse.streaming.runner import await_streams
from tillhouse.tables import CUSTOMERS, PURCHASES


def assert_shares(values, weights: dict) -> None:
    """Assert that each count is within five standard deviations of the count its weight implies."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        share = weight / sum(weights.values())
        expected = counts.total() * share
        assert (
            abs(counts[value] - expected) <= 5 * math.sqrt(expected * (1 - share)) + 2
        ), value


def uniform_weights(values) -> dict:
    return dict.fromkeys(values, 1)


@pytest.fixture(scope="module")
def people(spark):
    return generate_customers(spark.range(20_000), 42, NEW_YEAR).checkpoint()


@pytest.fixture(scope="module")
def pool(people):
    return CustomerPool.of(people)


@pytest.fixture(scope="module")
def sales(spark, pool):
    return generate_purchases(spark.range(60_000), 42, NEW_YEAR, pool).checkpoint()


def test_customers_are_valid_and_match_expected_distributions(people):
    customers = rows(people)
    violations_df = find_customer_violations(people, NEW_YEAR.date()).where(
        "rule_name != 'shared_email'"
    )
    assert violations_df.count() == 0
    assert people.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CUSTOMER_SCHEMA
    ]
    assert len({row["customer_id"] for row in customers}) == len(customers)
    names = {"Male": vocabulary.MALE_NAMES, "Female": vocabulary.FEMALE_NAMES}
    for row in customers:
        first = row["first_name"].lower()
        last = row["last_name"].lower()
        local_part = rf"{first}[._]?{last}|{first[0]}{last}|{first}\d{{1,3}}|{first}\.{last}\d\d?"
        assert re.fullmatch(rf"({local_part})@\w+\.example", row["email"])
        assert str(uuid.UUID(row["customer_id"], version=4)) == row["customer_id"]
        assert row["first_name"] in names.get(
            row["gender"], names["Male"] + names["Female"]
        )
        assert utc(2023, 1, 1) <= row["created_at"] <= row["updated_at"] <= NEW_YEAR

    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    assert_shares(
        (f"{r['created_at']:%Y%m}" for r in customers),
        Counter(f"{d:%Y%m}" for d in days),
    )
    assert_shares((row["gender"] for row in customers), shop.GENDER_SHARES)
    assert_shares(
        (r["email"].split("@")[1] for r in customers),
        uniform_weights(vocabulary.EMAIL_DOMAINS),
    )


def test_purchases_pass_every_quality_check(spark, sales, people):
    assert sales.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PURCHASE_SCHEMA
    ]
    assert (
        find_purchase_violations(
            sales, people, shop.default_category_rules(spark)
        ).count()
        == 0
    )


def test_purchases_match_expected_distributions(sales):
    purchases = rows(sales)
    assert len({row["purchase_id"] for row in purchases}) == len(purchases)
    assert len({row["product_price"] for row in purchases}) > 500
    for row in purchases:
        price = row["product_price"]
        assert price * 100 % (1 if price < 10 else 50 if price < 100 else 100) == 0
        assert row["purchase_date"].year == 2024

    assert len(set(vocabulary.STORES)) == 50
    assert_shares(
        (row["store_location"] for row in purchases), uniform_weights(vocabulary.STORES)
    )
    assert_shares((row["payment_method"] for row in purchases), shop.PAYMENT_SHARES)
    assert_shares(
        (row["discount_amount"] > 0 for row in purchases), {True: 0.3, False: 0.7}
    )
    delays = (
        (row["created_at"] - row["purchase_date"]).total_seconds() / 60
        for row in purchases
    )
    assert_shares(delays, uniform_weights(range(61)))
    for month in range(12):
        weights = uniform_weights(shop.DEFAULT_CATEGORIES)
        weights |= {
            name: by_month[month]
            for name, by_month in shop.DEFAULT_MONTH_WEIGHTS.items()
        }
        categories = (
            row["product_category"]
            for row in purchases
            if row["purchase_date"].month == month + 1
        )
        assert_shares(categories, weights)
    for name, (_, _, mean) in shop.DEFAULT_CATEGORIES.items():
        tail_probs = {1: 1, 11: 0} | {
            units: math.exp(-units / mean) for units in range(2, 11)
        }
        weights = {
            units: tail_probs[units] - tail_probs[units + 1] for units in range(1, 11)
        }
        assert_shares(
            (row["quantity"] for row in purchases if row["product_category"] == name),
            weights,
        )


def test_preserves_provided_dates_and_customer_ids(spark):
    ids_df = spark.range(2).selectExpr(
        "id",
        "IF(id = 0, TIMESTAMP '1999-05-05 00:00:00Z', NULL) AS purchase_date",
        "IF(id = 0, 'given', NULL) AS customer_id",
    )
    provided, generated = collect_sorted(
        generate_purchases(ids_df, 1, NEW_YEAR), "purchase_date", "customer_id"
    )
    assert provided == (utc(1999, 5, 5), "given")
    assert generated[0].year == 2024 and uuid.UUID(generated[1]).version == 4


@pytest.mark.parametrize("spec", [CUSTOMERS, PURCHASES], ids=lambda spec: spec.name)
def test_output_depends_on_seed_but_not_on_partitioning_or_batching(
    spark, runner, warehouse, pool, tmp_path, spec
):
    def generate(ids_df, seed=0):
        if spec is CUSTOMERS:
            return generate_customers(ids_df, seed, utc(2024, 2, 29))
        return generate_purchases(ids_df, seed, utc(2024, 2, 29), pool)

    spark.range(200, numPartitions=2).write.parquet(str(tmp_path / "ids"))
    reader = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    ids_df = reader.parquet(str(tmp_path / "ids"))
    await_streams(runner.into_table(generate(ids_df), warehouse.table(spec)))
    batch_rows = collect_sorted(generate(spark.range(200, numPartitions=7)))
    assert collect_sorted(warehouse.table(spec).read()) == batch_rows
    assert not set(batch_rows) & set(collect_sorted(generate(spark.range(200), seed=1)))


def test_customer_assignment_is_uniform_and_independent_of_pool_order(
    spark, as_on_a_cluster
):
    ids_df = spark.range(1_000).select(format_string("%03d", "id").alias("customer_id"))
    lines_df = spark.range(2_001).selectExpr(
        "id AS line_id", "IF(id = 0, '', NULL) AS customer_id"
    )
    unchanged, *assigned = collect_sorted(
        assign_customers(lines_df, CustomerPool.of(ids_df), 42)
    )
    assert unchanged == (0, "", False) and all(
        is_assigned for _, _, is_assigned in assigned
    )
    assert_shares(
        (customer_id[0] for _, customer_id, _ in assigned),
        uniform_weights("0123456789"),
    )
    assert (
        abs(
            len({customer_id for _, customer_id, _ in assigned})
            - 1_000 * (1 - 0.999**2_000)
        )
        < 50
    )
    reordered_pool = CustomerPool.of(
        ids_df.repartition(3).sortWithinPartitions(desc("customer_id"))
    )
    assert (
        collect_sorted(assign_customers(lines_df.repartition(5), reordered_pool, 42))[
            1:
        ]
        == assigned
    )

    generated_ids = collect_sorted(
        assign_customers(lines_df, CustomerPool.of(ids_df.limit(0)), 42), "customer_id"
    )[1:]
    assert len({uuid.UUID(customer_id) for (customer_id,) in generated_ids}) == 2_000


def test_tax_rate_is_configurable(spark):
    line = {
        "raw_price": Decimal("24.5"),
        "quantity": 2,
        "discount_rate": Decimal("0.1"),
    }
    priced_df = price_lines(make_df(spark, [line], ORDER_LINE_SCHEMA), tax_rate=0.0725)
    assert collect_sorted(priced_df, "tax_amount", "total_amount") == [
        (Decimal("3.20"), Decimal("47.30"))
    ]


def test_job_row_counts_match_input_tables(spark, shop_data):
    input_tables = {
        publishing.generate_customers: "stored_customers",
        publishing.generate_purchases: "stored_purchases",
        publishing.assign_customers: "order_lines",
    }
    for job, table in input_tables.items():
        assert (
            job(spark, shop_data).dropna().count()
            == read_input(spark, shop_data, table).count()
        )


def test_seeded_topics_contain_no_orphan_purchases(spark, shop_data):
    count = read_input(spark, shop_data, "stored_customers").count()
    assert collect_sorted(publishing.fill_topics(spark, shop_data)) == [
        ("customers", "customer_created", count, count, 0, 0, 0),
        ("purchases", "purchase_made", 4 * count, 4 * count, 0, 0, 0),
    ]


def test_check_topics_detects_invalid_messages(spark):
    customer_messages = [make_message(0, customer("c1")) | {"msg_key": b"c1"}]
    purchase_messages = [
        make_message(0, purchase("p1")) | {"msg_key": b"c1"},
        make_message(1, purchase("p1"), event_type="other") | {"msg_key": b"p1"},
        make_message(2, purchase(None, customer_id="c2")) | {"msg_key": b"c2"},
    ]
    assert collect_sorted(
        check_topics(
            make_df(spark, customer_messages, MESSAGE_SCHEMA),
            make_df(spark, purchase_messages, MESSAGE_SCHEMA),
        )
    ) == [
        ("customers", "any", 1, 1, 0, 0, 0),
        ("purchases", None, 3, 1, 1, 1, 1),
    ]
