"""Check that operators that split hot keys across tasks match their unsplit equivalents exactly."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tests.builders import (
    customer,
    make_df,
    get_physical_plan,
    purchase,
    collect_sorted,
)
from tests.comparison import assert_same_table, run_sql
from tillhouse.operators import lookups
from tillhouse.operators.baskets import find_co_purchased_products
from tillhouse.operators.identities import resolve_identities
from tillhouse.plans import sql
from tillhouse.plans.catalog import discover_jobs
from tillhouse.relational import components, skew
from tillhouse.relational.ordered import (
    Lead,
    ForwardFill,
    Lag,
    RowNumber,
    RunningSum,
    apply_window_ops,
)
from tillhouse.relational.skew import KeySet, find_hot_keys, salted_join
from tillhouse.relational.versions import POSITION_COL
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    LONG,
    PURCHASE_SCHEMA,
    STRING,
    build_schema,
)
from tillhouse.sources.keyed_table import VERSION_COUNT_COL
from tillhouse.tables import TableSpec

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

STEPS = {
    "number": RowNumber(),
    "running": RunningSum("value"),
    "before": Lag("value"),
    "after": Lead("value"),
    "known": ForwardFill("rare"),
}


@pytest.fixture
def lopsided(spark):
    """Return 60,000 skewed rows, split evenly among one hot key, null keys and small groups."""
    return spark.range(60_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "xxhash64(id) AS moment",
        "nullif(id % 7, 0) AS value",
        "IF(id % 9001 = 0, id, NULL) AS rare",
    )


@pytest.fixture
def small_keys_count_as_hot(monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_keys(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert collect_sorted(lopsided.where(hot_keys.test).select("key").distinct()) == [
        ("hot",),
        (None,),
    ]
    assert not find_hot_keys(lopsided, ["id"])
    assert not find_hot_keys(lopsided.limit(0), ["key"])


@pytest.mark.parametrize("group", [["key"], []])
def test_window_ops_match_native_window_functions(lopsided, group):
    window = Window.partitionBy(*group).orderBy(desc("moment"))
    expected_df = lopsided.withColumns(
        {
            "number": row_number().over(window).cast("long"),
            "running": F.sum(coalesce("value", lit(0))).over(window),
            "before": lag("value").over(window),
            "after": lead("value").over(window),
            "known": last("rare", ignorenulls=True).over(window),
        }
    )
    assert_same_table(
        apply_window_ops(lopsided, group, [desc("moment")], STEPS),
        expected_df.toArrow(),
    )


def test_window_ops_spread_hot_key_across_partitions(lopsided):
    result_df = apply_window_ops(lopsided, ["key"], ["moment"], STEPS).checkpoint()
    assert largest_task_share(result_df.where("key = 'hot'")) < 0.6


def test_global_row_number_shuffles_only_once(lopsided):
    numbered_df = apply_window_ops(lopsided, [], ["moment"], {"number": RowNumber()})
    assert "SortMergeJoin" not in get_physical_plan(numbered_df)
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4) AS t(key, found)"
    )
    expected = lopsided.join(lookup_df, "key", how).toArrow()
    assert_same_table(salted_join(lopsided, lookup_df, ["key"], how), expected)


def test_salted_join_spreads_hot_and_null_keys(lopsided):
    joined_df = salted_join(lopsided, lopsided.groupBy("key").count(), ["key"], "left")
    assert largest_task_share(joined_df.checkpoint()) < 0.25


@pytest.mark.parametrize("holders, asked", [(500, 200), (1, 50_000)])
def test_email_lookup_spreads_hot_key_across_partitions(spark, holders, asked):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    customers_df = spark.range(holders).selectExpr(
        "string(id) AS customer_id", "'shared' AS email"
    )
    requests_df = spark.range(asked).selectExpr(
        "id AS request_id", "'shared' AS lookup_value"
    )
    result_df = lookups.lookup_by_email(
        customers_df.checkpoint(), requests_df.checkpoint()
    ).checkpoint()
    assert result_df.count() == result_df.distinct().count() == holders * asked
    assert largest_task_share(result_df) <= 0.25


def test_purchase_lookup_with_small_limits_spreads_hot_key_across_partitions(spark):
    purchases_df = spark.range(5_000).selectExpr(
        "'one' AS customer_id", "string(id) AS purchase_id"
    )
    requests_df = spark.range(2_000).selectExpr(
        "id AS request_id", "'one' AS lookup_value", "200 AS row_limit"
    )
    result_df = lookups.batch_lookup_purchases(purchases_df, requests_df).checkpoint()
    assert result_df.count() == 400_000 and largest_task_share(result_df) <= 0.25


def test_connected_components_spreads_hub_node_across_partitions(spark, monkeypatch):
    task_shares = []

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs).checkpoint()
        if joined_df.count() > 2 * skew.MIN_HOT_ROWS:
            task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    star_edges_df = spark.range(1, 40_000).selectExpr("id AS node", "0L AS neighbour")
    components_df = components.connected_components(star_edges_df)
    assert collect_sorted(components_df.groupBy("component").count(), "count") == [
        (40_000,)
    ]
    assert task_shares and max(task_shares) <= 0.25


def test_keys_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    keys_df = spark.range(3).selectExpr("id", "repeat('x', 500) AS text")
    assert (
        KeySet.of(keys_df, ["id"]).is_small,
        KeySet.of(keys_df, ["text"]).is_small,
    ) == (True, False)


@pytest.mark.parametrize("is_small", [True, False])
def test_key_set_semi_and_anti_joins_are_exact_and_null_safe(
    lopsided, monkeypatch, is_small
):
    # A Bloom filter this small yields many false positives, which the join must then remove.
    monkeypatch.setattr(skew, "SIEVE_WORDS", 4)
    predicate = "coalesce(value, 0) < 2 AND coalesce(key, '') != '7'"
    keys = KeySet(lopsided.where(predicate).select("key", "value").distinct(), is_small)
    assert_same_table(keys.rows_of(lopsided), lopsided.where(predicate).toArrow())
    assert_same_table(
        keys.other_rows_of(lopsided), lopsided.where(f"NOT ({predicate})").toArrow()
    )


def test_bloom_filter_has_low_false_positive_rate(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 2**9)
    keys = KeySet(lopsided.where("id < 3600").select("id"), is_small=False)
    assert 3_600 <= keys._sieved(lopsided).count() < 3_600 + 56_400 / 25


@pytest.mark.usefixtures("small_keys_count_as_hot")
@pytest.mark.parametrize(
    "name",
    [
        "customer_history",
        "customer_purchases",
        "customer_quality_checks",
        "customer_running_spend",
        "erase_customers",
        "purchase_quality_checks",
        "purchases_with_customer_as_of",
        "refresh_customer_summary",
        "resolve_customer_identities",
        "stream_daily_category_revenue",
        "stream_enrich_purchases",
        "stream_purchase_sessions",
        "stream_signup_conversion",
    ],
)
def test_jobs_match_reference_sql_when_splitting_hot_keys(spark, odd_data, name):
    assert_same_table(
        discover_jobs()[name](spark, odd_data),
        run_sql(odd_data, sql.load_statement(name)),
    )


@pytest.mark.usefixtures("small_keys_count_as_hot")
@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(3)
    sizes = [1, 2, 2, 3, 3, 4, 4, 5, 5, 9, 9, 14, 60]
    lines = [
        (f"c{n}", f"item {rng.randrange(30)}")
        for n, s in enumerate(sizes)
        for _ in range(s)
    ]
    baskets = defaultdict(set)
    for customer_id, product in lines:
        baskets[customer_id].add(product)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets.values() for item in items)

    purchases = [
        purchase(f"p{n}", customer_id=c, product_name=p)
        for n, (c, p) in enumerate(lines)
    ]
    result_df = find_co_purchased_products(
        make_df(spark, purchases, PURCHASE_SCHEMA), small_basket
    ).drop("lift")
    assert collect_sorted(result_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_compaction_counts_versions_of_hot_key(spark, warehouse):
    table = warehouse.table(
        TableSpec("counters", build_schema(key=STRING, value=LONG), "key")
    )
    updates_df = spark.range(30_000).selectExpr(
        "IF(id < 100, string(id), 'hot') AS key",
        "id AS value",
        f"struct(timestamp_seconds(0), 0, id, 'topic') AS {POSITION_COL}",
    )
    table.upsert(updates_df.union(updates_df))
    table.upsert(updates_df.where("value % 2 = 0"))
    table.compact()
    actual = collect_sorted(
        table.read(bookkeeping=True), "value", "key", VERSION_COUNT_COL
    )
    assert actual == [(n, str(n), 1) for n in range(100)] + [(29_999, "hot", 29_900)]


def test_excludes_pairs_found_only_in_one_large_basket(spark):
    large_basket_df = spark.range(50_000).selectExpr(
        "'bulk' AS customer_id", "string(id) AS product_name"
    )
    small_basket_df = spark.sql("VALUES ('c1', '7'), ('c1', '8'), ('c1', 'other')")
    lines_df = large_basket_df.union(small_basket_df).selectExpr(
        "*", "'s' AS store_location", "0 AS purchase_date"
    )
    assert collect_sorted(find_co_purchased_products(lines_df)) == [
        ("7", "8", 2, 2, 2, 1.0)
    ]


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    chain = [
        customer(
            f"a{n:02d}",
            email=f" Link{n // 2}@x.example",
            phone=f"555-{(n + 1) // 2:04d}",
        )
        for n in range(60)
    ]
    placeholders = [customer(f"b{n:02d}", email="none@x.example") for n in range(11)]
    household = [
        customer(f"f{n}", email=("HOME", "home")[n % 2] + "@x.example")
        for n in range(10)
    ]
    identities_df = resolve_identities(
        make_df(spark, chain + placeholders + household, CUSTOMER_SCHEMA)
    )
    assert collect_sorted(identities_df) == (
        [(row["customer_id"], "a00", 60) for row in chain]
        + [(row["customer_id"], row["customer_id"], 1) for row in placeholders]
        + [(row["customer_id"], "f0", 10) for row in household]
    )
