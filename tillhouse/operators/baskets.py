"""Market basket analysis: product pairs per checkout and frequent category sets per customer."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.sales import filter_listed_categories
from tillhouse.relational.frames import materialize
from tillhouse.relational.skew import find_hot_keys, salted_join

BASKET_KEY = ("customer_id", "store_location", "purchase_date")
PAIR_KEY = ("product_a", "product_b")

# Baskets with up to this many line items are collected into a single row to generate pairs.
MAX_SMALL_BASKET_SIZE = 64


def find_co_purchased_products(
    purchases: DataFrame, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is the set of products with the same customer, store and timestamp. Baskets of any
    size are counted in full; `size_threshold` only selects the pair generation strategy.
    """
    line_items = purchases.select(*BASKET_KEY, "product_name").dropna()
    basket_sizes = line_items.groupBy(*BASKET_KEY).agg(count("*").alias("lines"))
    num_baskets, max_size = basket_sizes.agg(count("*"), F.max("lines")).first()
    if num_baskets and max_size > size_threshold:
        large_baskets = materialize(basket_sizes.where(col("lines") > size_threshold))
        items, pairs = _count_pairs_with_large_baskets(
            line_items, large_baskets, size_threshold
        )
    else:
        items, occurrences = _expand_small_baskets(line_items)
        pairs = _count_pairs(occurrences)

    support = items.groupBy("product_name").count().where(col("count") >= 2)
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return (
        _join_product_metric(
            pairs.where(col("baskets_both") >= 2), "baskets", support, items
        )
        .select(*PAIR_KEY, "baskets_both", "baskets_a", "baskets_b")
        .withColumn("lift", col("baskets_both") * float(num_baskets) / lift_denominator)
    )


def _expand_small_baskets(line_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode each basket into one row per product and, separately, one row per product pair."""
    baskets = materialize(
        line_items.groupBy(*BASKET_KEY)
        .agg(sort_array(collect_set("product_name")).alias("products"))
        .select("products")
    )
    remaining_products = F.slice("products", col("place") + 2, size("products"))
    occurrences = baskets.select(
        "products", posexplode("products").alias("place", "product_a")
    ).select("product_a", explode(remaining_products).alias("product_b"))
    return baskets.select(explode("products").alias("product_name")), occurrences


def _count_pairs_with_large_baskets(
    line_items: DataFrame, large_baskets: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per product per basket, and exact counts for all pairs that can recur.

    Each product is excluded from pairing in its largest large basket, so the largest basket overall
    generates no pairs. A recurring pair is still found in all of its baskets except possibly one:
    the smaller of its two products' largest baskets. One lookup per pair corrects the count.
    """
    hot_keys = find_hot_keys(line_items, BASKET_KEY)
    small_items, small_pairs = _expand_small_baskets(
        salted_join(line_items, large_baskets, BASKET_KEY, "left_anti", hot_keys)
    )
    large_items = materialize(
        salted_join(line_items, large_baskets, BASKET_KEY, "inner", hot_keys)
        .select(struct("lines", *BASKET_KEY).alias("basket"), "product_name")
        .distinct()
    )
    largest_by_product = large_items.groupBy("product_name").agg(
        F.max("basket").alias("basket")
    )
    items_to_pair = large_items.join(
        largest_by_product, ["product_name", "basket"], "left_anti"
    )
    partial_counts = _count_pairs(
        small_pairs.unionByName(_generate_pairs_by_block(items_to_pair, block_size))
    )

    a_is_smaller = col("largest_a") <= col("largest_b")
    corrections = (
        _join_product_metric(partial_counts, "largest", largest_by_product, line_items)
        .select(
            *PAIR_KEY,
            least("largest_a", "largest_b").alias("basket"),
            when(a_is_smaller, col("product_b"))
            .otherwise(col("product_a"))
            .alias("product_name"),
        )
        .join(large_items, ["basket", "product_name"], "left_semi")
        .select(*PAIR_KEY, lit(1).alias("baskets_both"))
    )
    counts = partial_counts.unionByName(corrections)
    pairs = counts.groupBy(*PAIR_KEY).agg(F.sum("baskets_both").alias("baskets_both"))
    return small_items.unionByName(large_items.select("product_name")), pairs


def _generate_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate product pairs with a blocked self-join, spreading each basket across many tasks."""
    block_counts = items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_block_counts = salted_join(items, block_counts, ["basket"])
    left = with_block_counts.select(
        "basket",
        col("product_name").alias("product_a"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    right = with_block_counts.select(
        "basket",
        col("product_name").alias("product_b"),
        pmod(xxhash64("product_name"), "blocks").alias("block"),
    )
    joined = left.join(right, ["basket", "block"])
    return joined.where(col("product_a") < col("product_b")).select(*PAIR_KEY)


def _join_product_metric(
    pairs: DataFrame, prefix: str, product_metric: DataFrame, sales: DataFrame
) -> DataFrame:
    """Join a product metric as `<prefix>_a` and `<prefix>_b`, salting the hot products in `sales`."""
    for side, join_key in zip("ab", PAIR_KEY):
        hot_keys = find_hot_keys(
            sales.withColumnRenamed("product_name", join_key), [join_key]
        )
        pairs = salted_join(
            pairs,
            product_metric.toDF(join_key, f"{prefix}_{side}"),
            [join_key],
            hot=hot_keys,
        )
    return pairs


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*PAIR_KEY).agg(count("*").alias("baskets_both"))


def find_frequent_category_sets(
    purchases: DataFrame, rules: DataFrame, min_support: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the itemsets of listed categories bought by at least `min_support` of customers."""
    # Each collected list is bounded by the number of rows in the rules table.
    category_sets = materialize(
        filter_listed_categories(purchases, rules)
        .select("customer_id", "product_category")
        .distinct()
        .groupBy("customer_id")
        .agg(collect_list("product_category").alias("items"))
        .select("items")
    )
    num_customers = max(category_sets.count(), 1)
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the cutoff.
    threshold = (math.ceil(num_customers * min_support) - 0.5) / num_customers
    return (
        FPGrowth(minSupport=threshold)
        .fit(category_sets)
        .freqItemsets.select(
            array_join(sort_array("items"), " | ").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("customers"),
            (col("freq") / num_customers).alias("support"),
        )
    )
