"""Dashboard metrics from sketches, which keep bounded state per group and merge across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    xxhash64,
)

from tillhouse.functions.times import utc_day, utc_day_text, utc_month
from tillhouse.schemas import MONEY

# HyperLogLog with 2**13 registers has a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Count purchases and estimate buyers per month and category; null marks a subtotal."""
    monthly_sketches = _build_buyer_sketches(
        purchases,
        utc_month("purchase_date").alias("purchase_month"),
        "product_category",
    )
    return monthly_sketches.cube("purchase_month", "product_category").agg(
        F.sum("purchases").alias("purchases"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )


def estimate_rolling_buyers(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Count purchases and estimate buyers over the trailing `days`, per store and trading day."""
    daily_sketches = _build_buyer_sketches(
        purchases, utc_day("purchase_date").alias("purchase_day"), "store_location"
    )
    window = (
        Window.partitionBy("store_location")
        .orderBy(unix_date("purchase_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "store_location",
        "purchase_day",
        F.sum("purchases").over(window).alias(f"purchases_{days}d"),
        hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias(
            f"buyers_{days}d"
        ),
    )


def _build_buyer_sketches(
    purchases: DataFrame, period: Column, dimension: str
) -> DataFrame:
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K)
    return (
        purchases.where(col("purchase_date").isNotNull() & col(dimension).isNotNull())
        .groupBy(period, dimension)
        .agg(count("*").alias("purchases"), sketch.alias("buyers"))
    )


def estimate_order_value_quantiles(
    purchases: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per category. Each estimate is an observed amount."""
    cents = (col("total_amount") * 100).cast("long")
    quantiles = percentile_approx(
        cents, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        purchases.where(col("total_amount").isNotNull())
        .groupBy("product_category")
        .agg(count("*").alias("purchases"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("place", "cents"))
        .select(
            "product_category",
            get(lit(list(percentiles)), "place").alias("percentile_no"),
            "purchases",
            (col("cents").cast("decimal(12,0)") / 100).cast(MONEY).alias("amount"),
        )
    )


def find_heavy_hitters(purchases: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the customers, categories, products and days with at least `min_share` of all purchases.

    A frequent-items sketch produces a bounded list of candidates with no false negatives.
    Only the candidates are counted, so the long tail of rare keys is never shuffled.
    """
    keys = purchases.select(
        "customer_id",
        "product_category",
        "product_name",
        utc_day_text("purchase_date").alias("date_bucket"),
    )
    hashes = keys.select(*(xxhash64(name).alias(name) for name in keys.columns))
    candidates = sorted(set().union(*hashes.freqItems(keys.columns, min_share).first()))
    is_candidate = expr(
        f"xxhash64(key_value) IN ({', '.join(map(str, candidates or [0]))})"
    )
    return (
        keys.unpivot([], None, "key_name", "key_value")
        .where(col("key_value").isNotNull() & is_candidate)
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") / max(purchases.count(), 1) >= min_share)
    )
