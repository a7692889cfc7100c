"""Anomaly scores for purchases, relative to product and customer baselines.

Each feature is scored as a log-likelihood ratio against the most likely value, so 0 is completely
typical, each additional unit is about e times rarer, and the feature scores are additive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asinh,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    map_values,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.text import first_match
from tillhouse.functions.times import utc_hour
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys_from_counts,
    salted_join,
)

# Prior on a product's relative standard deviation, and the prior's weight in purchases.
PRIOR_SPREAD = {"price": 0.1, "quantity": 0.5}
PRIOR_PURCHASES = 4

# Degrees of freedom of the Student's t-distribution. Low values tolerate mild outliers.
DEGREES_OF_FREEDOM = 4

BEHAVIOR_FEATURES = ("store", "time")
HOURS_PER_BAND = 4

_MOMENTS = ("count", "sum", "squares")


def score_purchases(purchases: DataFrame) -> DataFrame:
    """Return each purchase's `score`, its four components and, if positive, the `main_reason`.

    Price and quantity are compared with the product's other purchases, falling back to the
    category if there are none. Store and time of day are compared with the customer's purchases.
    Missing values score 0, since the data quality checks report them.
    """
    # asinh acts as a log transform that also accepts zero and negative values.
    features = purchases.select(
        "customer_id",
        "purchase_id",
        lower(trim("product_name")).alias("product"),
        coalesce("product_category", lit("")).alias("category"),
        asinh("product_price").alias("price"),
        asinh("quantity").alias("quantity"),
        col("store_location").alias("store"),
        floor(utc_hour("purchase_date") / HOURS_PER_BAND).cast("string").alias("time"),
    )
    stats = materialize_as_parquet(_aggregate_statistics(features))
    product_stats = stats.where(col("customer_id").isNull())
    customer_stats = stats.where(col("customer_id").isNotNull())
    category_baselines = broadcast_if_small(
        _compute_baselines(product_stats, "category")
    )
    hot_keys = _detect_hot_keys(product_stats, "product")
    joined = salted_join(
        features,
        _compute_baselines(product_stats, "product"),
        ["product"],
        "left",
        hot_keys,
    )
    deviations = joined.join(category_baselines, "category").select(
        "customer_id",
        "purchase_id",
        *BEHAVIOR_FEATURES,
        *(_deviation_score(metric).alias(f"{metric}_score") for metric in PRIOR_SPREAD),
    )
    hot_keys = _detect_hot_keys(customer_stats, "customer_id")
    scored = salted_join(
        deviations,
        _build_customer_profiles(customer_stats),
        ["customer_id"],
        "left",
        hot_keys,
    )
    scores = {
        name: col(f"{name}_score") for name in (*PRIOR_SPREAD, *BEHAVIOR_FEATURES)
    }
    max_score = greatest(*scores.values())
    reason = first_match(
        {name: (score == max_score) & (score > 0) for name, score in scores.items()}
    )
    return scored.withColumns(
        {f"{name}_score": _rarity_score(name) for name in BEHAVIOR_FEATURES}
    ).select(
        "customer_id",
        "purchase_id",
        *scores.values(),
        sum(scores.values()).alias("score"),
        reason.alias("main_reason"),
    )


def _aggregate_statistics(features: DataFrame) -> DataFrame:
    """Compute moments by product, and counts by customer, store and time band, in one pass."""
    sets = [["product", "category"], ["customer_id", *BEHAVIOR_FEATURES]]
    moments = [
        F.sum(F.pow(metric, power)).alias(f"{metric}_{moment}")
        for metric in PRIOR_SPREAD
        for power, moment in enumerate(_MOMENTS)
    ]
    return features.groupingSets(sets, *sets[0], *sets[1]).agg(
        count("*").alias("count"), *moments
    )


def _detect_hot_keys(stats: DataFrame, column: str) -> HotKeys:
    return find_hot_keys_from_counts(
        stats.groupBy(column).agg(F.sum("count").alias("count")), [column]
    )


def _compute_baselines(product_stats: DataFrame, level: str) -> DataFrame:
    def sum_moments(metric: str) -> Column:
        sums = (F.sum(f"{metric}_{moment}").alias(moment) for moment in _MOMENTS)
        return struct(*sums).alias(f"{level}_{metric}")

    return product_stats.groupBy(level).agg(*map(sum_moments, PRIOR_SPREAD))


def _deviation_score(metric: str) -> Column:
    """Score `metric` against a leave-one-out baseline, so an outlier cannot bias its own score."""
    value = col(metric)
    product_moments = col(f"product_{metric}")
    moments = when(product_moments["count"] > 1, product_moments).otherwise(
        col(f"category_{metric}")
    )
    num_others = moments["count"] - 1
    mean = try_divide(moments["sum"] - value, num_others)
    sum_sq_deviations = greatest(
        moments["squares"] - value * value - num_others * mean * mean, lit(0.0)
    )
    prior = PRIOR_PURCHASES * PRIOR_SPREAD[metric] ** 2
    variance = (sum_sq_deviations + prior) / (num_others + PRIOR_PURCHASES)
    score = (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((value - mean) ** 2 / (DEGREES_OF_FREEDOM * variance))
    )
    return F.round(coalesce(score, lit(0.0)), 6)


def _build_customer_profiles(customer_stats: DataFrame) -> DataFrame:
    """Build per-customer maps of purchase counts, with at most one entry per store or time band."""
    counts = (
        customer_stats.unpivot(
            ["customer_id", "count"], list(BEHAVIOR_FEATURES), "habit", "choice"
        )
        .dropna()
        .groupBy("customer_id", "habit", "choice")
        .agg(F.sum("count").alias("count"))
    )

    def build_count_map(feature: str) -> Column:
        entry = when(col("habit") == feature, struct("choice", "count"))
        return map_from_entries(collect_list(entry)).alias(f"{feature}_counts")

    return counts.groupBy("customer_id").agg(*map(build_count_map, BEHAVIOR_FEATURES))


def _rarity_score(feature: str) -> Column:
    counts = col(f"{feature}_counts")
    ratio = array_max(map_values(counts)) / try_element_at(counts, col(feature))
    return F.round(coalesce(log(ratio), lit(0.0)), 6)
