"""Sales analytics: trends, rankings, seasonality and discounts.

Purchases are always aggregated before window functions are applied, so window partition sizes are
bounded by the number of dates or stores, regardless of purchase volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    grouping_id,
    lit,
    month,
    posexplode,
    rank,
    trim,
    try_divide,
    unix_date,
    when,
    year,
)

from tillhouse.functions.money import sum_money, total
from tillhouse.functions.text import first_match
from tillhouse.functions.times import utc_day, utc_month
from tillhouse.relational.skew import broadcast_if_small
from tillhouse.relational.versions import get_top_n_by_key
from tillhouse.schemas import INT, MONEY_SUM

CUBE_DIMENSIONS = (
    "purchase_month",
    "product_category",
    "store_location",
    "payment_method",
)

# Inclusive upper bound of each discount band; higher rates fall into "over_25".
DISCOUNT_BANDS = {
    "none": Decimal(0),
    "up_to_10": Decimal("0.10"),
    "up_to_25": Decimal("0.25"),
}


def filter_listed_categories(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the purchases whose category appears in `rules`."""
    return purchases.join(broadcast_if_small(rules), "product_category", "left_semi")


def compute_daily_revenue_trend(purchases: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with a rolling 7-day sum and revenue 7 days earlier."""
    daily = (
        purchases.where(col("purchase_date").isNotNull())
        .groupBy("product_category", utc_day("purchase_date").alias("purchase_day"))
        .agg(count("*").alias("purchases"), sum_money().alias("revenue"))
    )
    day_window = Window.partitionBy("product_category").orderBy(
        unix_date("purchase_day")
    )

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        revenue = F.sum("revenue").over(
            day_window.rangeBetween(start_offset, end_offset)
        )
        return coalesce(revenue, lit(0)).cast(MONEY_SUM)

    return daily.withColumns(
        {
            "revenue_7d": sum_revenue_between(-6, 0),
            "revenue_week_ago": sum_revenue_between(-7, -7),
        }
    )


def build_revenue_cube(purchases: DataFrame) -> DataFrame:
    """Aggregate over every subset of `CUBE_DIMENSIONS`; `rolled_up` is the grouping ID bitmask.

    Purchases are pre-aggregated to the finest grain, so the 16x expansion applies only to totals.
    """
    base_totals = (
        purchases.withColumn("purchase_month", utc_month("purchase_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.sum("discount_amount").alias("discounts"),
            F.sum("tax_amount").alias("taxes"),
        )
    )
    count_cols = ("purchases", "units")
    amount_cols = ("revenue", "discounts", "taxes")
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast(INT).alias("rolled_up"),
            *(total(name).alias(name) for name in count_cols),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *count_cols, *amount_cols)
    )


def compute_category_seasonality(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each listed category's purchase share by month of year with its monthly weights."""
    counts = (
        filter_listed_categories(purchases, rules)
        .groupBy("product_category", month(utc_day("purchase_date")).alias("month_no"))
        .agg(count("*").alias("purchases"))
    )
    category_months = explode_monthly_weights(rules).join(
        counts, ["product_category", "month_no"], "left"
    )
    month_window = Window.partitionBy("month_no")
    category_window = Window.partitionBy("product_category")
    shares = category_months.fillna({"purchases": 0}).withColumns(
        {
            "observed_share": try_divide(
                "purchases", F.sum("purchases").over(month_window)
            ),
            "expected_share": col("weight") / F.sum("weight").over(month_window),
            "all_year": F.sum("purchases").over(category_window),
        }
    )
    # Each month has one row per category, so summing `all_year` over a month gives the grand total.
    yearly_share = try_divide("all_year", F.sum("all_year").over(month_window))
    return shares.where(col("observed_share").isNotNull()).select(
        "product_category",
        "month_no",
        "purchases",
        "observed_share",
        "expected_share",
        try_divide("observed_share", yearly_share).alias("seasonal_index"),
    )


def explode_monthly_weights(rules: DataFrame) -> DataFrame:
    """Explode the rules into one row per category and `month_no`, with that month's `weight`."""
    exploded = rules.select(
        "*", posexplode("month_weights").alias("month_no", "weight")
    )
    return exploded.withColumn("month_no", col("month_no") + 1).drop("month_weights")


def get_top_products_per_category(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue in each category. Product names are trimmed first."""
    product_totals = (
        purchases.withColumn("product_name", trim("product_name"))
        .where(col("product_name") != "")
        .groupBy("product_category", "product_name")
        .agg(
            count("*").alias("purchases"),
            total("quantity").alias("units"),
            count_distinct("customer_id").alias("buyers"),
            sum_money().alias("revenue"),
        )
    )
    ranked = get_top_n_by_key(
        product_totals, ["product_category"], [desc("revenue"), "product_name"], limit
    )
    return ranked.select("product_category", "rank_no", *product_totals.columns[1:])


def rank_stores_by_month(purchases: DataFrame) -> DataFrame:
    """Rank stores by monthly revenue, with the prior month's rank and month-over-month growth."""
    monthly = (
        purchases.where(
            col("purchase_date").isNotNull() & col("store_location").isNotNull()
        )
        .groupBy(utc_month("purchase_date").alias("purchase_month"), "store_location")
        .agg(count("*").alias("purchases"), sum_money().alias("revenue"))
    )
    rank_window = Window.partitionBy("purchase_month").orderBy(desc("revenue"))
    month_index = year("purchase_month") * 12 + month("purchase_month")
    prev_month_window = (
        Window.partitionBy("store_location").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_revenue = first("revenue").over(prev_month_window)
    growth = (col("revenue") - prev_revenue).cast("double") / prev_revenue.cast(
        "double"
    )
    return monthly.withColumn("rank_no", rank().over(rank_window)).withColumns(
        {
            "previous_rank": first("rank_no").over(prev_month_window),
            "growth": when(prev_revenue > 0, growth),
        }
    )


def compute_discount_impact(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, units, discounts and revenue by category and discount band."""
    subtotal = col("product_price") * col("quantity")
    discount = col("discount_amount")
    has_valid_rate = coalesce((subtotal > 0) & (discount >= 0), lit(False))
    band_conditions = {
        name: discount <= subtotal * rate for name, rate in DISCOUNT_BANDS.items()
    }
    band = first_match(
        {"unknown": ~has_valid_rate, **band_conditions}, otherwise="over_25"
    )
    category_total = F.sum("purchases").over(Window.partitionBy("product_category"))
    return (
        purchases.groupBy("product_category", band.alias("discount_band"))
        .agg(
            count("*").alias("purchases"),
            total("quantity").alias("units"),
            sum_money(discount).alias("discounts"),
            sum_money().alias("revenue"),
        )
        .withColumn("purchase_share", col("purchases") / category_total)
    )
