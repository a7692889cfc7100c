"""Jobs that analyse the stored purchases for dashboards and merchandising."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, buyers, estimates, sales
from tillhouse.plans import AS_OF
from tillhouse.relational.frames import write_table
from tillhouse.session import workspace
from tillhouse.sources.dataset import read_input


def revenue_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by the buyer's state, gender and age band."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    customers = read_input(spark, data_dir, "stored_customers")
    return buyers.compute_revenue_by_demographics(purchases, customers, AS_OF.date())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(
        read_input(spark, data_dir, "stored_purchases"), AS_OF.date()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase."""
    return buyers.compute_cohort_retention(
        read_input(spark, data_dir, "stored_purchases")
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative spend over their purchases in chronological order."""
    return buyers.compute_running_spend(read_input(spark, data_dir, "stored_purchases"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and compute their cumulative share of revenue."""
    return buyers.compute_revenue_concentration(
        read_input(spark, data_dir, "stored_purchases")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with trailing-week and prior-week metrics."""
    return sales.compute_daily_revenue_trend(
        read_input(spark, data_dir, "stored_purchases")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue totals and subtotals by month, category, store and payment method."""
    cube = sales.build_revenue_cube(read_input(spark, data_dir, "stored_purchases"))
    with workspace(spark, "dashboard") as output_dir:
        return write_table(cube, f"{output_dir}/revenue_cube")


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's share of purchases by month with its configured weights."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return sales.compute_category_seasonality(
        purchases, read_input(spark, data_dir, "category_rules")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.get_top_products_per_category(
        read_input(spark, data_dir, "stored_purchases")
    )


def store_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by monthly revenue, including growth and previous rank."""
    return sales.rank_stores_by_month(read_input(spark, data_dir, "stored_purchases"))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount level."""
    return sales.compute_discount_impact(
        read_input(spark, data_dir, "stored_purchases")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products purchased in the same basket and compute their lift."""
    return baskets.find_co_purchased_products(
        read_input(spark, data_dir, "stored_purchases")
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets with a minimum support of 10% of customers."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return baskets.find_frequent_category_sets(
        purchases, read_input(spark, data_dir, "category_rules")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and category, with subtotals."""
    return estimates.estimate_distinct_buyers(
        read_input(spark, data_dir, "stored_purchases")
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store and day over a trailing 30-day window."""
    return estimates.estimate_rolling_buyers(
        read_input(spark, data_dir, "stored_purchases")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per category."""
    return estimates.estimate_order_value_quantiles(
        read_input(spark, data_dir, "stored_purchases")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, categories, products and days that would cause partition skew."""
    return estimates.find_heavy_hitters(read_input(spark, data_dir, "stored_purchases"))
