"""Jobs that report on the stored customers and purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reports
from tillhouse.sources.dataset import read_input


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count, gender distribution, and top and distinct cities and states."""
    return reports.customer_report(read_input(spark, data_dir, "stored_customers"))


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase totals, category and payment method breakdowns, and the revenue ranking."""
    return reports.purchase_report(read_input(spark, data_dir, "stored_purchases"))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and their distinct cities and states."""
    return reports.compute_customer_totals(
        read_input(spark, data_dir, "stored_customers")
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender."""
    customers = read_input(spark, data_dir, "stored_customers")
    return reports.count_by_value(customers, "gender", "customers")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by customer count."""
    return reports.get_top_locations(
        read_input(spark, data_dir, "stored_customers"), "city"
    )


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by customer count."""
    return reports.get_top_locations(
        read_input(spark, data_dir, "stored_customers"), "state"
    )


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count, total revenue and average order value."""
    return reports.compute_purchase_totals(
        read_input(spark, data_dir, "stored_purchases")
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases (not units sold) by category."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return reports.count_by_value(purchases, "product_category", "purchases")


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and revenue for each category."""
    return reports.compute_category_revenue(
        read_input(spark, data_dir, "stored_purchases")
    )


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by payment method."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return reports.count_by_value(purchases, "payment_method", "purchases")


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue."""
    return reports.rank_categories_by_revenue(
        read_input(spark, data_dir, "stored_purchases")
    )
