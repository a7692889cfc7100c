"""Machine learning jobs on stored purchases. Predictive jobs hold out the last quarter to test."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
)
from tillhouse.models.segments import segment_customers
from tillhouse.plans import AS_OF, SEED
from tillhouse.sources.dataset import read_input

TEST_START_DATE = date(2024, 10, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment buyers by recency, purchase frequency and spend."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return segment_customers(purchases, AS_OF.date(), segments, SEED)


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: date = TEST_START_DATE
) -> DataFrame:
    """Recommend the top ten products for each customer, excluding those already purchased."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return recommendations.recommend_products(purchases, as_of, seed=SEED)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START_DATE,
    end: date = AS_OF.date(),
) -> DataFrame:
    """Predict each existing buyer's repurchase probability in a period, with the actual outcome."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return repeat_purchase.predict_repeat_purchase(purchases, start, end)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = TEST_START_DATE
) -> DataFrame:
    """Forecast daily purchases per category for four weeks, with actuals for comparison."""
    purchases = read_input(spark, data_dir, "stored_purchases")
    return demand.forecast_demand(
        purchases, read_input(spark, data_dir, "category_rules"), start
    )


def fill_missing_categories(
    spark: SparkSession, data_dir: str, hold_out_from: date = TEST_START_DATE
) -> DataFrame:
    """Impute missing categories so those purchases can be loaded into the by-category table."""
    return categories.fill_missing_categories(
        read_input(spark, data_dir, "stored_purchases"),
        read_input(spark, data_dir, "category_rules"),
        datetime.combine(hold_out_from, time()),
    )


def score_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's anomaly score from its price, quantity, store and time of day."""
    return anomalies.score_purchases(read_input(spark, data_dir, "stored_purchases"))
