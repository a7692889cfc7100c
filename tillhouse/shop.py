"""Business rules shared by pricing, data quality checks and the data generators."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.relational.frames import create_literal_df
from tillhouse.schemas import CATEGORY_RULE_SCHEMA

COUNTRY = "USA"
MIN_AGE = 18
MAX_AGE = 80

# Allowed gender values and their share of customers.
GENDER_SHARES = {"Male": 0.48, "Female": 0.48, "Other": 0.02, "Prefer not to say": 0.02}

# Payment methods and their share of purchases.
PAYMENT_SHARES = {
    "Credit Card": 0.35,
    "Debit Card": 0.25,
    "PayPal": 0.15,
    "Apple Pay": 0.08,
    "Google Pay": 0.07,
    "Cash": 0.05,
    "Bank Transfer": 0.05,
}

TAX_RATE = Decimal("0.08")
DISCOUNT_PROBABILITY = 0.3
MIN_DISCOUNT = Decimal("0.05")
MAX_DISCOUNT = Decimal("0.25")
MAX_QUANTITY = 10
MAX_RECORDING_DELAY_MINUTES = 60

# Allowed unit price range for categories without a rule.
UNLISTED_MIN_PRICE = 10
UNLISTED_MAX_PRICE = 100

# Default product categories: (min price, max price, mean quantity).
DEFAULT_CATEGORIES = {
    "Electronics": (50, 2000, 1.2),
    "Clothing": (15, 300, 2.1),
    "Home & Garden": (10, 500, 1.8),
    "Books": (5, 50, 1.5),
    "Sports & Outdoors": (20, 800, 1.3),
    "Health & Beauty": (8, 150, 2.5),
    "Toys & Games": (10, 200, 1.7),
    "Food & Beverages": (5, 100, 3.2),
    "Automotive": (25, 1000, 1.1),
    "Jewelry": (30, 5000, 1.0),
}

# Seasonal demand weights, January to December. Other categories default to 1.0 for every month.
DEFAULT_MONTH_WEIGHTS = {
    "Electronics": [0.8, 0.7, 0.9, 0.9, 1.0, 1.0, 1.1, 1.2, 1.1, 1.0, 1.3, 1.5],
    "Clothing": [0.7, 0.8, 1.1, 1.2, 1.1, 1.0, 0.9, 1.0, 1.2, 1.1, 1.3, 1.4],
    "Home & Garden": [0.6, 0.7, 1.2, 1.4, 1.3, 1.2, 1.1, 1.0, 0.9, 0.8, 0.7, 0.8],
}


def default_category_rules(spark: SparkSession) -> DataFrame:
    """Return the default category rules, for shops that do not define their own."""
    rules = [
        (category, *rule_values, DEFAULT_MONTH_WEIGHTS.get(category, [1.0] * 12))
        for category, rule_values in DEFAULT_CATEGORIES.items()
    ]
    return create_literal_df(spark, rules, CATEGORY_RULE_SCHEMA)
