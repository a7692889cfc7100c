"""Data quality checks for customers and purchases. Each check returns one row per violation.

Only `missing_value` flags nulls; all other rules skip null inputs.
"""

from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse import shop
from tillhouse.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    age_on,
    micros_between,
    seconds_between,
)
from tillhouse.relational.ordered import Lag, apply_window_ops
from tillhouse.relational.skew import broadcast_if_small, find_hot_keys, salted_join
from tillhouse.schemas import CUSTOMER_SCHEMA, PURCHASE_SCHEMA

EMAIL_PATTERN = r"\A[a-z0-9._+-]+@[a-z0-9._+-]+\.[a-z0-9._+-]+\z"
ZIP_PATTERN = r"\A[0-9]{5}\z"

# Amounts are rounded independently, so they may differ from recomputed values by this much.
ROUNDING_TOLERANCE = Decimal("0.01")


def find_customer_violations(customers: DataFrame, as_of: date) -> DataFrame:
    """Return `customer_id` and `rule_name` for each customer rule violation."""
    rules = {
        "missing_value": _any_null(CUSTOMER_SCHEMA.fieldNames()),
        "bad_email": ~col("email").rlike(EMAIL_PATTERN),
        "bad_zip": ~col("zip_code").rlike(ZIP_PATTERN),
        "bad_country": col("country") != shop.COUNTRY,
        "bad_gender": ~col("gender").isin(*shop.GENDER_SHARES),
        "bad_age": ~age_on("date_of_birth", as_of).between(shop.MIN_AGE, shop.MAX_AGE),
        "updated_before_created": col("updated_at") < col("created_at"),
    }
    emails = customers.where(col("email") != "").select("customer_id", "email")
    duplicate_emails = emails.groupBy("email").count().where(col("count") > 1)
    email_violations = salted_join(emails, duplicate_emails, ["email"], "left_semi")
    row_violations = customers.select(
        "customer_id", _explode_rule_names(_violated_rule_names(rules))
    )
    return row_violations.unionByName(
        email_violations.select("customer_id", lit("shared_email").alias("rule_name"))
    )


def find_purchase_violations(
    purchases: DataFrame, customers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return `customer_id`, `purchase_id` and `rule_name` for each purchase rule violation."""
    # Evaluate row-level rules first, so only the keys and violations go through the customer join.
    checked = purchases.join(
        broadcast_if_small(rules), "product_category", "left"
    ).select(
        "customer_id",
        "purchase_id",
        _violated_rule_names(_build_purchase_rules()).alias("broken"),
    )
    known_ids = customers.select("customer_id", lit(True).alias("known"))
    hot_keys = find_hot_keys(purchases, ["customer_id"])
    violations = concat_ws(
        " ", "broken", _violated_rule_names({"unknown_customer": col("known").isNull()})
    )
    return salted_join(checked, known_ids, ["customer_id"], "left", hot_keys).select(
        "customer_id", "purchase_id", _explode_rule_names(violations)
    )


def find_duplicate_charges(purchases: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return purchases that repeat a customer, product, store and amount within the time limit."""
    match_cols = ["customer_id", "product_name", "store_location", "total_amount"]
    order_cols = ["purchase_date", "purchase_id"]
    candidates = purchases.select(*match_cols, *order_cols).dropna()
    with_previous = apply_window_ops(
        candidates, match_cols, order_cols, {"previous": Lag(struct(*order_cols))}
    )
    gap_micros = micros_between("previous.purchase_date", "purchase_date")
    return with_previous.where(gap_micros <= within_seconds * MICROS_PER_SECOND).select(
        "customer_id",
        "purchase_id",
        "purchase_date",
        "total_amount",
        col("previous.purchase_id").alias("previous_purchase_id"),
        seconds_between("previous.purchase_date", "purchase_date").alias("gap_seconds"),
    )


def _build_purchase_rules() -> dict[str, Column]:
    price = col("product_price")
    discount = col("discount_amount")
    tax = col("tax_amount")
    subtotal = price * col("quantity")
    net = subtotal - discount
    discount_in_range = discount.between(
        subtotal * shop.MIN_DISCOUNT - ROUNDING_TOLERANCE,
        subtotal * shop.MAX_DISCOUNT + ROUNDING_TOLERANCE,
    )
    delay_micros = micros_between("purchase_date", "created_at")
    return {
        "missing_value": _any_null(PURCHASE_SCHEMA.fieldNames()),
        "unknown_category": col("product_category").isNotNull()
        & col("min_price").isNull(),
        "bad_price": ~price.between(col("min_price"), col("max_price")),
        "bad_quantity": ~col("quantity").between(1, shop.MAX_QUANTITY),
        "bad_discount": (discount != 0) & ~discount_in_range,
        "bad_tax": F.abs(tax - net * shop.TAX_RATE) > ROUNDING_TOLERANCE,
        "bad_total": F.abs(col("total_amount") - net - tax) > ROUNDING_TOLERANCE,
        "bad_created_at": ~delay_micros.between(
            0, shop.MAX_RECORDING_DELAY_MINUTES * MICROS_PER_MINUTE
        ),
    }


def _any_null(columns: list[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def _violated_rule_names(rules: dict[str, Column]) -> Column:
    """Return the names of the rules whose condition is true, as a space-separated string.

    Filtering an array instead would disable codegen for all of the rule expressions.
    """
    return concat_ws(" ", *(when(condition, name) for name, condition in rules.items()))


def _explode_rule_names(rule_names: Column) -> Column:
    return explode(regexp_extract_all(rule_names, lit(r"\w+"), 0)).alias("rule_name")
