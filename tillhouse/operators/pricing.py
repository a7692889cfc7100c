"""Pricing of order lines in exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, lit, when

from tillhouse.functions.money import round_to_cents
from tillhouse.relational.skew import broadcast_if_small
from tillhouse.schemas import MONEY
from tillhouse.shop import TAX_RATE, UNLISTED_MAX_PRICE, UNLISTED_MIN_PRICE


def price_lines(
    order_lines: DataFrame,
    price_column: str = "raw_price",
    tax_rate: Decimal | float = TAX_RATE,
) -> DataFrame:
    """Add `subtotal`, `discount_amount`, `tax_amount` and `total_amount`.

    Tax applies to the net amount after discount, and a null `discount_rate` is treated as zero.
    Each amount is rounded independently as the last step, so the rounded components may differ
    from the total by a cent. Amounts that overflow the money type become null.
    """
    subtotal = col(price_column) * col("quantity")
    discount = subtotal * coalesce("discount_rate", lit(Decimal(0)))
    net = subtotal - discount
    tax = net * lit(Decimal(str(tax_rate)))
    return order_lines.withColumns(
        {
            "subtotal": round_to_cents(subtotal),
            "discount_amount": round_to_cents(discount),
            "tax_amount": round_to_cents(tax),
            "total_amount": round_to_cents(net + tax),
        }
    )


def round_to_price_point(price: Column, min_price: Column, max_price: Column) -> Column:
    """Clamp a price to a range, then round to the nearest 0.01 below 10, 0.50 below 100, else 1.

    Uses half-even (banker's) rounding to avoid bias.
    """
    clamped = (
        when(price < min_price, min_price)
        .when(price > max_price, max_price)
        .otherwise(price)
    )
    return (
        when(clamped < 10, bround(clamped, 2))
        .when(clamped < 100, bround(clamped * 2) / 2)
        .otherwise(bround(clamped))
        .cast(MONEY)
    )


def normalize_prices(order_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive `product_price` from `raw_price` and flag out-of-range prices as `clamped`."""
    raw_price = col("raw_price")
    min_price = coalesce("min_price", lit(UNLISTED_MIN_PRICE))
    max_price = coalesce("max_price", lit(UNLISTED_MAX_PRICE))
    price_bounds = broadcast_if_small(rules).select(
        "product_category", "min_price", "max_price"
    )
    return order_lines.join(price_bounds, "product_category", "left").select(
        *order_lines.columns,
        round_to_price_point(raw_price, min_price, max_price).alias("product_price"),
        (~raw_price.between(min_price, max_price)).alias("clamped"),
    )
