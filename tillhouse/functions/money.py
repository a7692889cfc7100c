"""Exact decimal arithmetic for monetary amounts. Rounding is half-up (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillhouse.schemas import MONEY, MONEY_SUM


def round_to_cents(amount: Column) -> Column:
    """Round to cents, returning null if the result overflows the `MONEY` type."""
    return F.round(amount, 2).try_cast(MONEY)


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))


def sum_money(amount: Column | str = "total_amount") -> Column:
    """Sum a monetary column, treating nulls as 0."""
    return total(amount).cast(MONEY_SUM)


def avg_order_value(revenue: Column | str, purchase_count: Column | str) -> Column:
    """Return revenue per purchase, rounded to cents. Unlike `avg`, counts null-amount purchases."""
    return round_to_cents(try_divide(revenue, purchase_count))
