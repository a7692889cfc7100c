"""Build and incrementally refresh the per-customer summary table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, mode

from tillhouse.functions.money import avg_order_value, sum_money
from tillhouse.functions.times import timestamp_lit
from tillhouse.relational.skew import KeySet
from tillhouse.relational.versions import POSITION_COL
from tillhouse.schemas import INT
from tillhouse.sources.keyed_table import Commit, KeyedTable


def summarize(purchases: DataFrame, as_of: datetime | None) -> DataFrame:
    """Aggregate purchases into one summary row per customer.

    The favorite category and payment method are the most frequent values, with ties broken by name
    ascending. `last_updated` is `as_of` if given, otherwise the customer's latest message time,
    which requires `POSITION_COL` in `purchases`. All metrics use map-side partial aggregation, so
    a hot customer key costs no more than any other after the scan.
    """
    last_updated = (
        F.max(col(POSITION_COL)["msg_time"]) if as_of is None else timestamp_lit(as_of)
    )
    return purchases.groupBy("customer_id").agg(
        count("*").try_cast(INT).alias("total_purchases"),
        sum_money().alias("total_spent"),
        avg_order_value(sum_money(), count("*")).alias("average_order_value"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        mode("product_category", deterministic=True).alias("favorite_category"),
        mode("payment_method", deterministic=True).alias("preferred_payment_method"),
        last_updated.alias("last_updated"),
    )


def refresh_summary(
    summary: KeyedTable,
    purchases: KeyedTable,
    commit: Commit,
    as_of: datetime | None = None,
) -> None:
    """Recompute and upsert summary rows for the customers affected by a `commit` to `purchases`.

    First purchase dates and modes cannot be corrected from deltas, so the rows are rebuilt from
    those customers' current purchases. The refresh is idempotent: repeating a commit is a no-op.
    """
    affected_keys = KeySet.of(purchases.written(commit), ["customer_id"])
    current_purchases = purchases.read(among=affected_keys, bookkeeping=True)
    summary.upsert(summarize(current_purchases, as_of), commit.write_id)
