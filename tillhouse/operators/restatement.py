"""Break down how late-arriving and corrected purchases change previously reported revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillhouse.functions.money import sum_money
from tillhouse.functions.text import first_match
from tillhouse.functions.times import utc_month
from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import materialize
from tillhouse.relational.skew import KeySet
from tillhouse.relational.versions import get_latest_by_key, message_position
from tillhouse.schemas import PURCHASE_RECORDS
from tillhouse.tables import PURCHASES

REVENUE_COMPONENTS = ("reported", "added", "moved_in", "moved_out", "corrected")

_REVENUE_RECORDS = PURCHASE_RECORDS.only(
    *PURCHASES.key, "purchase_date", "product_category", "total_amount"
)


def restate_revenue(stored_purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute `reported` revenue, four adjustments and `restated` revenue per month and category.

    `added` covers new purchases, `moved_in` and `moved_out` cover purchases whose month or category
    changed, and `corrected` is the change in amount within the same month and category. Only stored
    purchases with a matching message are joined; the rest are only aggregated.
    """
    decoded = decode(messages, _REVENUE_RECORDS).where(PURCHASES.has_usable_key())
    upserts = decoded.select(
        *PURCHASES.key, _revenue_entry().alias("new"), message_position()
    )
    latest = materialize(
        get_latest_by_key(upserts, PURCHASES.key).select(*PURCHASES.key, "new")
    )
    reported = stored_purchases.select(*PURCHASES.key, _revenue_entry().alias("old"))
    superseded, _ = KeySet.of(latest, PURCHASES.key).split(reported)

    is_new = col("old").isNull()
    is_same_group = col("old.group") == col("new.group")
    entries = array(
        _entry(
            "new",
            first_match({"added": is_new, "corrected": is_same_group}, "moved_in"),
            1,
        ),
        _entry("old", first_match({"corrected": is_same_group}, "moved_out"), -1),
    )
    joined = latest.join(superseded, PURCHASES.key, "left")
    adjustments = joined.select(inline(entries)).where(col("group").isNotNull())
    baseline = reported.select(_entry("old", lit("reported"), 1).alias("entry")).select(
        "entry.*"
    )

    def sum_component(component: str) -> Column:
        amount = -col("amount") if component == "moved_out" else col("amount")
        return sum_money(when(col("cause") == component, amount)).alias(component)

    return (
        baseline.unionByName(adjustments)
        .groupBy("group.purchase_month", "group.product_category")
        .agg(
            *map(sum_component, REVENUE_COMPONENTS),
            sum_money("amount").alias("restated"),
        )
    )


def _revenue_entry() -> Column:
    group_key = struct(
        utc_month("purchase_date").alias("purchase_month"), "product_category"
    )
    return struct(group_key.alias("group"), "total_amount")


def _entry(version: str, component: Column, sign: int) -> Column:
    amount = sign * col(f"{version}.total_amount")
    return struct(f"{version}.group", component.alias("cause"), amount.alias("amount"))
