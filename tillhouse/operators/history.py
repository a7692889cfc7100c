"""Reconstruct earlier versions of customer records, which the keyed table overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import materialize
from tillhouse.relational.ordered import (
    Lead,
    ForwardFill,
    Lag,
    RowNumber,
    apply_window_ops,
)
from tillhouse.relational.skew import find_hot_keys
from tillhouse.relational.versions import (
    POSITION_COL,
    get_latest_by_key,
    message_position,
)
from tillhouse.schemas import CUSTOMER_RECORDS, INT, PURCHASE_RECORDS
from tillhouse.tables import CUSTOMERS, PURCHASES

CONTACT_FIELDS = ("email", "phone", "address", "city", "state", "zip_code")


def build_customer_versions(
    snapshot: DataFrame, customer_messages: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Return `customer_id`, `since` and a `details` struct for every version of each customer.

    The snapshot row has a null `since`, so it sorts first. Messages with the same timestamp are
    deduplicated to the last one, as the others never took effect.
    """
    details = struct(*fields).alias("details")
    updates = (
        decode(customer_messages, CUSTOMER_RECORDS.only(*fields))
        .where(CUSTOMERS.has_usable_key())
        .select(
            "customer_id", col("msg_time").alias("since"), details, message_position()
        )
    )
    return snapshot.select("customer_id", details).unionByName(
        get_latest_by_key(updates, ["customer_id", "since"]).drop(POSITION_COL),
        allowMissingColumns=True,
    )


def build_contact_history(
    snapshot: DataFrame, customer_messages: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of contact fields: one row per customer and validity period."""
    versions = materialize(
        build_customer_versions(snapshot, customer_messages, CONTACT_FIELDS)
    )
    hot_keys = find_hot_keys(versions, ["customer_id"])
    lagged = apply_window_ops(
        versions, ["customer_id"], ["since"], {"before": Lag("details")}, hot_keys
    )
    changes = lagged.where(~col("details").eqNullSafe(col("before"))).drop("before")
    ops = {"version_no": RowNumber(), "valid_to": Lead("since")}
    return apply_window_ops(changes, ["customer_id"], ["since"], ops, hot_keys).select(
        "customer_id",
        col("version_no").cast(INT),
        col("since").alias("valid_from"),
        "valid_to",
        "details.*",
    )


def purchases_with_customer_as_of(
    purchase_messages: DataFrame,
    customer_messages: DataFrame,
    snapshot: DataFrame,
    fields: tuple[str, ...] = ("city", "state"),
) -> DataFrame:
    """Enrich the latest version of each purchase with customer `fields` as of its message time.

    `matched_from` is `message`, `stored` or `none`. Purchases and customer versions are unioned
    into one timeline per customer and forward-filled, avoiding a many-to-many join's fan-out.
    """
    records = decode(
        purchase_messages, PURCHASE_RECORDS.only("customer_id", "total_amount")
    )
    writes = records.where(PURCHASES.has_usable_key()).select("*", message_position())
    purchases = get_latest_by_key(writes, PURCHASES.key).select(
        *PURCHASES.key, col("msg_time").alias("sent_at"), "total_amount"
    )
    source = when(col("since").isNull(), "stored").otherwise("message")
    versions = build_customer_versions(snapshot, customer_messages, fields).select(
        "customer_id",
        col("since").alias("sent_at"),
        col("details").withField("matched_from", source).alias("details"),
    )
    timeline = materialize(purchases.unionByName(versions, allowMissingColumns=True))
    # Customer versions have a null purchase id, so they sort before purchases at the same time.
    order = ["sent_at", "purchase_id"]
    matched = apply_window_ops(
        timeline, ["customer_id"], order, {"known": ForwardFill("details")}
    )
    return matched.where(col("purchase_id").isNotNull()).select(
        *purchases.columns,
        *(f"known.{field}" for field in fields),
        coalesce("known.matched_from", lit("none")).alias("matched_from"),
    )
