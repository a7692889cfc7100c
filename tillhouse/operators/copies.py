"""Map each record kind to its target tables and build the rows to write to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import utc_day_text
from tillhouse.relational.versions import get_latest_by_key, message_position
from tillhouse.schemas import CUSTOMER_RECORDS, PURCHASE_RECORDS
from tillhouse.tables import (
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    TableSpec,
)

TARGET_TABLES_BY_KIND = {
    CUSTOMER_RECORDS.name: (CUSTOMERS,),
    PURCHASE_RECORDS.name: (PURCHASES, PURCHASES_BY_DATE, PURCHASES_BY_CATEGORY),
}


def with_date_key_columns(records: DataFrame) -> DataFrame:
    """Add the by-date table's two derived key columns to purchases; other records are unchanged."""
    if "purchase_date" not in records.columns:
        return records
    return records.withColumns(
        {
            "date_bucket": utc_day_text("purchase_date"),
            "purchase_time": col("purchase_date"),
        }
    )


def build_denormalized_copy(purchases: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a denormalized copy of `purchases`, keeping the greatest `customer_id` for each key."""
    valid_rows = with_date_key_columns(purchases).where(spec.has_usable_key())
    return get_latest_by_key(valid_rows, spec.key, ["customer_id"]).select(
        *spec.columns
    )


def build_table_writes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Project decoded messages onto a table's columns and add each message's position.

    Messages with a null or empty value in that table's key are dropped.
    """
    valid_rows = with_date_key_columns(records).where(spec.has_usable_key())
    return valid_rows.select(*spec.columns, message_position())
