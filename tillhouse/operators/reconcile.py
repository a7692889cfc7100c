"""Reconcile the three purchase tables, which can diverge because they have different keys.

A purchase resent with a different date overwrites its row in the main table but inserts a new row
in both denormalized copies. A purchase without a category is never written to the by-category copy.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from tillhouse.functions.money import sum_money
from tillhouse.operators.copies import TARGET_TABLES_BY_KIND, with_date_key_columns
from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import materialize
from tillhouse.relational.versions import get_latest_by_key, message_position
from tillhouse.schemas import PURCHASE_RECORDS

_TABLE_LABELS = ("main", "date", "category")


def find_mismatches(
    main_df: DataFrame, by_date_df: DataFrame, by_category_df: DataFrame
) -> DataFrame:
    """Return per-table row counts and amounts for purchases that fail reconciliation.

    A purchase reconciles if it appears exactly once in each table with the same amount.
    """
    labeled_dfs = [
        df.select("purchase_id", "total_amount", lit(label).alias("table"))
        for label, df in zip(_TABLE_LABELS, (main_df, by_date_df, by_category_df))
    ]
    table_filters = {label: col("table") == label for label in _TABLE_LABELS}
    row_counts = {
        f"{label}_rows": count_if(in_table) for label, in_table in table_filters.items()
    }
    amounts = {
        f"{label}_amount": sum_money(when(in_table, col("total_amount")))
        for label, in_table in table_filters.items()
    }
    has_one_row_per_table = (least(*row_counts) == 1) & (greatest(*row_counts) == 1)
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("purchase_id")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in (row_counts | amounts).items())
        )
        .where(~has_one_row_per_table | (least(*amounts) != greatest(*amounts)))
    )


def build_purchase_tables(messages: DataFrame) -> list[DataFrame]:
    """Replay purchase messages to derive the latest amount per key for each of the three tables."""
    kind = PURCHASE_RECORDS.only(
        "customer_id", "product_category", "purchase_date", "total_amount"
    )
    records = decode(messages, kind).select(*kind.columns, message_position())
    upserts = with_date_key_columns(materialize(records))
    return [
        get_latest_by_key(upserts.where(spec.has_usable_key()), spec.key)
        for spec in TARGET_TABLES_BY_KIND[PURCHASE_RECORDS.name]
    ]
