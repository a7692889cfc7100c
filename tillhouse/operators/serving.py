"""Serve lookups from the current rows of a warehouse while ingestion continues to write."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators import lookups
from tillhouse.relational.frames import materialize
from tillhouse.relational.ordered import RowNumber, apply_window_ops
from tillhouse.relational.skew import KeySet
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
)

_CUSTOMER_COLUMNS = ("customer_id", "email", "city", "updated_at")
_PURCHASE_COLUMNS = ("purchase_id", "product_category", "purchase_date", "total_amount")


def look_up(
    warehouse: Warehouse,
    *,
    requests: DataFrame | None = None,
    customer_id: str | None = None,
    email: str | None = None,
    city: str | None = None,
    purchases_of: str | None = None,
    category: str | None = None,
    instant: datetime | None = None,
    period: tuple[datetime, datetime] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a batch of lookup `requests` or a single lookup. No table is modified.

    `customer_id`, `email` and `city` return customers; the other filters return purchases. A
    `period` lookup reads the denormalized purchase tables and can be combined with `category`.
    `limit` applies to `period` and `purchases_of` lookups, whose results are ordered.
    """
    customers = warehouse.table(CUSTOMERS)
    purchases = warehouse.table(PURCHASES)
    equality_filters = [
        (customers, "customer_id", customer_id),
        (customers, "email", email),
        (customers, "city", city),
        (purchases, "product_category", None if period else category),
        (purchases, "purchase_date", instant),
    ]
    active_filters = [
        filter_args for filter_args in equality_filters if filter_args[2] is not None
    ]
    if (
        len(active_filters)
        + sum(arg is not None for arg in (requests, purchases_of, period))
        != 1
    ):
        raise ValueError("ask exactly one question")
    if active_filters:
        return lookups.filter_by_value(*active_filters[0])
    if requests is not None:
        return _build_responses(customers, purchases, requests)
    if purchases_of is not None:
        customer_purchases = lookups.filter_by_value(
            purchases, "customer_id", purchases_of
        )
        return lookups.lookup_customer_purchases(
            customer_purchases, purchases_of, limit
        )
    if category is None:
        return lookups.lookup_purchases_in_range(
            warehouse.table(PURCHASES_BY_DATE), *period, limit
        )
    category_table = warehouse.table(PURCHASES_BY_CATEGORY)
    return lookups.lookup_category_purchases_in_range(
        category_table, category, *period, limit
    )


def _build_responses(
    customers: KeyedTable, purchases: KeyedTable, requests: DataFrame
) -> DataFrame:
    """Return one numbered row per match for each `customer`, `email` or `purchases` request.

    Versions are resolved only for requested keys and customers that ever had a requested email.
    """

    def filter_requests(kind: str, key_col: str) -> tuple[DataFrame, DataFrame]:
        filtered = requests.where(
            (col("request_kind") == kind) & col("lookup_value").isNotNull()
        )
        return filtered, filtered.select(col("lookup_value").alias(key_col))

    def read_current_rows(
        table: KeyedTable, customer_ids: DataFrame, *columns: str
    ) -> DataFrame:
        df = table.read(among=KeySet.of(customer_ids, ["customer_id"]), scan_once=True)
        return materialize(df.select(*columns))

    id_requests, requested_ids = filter_requests("customer", "customer_id")
    email_requests, requested_emails = filter_requests("email", "email")
    email_candidates, _ = KeySet.of(requested_emails, ["email"]).split(
        customers.versions()
    )
    candidate_ids = materialize(
        requested_ids.unionByName(email_candidates.select("customer_id"))
    )
    current_customers = read_current_rows(customers, candidate_ids, *_CUSTOMER_COLUMNS)
    id_results = lookups.lookup_by_customer_id(current_customers, id_requests)

    # The candidates include every customer with a requested email, so row numbering is complete.
    with_email = current_customers.dropna(subset="email")
    numbered = apply_window_ops(
        with_email, ["email"], ["customer_id"], {"row_no": RowNumber()}
    )
    email_results = lookups.lookup_by_email(numbered, email_requests)

    purchase_requests, buyer_ids = filter_requests("purchases", "customer_id")
    current_purchases = read_current_rows(
        purchases, buyer_ids, "customer_id", *_PURCHASE_COLUMNS
    )
    purchase_results = lookups.batch_lookup_purchases(
        current_purchases, purchase_requests
    )

    result_dfs = (
        id_results.withColumn("row_no", lit(1)),
        email_results,
        purchase_results,
    )
    responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return responses.select(
        "request_id", "row_no", *_CUSTOMER_COLUMNS, *_PURCHASE_COLUMNS
    )
