"""Warehouse table definitions: schemas, keys, sort order and partition layout."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.types import StructType

from tillhouse.functions.text import folder_label
from tillhouse.functions.times import month_of_day_text
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    EVENT_SCHEMA,
    TIMESTAMP,
    INT,
    MONEY,
    MONEY_SUM,
    PURCHASE_SCHEMA,
    STRING,
    build_schema,
    get_column_types,
)

ASC = "ASC"
DESC = "DESC"


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table with one current row per primary key.

    The primary key is `partition_key` followed by the `clustering` columns, whose directions
    define the on-disk sort order. `folder_of` maps the partition key to a partition directory, for
    tables that are read a few keys at a time. `indexed` columns get Parquet bloom filters.
    """

    name: str
    schema: StructType
    partition_key: str
    clustering: tuple[tuple[str, str], ...] = ()
    folder_of: Callable[[Column], Column] | None = None
    indexed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> list[str]:
        return [self.partition_key, *(name for name, _ in self.clustering)]

    def clustering_order(self) -> list[Column]:
        return [
            desc(name) if direction == DESC else asc(name)
            for name, direction in self.clustering
        ]

    def has_usable_key(self) -> Column:
        """Return a never-null predicate that is true when no key column is null or empty."""
        conditions = [col(name).isNotNull() for name in self.key]
        conditions += [
            col(name) != "" for name in self.key if self.schema[name].dataType == STRING
        ]
        return reduce(and_, conditions)


_SALE_DETAIL_COLUMNS = (
    "product_price",
    "quantity",
    "total_amount",
    "payment_method",
    "store_location",
)

CUSTOMERS = TableSpec(
    "customers", CUSTOMER_SCHEMA, "customer_id", indexed=("email", "city")
)

PURCHASES = TableSpec(
    "purchases",
    PURCHASE_SCHEMA,
    "customer_id",
    clustering=(("purchase_id", DESC),),
    indexed=("product_category", "purchase_date"),
)

PURCHASES_BY_DATE = TableSpec(
    "purchases_by_date",
    build_schema(
        date_bucket=STRING,
        purchase_time=TIMESTAMP,
        **get_column_types(
            PURCHASE_SCHEMA,
            "purchase_id",
            "customer_id",
            "product_name",
            "product_category",
        ),
        **get_column_types(PURCHASE_SCHEMA, *_SALE_DETAIL_COLUMNS),
    ),
    "date_bucket",
    clustering=(("purchase_time", DESC), ("purchase_id", ASC)),
    folder_of=month_of_day_text,
)

PURCHASES_BY_CATEGORY = TableSpec(
    "purchases_by_category",
    build_schema(
        **get_column_types(
            PURCHASE_SCHEMA, "product_category", "purchase_date", "purchase_id"
        ),
        **get_column_types(
            PURCHASE_SCHEMA, "customer_id", "product_name", *_SALE_DETAIL_COLUMNS
        ),
    ),
    "product_category",
    clustering=(("purchase_date", DESC), ("purchase_id", ASC)),
    folder_of=folder_label,
)

CUSTOMER_SUMMARY = TableSpec(
    "customer_summary",
    build_schema(
        customer_id=STRING,
        total_purchases=INT,
        total_spent=MONEY_SUM,
        average_order_value=MONEY,
        first_purchase_date=TIMESTAMP,
        last_purchase_date=TIMESTAMP,
        favorite_category=STRING,
        preferred_payment_method=STRING,
        last_updated=TIMESTAMP,
    ),
    "customer_id",
)

STREAMING_EVENTS = TableSpec(
    "streaming_events",
    EVENT_SCHEMA,
    "event_type",
    clustering=(("event_timestamp", DESC), ("event_id", ASC)),
    folder_of=folder_label,
)

WAREHOUSE_TABLES = (
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_DATE,
    PURCHASES_BY_CATEGORY,
    CUSTOMER_SUMMARY,
    STREAMING_EVENTS,
)
