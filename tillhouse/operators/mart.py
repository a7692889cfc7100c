"""Sales star schema for BI tools: one fact table and four dimensions with stable surrogate keys.

Surrogate keys are assigned sequentially as new dimension members are loaded. Unlike hash keys,
they cannot collide, and an assigned key is never changed or reused.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    struct,
    year,
)

from tillhouse.functions.times import utc_day
from tillhouse.relational.ordered import RowNumber, apply_window_ops
from tillhouse.relational.skew import is_broadcastable, null_safe_join, salted_join
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    PURCHASE_SCHEMA,
    STRING,
    build_schema,
    get_column_types,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ASC, TableSpec

CUSTOMER_ATTRIBUTES = {
    "known_customer": BOOLEAN,
    **get_column_types(CUSTOMER_SCHEMA, "city", "state", "gender"),
}
MEASURES = ("quantity", "total_amount", "discount_amount", "tax_amount")


@dataclass(frozen=True)
class Dimension:
    """A dimension table keyed by a surrogate key. `member` lists its natural key columns."""

    spec: TableSpec
    member: tuple[str, ...]

    @classmethod
    def of(cls, name: str, key_type, natural_key: dict, **attributes) -> "Dimension":
        schema = build_schema(**{f"{name}_key": key_type}, **natural_key, **attributes)
        return cls(TableSpec(f"dim_{name}", schema, f"{name}_key"), tuple(natural_key))

    @property
    def key(self) -> str:
        return self.spec.partition_key


DIM_CUSTOMER = Dimension.of(
    "customer", LONG, {"customer_id": STRING}, **CUSTOMER_ATTRIBUTES
)
DIM_PRODUCT = Dimension.of(
    "product",
    LONG,
    get_column_types(PURCHASE_SCHEMA, "product_name", "product_category"),
)
DIM_STORE = Dimension.of("store", LONG, {"store_location": STRING})
DIM_DAY = Dimension.of("day", INT, {"purchase_day": DATE})
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_DAY)

FACT_SALES = TableSpec(
    "fact_sales",
    build_schema(
        purchase_id=STRING,
        **{
            dimension.key: dimension.spec.schema[0].dataType for dimension in DIMENSIONS
        },
        **get_column_types(PURCHASE_SCHEMA, *MEASURES),
    ),
    DIM_DAY.key,
    clustering=((DIM_CUSTOMER.key, ASC), ("purchase_id", ASC)),
)


def load_mart(mart: Warehouse, purchases: DataFrame, customers: DataFrame) -> None:
    """Insert new dimension members, update customer attributes, and overwrite the fact table.

    Null is a valid natural key. The fact table is written last, so an interrupted load leaves
    the mart consistent and can be rerun.
    """
    day = col("purchase_day")
    day_key = coalesce(year(day) * 10_000 + month(day) * 100 + dayofmonth(day), lit(0))
    sales = purchases.withColumn("purchase_day", utc_day("purchase_date"))
    sales = sales.withColumn(DIM_DAY.key, day_key)

    def load_dimension(dimension: Dimension) -> DataFrame:
        table = mart.table(dimension.spec)
        existing_df = table.read().select(dimension.key, *dimension.member)
        if dimension is DIM_DAY:
            updated_df = existing_df.union(
                sales.select(*existing_df.columns)
            ).distinct()
        elif dimension is DIM_CUSTOMER:
            customer_ids = sales.select("customer_id").union(
                customers.select("customer_id")
            )
            attributes_df = customers.withColumn("known_customer", lit(True))
            updated_df = _add_new_members(existing_df, customer_ids, dimension).join(
                attributes_df, "customer_id", "left"
            )
            updated_df = updated_df.fillna({"known_customer": False})
        else:
            updated_df = _add_new_members(existing_df, sales, dimension)
        table.adopt(updated_df)
        return table.read()

    fact_df = sales
    for dimension, dim_df in zip(
        DIMENSIONS, run_in_parallel(mart.spark, load_dimension, DIMENSIONS)
    ):
        if dimension is not DIM_DAY:
            natural_key = struct(*dimension.member).alias("member")
            use_broadcast = is_broadcastable(dim_df.select(*dimension.member))
            key_lookup = dim_df.select(natural_key, dimension.key)
            fact_df = _join_dimension(
                fact_df.select("*", natural_key), key_lookup, "member", use_broadcast
            ).drop("member")
    mart.table(FACT_SALES).adopt(fact_df)


def read_mart(mart: Warehouse) -> DataFrame:
    """Return the fact table joined to all four dimensions."""
    fact_df = mart.table(FACT_SALES).read()
    for dimension in DIMENSIONS:
        dim_df = mart.table(dimension.spec).read()
        fact_df = _join_dimension(
            fact_df, dim_df, dimension.key, is_broadcastable(dim_df)
        )
    attribute_cols = [
        name for dimension in DIMENSIONS for name in dimension.spec.columns[1:]
    ]
    key_cols = [dimension.key for dimension in DIMENSIONS]
    return fact_df.select(
        "customer_id", "purchase_id", *key_cols, *attribute_cols[1:], *MEASURES
    )


def _add_new_members(
    existing_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    source_members = source_df.select(*dimension.member).distinct()
    new_members = null_safe_join(
        source_members, existing_df, dimension.member, "left_anti"
    )
    max_key = existing_df.agg(F.max(dimension.key)).first()[0] or 0
    numbered = apply_window_ops(
        new_members, [], dimension.member, {dimension.key: RowNumber()}
    )
    return existing_df.unionByName(
        numbered.withColumn(dimension.key, col(dimension.key) + max_key)
    )


def _join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return fact_df.join(broadcast(dim_df), join_key)
    return salted_join(fact_df, dim_df, [join_key])
