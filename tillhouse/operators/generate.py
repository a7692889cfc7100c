"""Generate synthetic customers and purchases at any scale, for load and integration tests.

Both generators take a batch or streaming DataFrame with a unique `id` per row, such as the output
of `generate_row_ids`. A record depends only on the arguments and its id, never on partitioning.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    lower,
    month,
    rtrim,
    substring,
    try_divide,
    when,
)

from tillhouse import shop
from tillhouse.functions.draws import RandomDraws
from tillhouse.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    to_utc,
    timestamp_lit,
    seconds_between,
    add_micros,
    utc_day,
    subtract_years,
)
from tillhouse.operators import vocabulary as words
from tillhouse.operators.pricing import price_lines, round_to_price_point
from tillhouse.operators.sales import explode_monthly_weights
from tillhouse.relational.ordered import RowNumber, apply_window_ops
from tillhouse.relational.skew import broadcast_if_small
from tillhouse.schemas import CUSTOMER_SCHEMA, INT, PURCHASE_SCHEMA

RECORDS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class CustomerPool:
    """Customer ids indexed from 1 in `slot`, so that sampling is an equi-join on the index."""

    slots: DataFrame
    size: int

    @classmethod
    def of(cls, customers: DataFrame) -> "CustomerPool":
        """Build a pool from a DataFrame with one row per `customer_id`."""
        ids = customers.select("customer_id").dropna()
        slots = apply_window_ops(ids, [], ["customer_id"], {"slot": RowNumber()})
        return cls(slots.withColumnRenamed("customer_id", "drawn_id"), slots.count())


def generate_row_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` ids, in partitions small enough to retry and to write as one file each."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // RECORDS_PER_TASK
    )
    return spark.range(count, numPartitions=num_partitions)


def assign_customers(
    lines: DataFrame, pool: CustomerPool | None, seed: int, id_column: str = "line_id"
) -> DataFrame:
    """Fill each null `customer_id` by sampling `pool` uniformly with replacement.

    Filled rows are flagged in `drawn`. If the pool is missing or empty, each gets a new UUID.
    """
    draws = RandomDraws(seed, col(id_column))
    if pool is None or pool.size == 0:
        with_candidates = lines.withColumn("drawn_id", draws.uuid("fresh customer"))
    else:
        # Sample a slot for every row, needed or not: null join keys would all skew into one task.
        slot = draws.integer("customer", 1, pool.size)
        slots = broadcast_if_small(pool.slots)
        with_candidates = lines.withColumn("slot", slot).join(slots, "slot", "left")
    return (
        with_candidates.withColumn("drawn", col("customer_id").isNull())
        .withColumn("customer_id", coalesce("customer_id", "drawn_id"))
        .select(*lines.columns, "drawn")
    )


def generate_customers(ids: DataFrame, seed: int, as_of: datetime) -> DataFrame:
    """Generate adult customers who signed up in the two years before `as_of`."""
    draws = RandomDraws(seed, col("id"))
    now = to_utc(as_of)
    latest_dob, cutoff_dob = (
        subtract_years(now, age).date() for age in (shop.MIN_AGE, shop.MAX_AGE + 1)
    )
    dob_offset_days = draws.integer("birth", 0, (latest_dob - cutoff_dob).days - 1)
    update_delay = floor(
        draws.uniform("edit") * seconds_between("created_at", timestamp_lit(now))
    )
    first_name = (
        when(col("gender") == "Male", draws.word("name", words.MALE_NAMES))
        .when(col("gender") == "Female", draws.word("name", words.FEMALE_NAMES))
        .otherwise(draws.word("name", words.MALE_NAMES + words.FEMALE_NAMES))
    )
    address = concat_ws(
        " ",
        draws.integer("house", 1, 9999),
        _random_compound_word(draws, "street", words.LAST_NAME_SUFFIXES),
        draws.word("street kind", words.STREET_TYPES),
    )
    return (
        ids.withColumns(
            {
                "customer_id": draws.uuid("customer"),
                "gender": draws.weighted("gender", shop.GENDER_SHARES),
                "last_name": _random_compound_word(
                    draws, "last name", words.LAST_NAME_SUFFIXES
                ),
                "phone": concat(
                    draws.digits("area", 3), lit("-555-"), draws.digits("line", 4)
                ),
                "address": address,
                "city": _random_compound_word(draws, "city", words.CITY_SUFFIXES),
                "state": _random_compound_word(draws, "state", [words.STATE_SUFFIX]),
                "country": lit(shop.COUNTRY),
                "zip_code": draws.digits("zip", 5),
                "date_of_birth": date_sub(lit(latest_dob), dob_offset_days.cast(INT)),
                "created_at": draws.time_between(
                    "sign-up", subtract_years(now, 2), now
                ),
            }
        )
        .withColumn("first_name", first_name)
        .withColumn(
            "updated_at", add_micros("created_at", update_delay * MICROS_PER_SECOND)
        )
        .withColumn("email", _random_email(draws))
        .select(*CUSTOMER_SCHEMA.fieldNames())
    )


def generate_purchases(
    ids: DataFrame,
    seed: int,
    as_of: datetime,
    pool: CustomerPool | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Generate priced purchases for the year before `as_of`, with seasonally weighted categories.

    Any `purchase_date` or `customer_id` provided in `ids` is kept; missing values are sampled.
    `rules` defaults to the shop's default category rules.
    """
    draws = RandomDraws(seed, col("id"))
    now = to_utc(as_of)
    if rules is None:
        rules = shop.default_category_rules(ids.sparkSession)

    def col_or_null(name: str) -> Column:
        return (
            col(name)
            if name in ids.columns
            else lit(None).cast(PURCHASE_SCHEMA[name].dataType)
        )

    sale_time = draws.time_between("sale", subtract_years(now, 1), now)
    dated = ids.select(
        "id",
        col_or_null("customer_id").alias("customer_id"),
        coalesce(col_or_null("purchase_date"), sale_time).alias("purchase_date"),
    )
    sales = _assign_category(assign_customers(dated, pool, seed, "id"), rules, draws)

    units = floor(draws.exponential("quantity") * col("mean_quantity"))
    delay = (
        draws.integer("recording", 0, shop.MAX_RECORDING_DELAY_MINUTES)
        * MICROS_PER_MINUTE
    )
    lines = sales.withColumns(
        {
            "purchase_id": draws.uuid("purchase"),
            "product_name": _random_product_name(draws),
            "raw_price": _random_raw_price(draws),
            "quantity": least(greatest(units, lit(1)), lit(shop.MAX_QUANTITY)).cast(
                INT
            ),
            "discount_rate": _random_discount_rate(draws),
            "payment_method": draws.weighted("payment", shop.PAYMENT_SHARES),
            "store_location": draws.word("store", words.STORES),
            "created_at": add_micros("purchase_date", delay),
        }
    ).withColumn(
        "product_price",
        round_to_price_point(*map(col, ("raw_price", "min_price", "max_price"))),
    )
    return price_lines(lines, "product_price").select(*PURCHASE_SCHEMA.fieldNames())


def _random_compound_word(
    draws: RandomDraws, label: str, suffixes: list[str]
) -> Column:
    return concat(
        draws.word(f"{label} stem", words.NAME_STEMS),
        draws.word(f"{label} ending", suffixes),
    )


def _random_email(draws: RandomDraws) -> Column:
    first = lower("first_name")
    last = lower("last_name")
    dotted_name = concat_ws(".", first, last)
    local_parts = [
        dotted_name,
        concat(first, last),
        concat_ws("_", first, last),
        concat(substring(first, 1, 1), last),
        concat(first, draws.integer("mailbox number", 1, 999)),
        concat(dotted_name, draws.integer("mailbox number", 1, 99)),
    ]
    domain = draws.word("domain", words.EMAIL_DOMAINS)
    return concat_ws("@", draws.one_of("mailbox", local_parts), domain)


def _assign_category(
    sales: DataFrame, rules: DataFrame, draws: RandomDraws
) -> DataFrame:
    """Sample a category rule for each sale with a range join on that month's cumulative weights."""
    month_window = Window.partitionBy("month_no")
    ordered_window = month_window.orderBy("product_category")
    weight_ranges = (
        explode_monthly_weights(rules)
        .withColumn("reach", F.sum("weight").over(ordered_window))
        .withColumn("upper", col("reach") / F.max("reach").over(month_window))
        .withColumn("lower", lag("upper", default=0.0).over(ordered_window))
    )
    sales_with_draws = sales.withColumns(
        {
            "month_no": month(utc_day("purchase_date")),
            "point": draws.uniform("category"),
        }
    )
    in_range = (col("point") >= col("lower")) & (col("point") < col("upper"))
    return sales_with_draws.join(broadcast_if_small(weight_ranges), "month_no").where(
        in_range
    )


def _random_product_name(draws: RandomDraws) -> Column:
    def build_name(style: tuple[list[str], ...]) -> Column:
        parts = [
            draws.word(f"product word {i}", choices) for i, choices in enumerate(style)
        ]
        return rtrim(concat_ws(" ", *parts))

    name_exprs = [
        when(col("product_category").isin(*categories), build_name(style))
        for categories, style in words.PRODUCT_STYLES.items()
    ]
    return coalesce(*name_exprs, build_name(words.GENERIC_PRODUCTS))


def _random_raw_price(draws: RandomDraws) -> Column:
    """Sample a log-normal price whose median is in the lower half of the category's range."""
    low = col("min_price").cast("double")
    high = col("max_price").cast("double")
    midpoint = (low + high) / 2
    median = low + draws.uniform("typical price") * (midpoint - low)
    sigma = coalesce(try_divide((high - low) / 4, midpoint), lit(0.0))
    return least(median * exp(sigma * draws.normal("price")), high).cast(
        "decimal(12,4)"
    )


def _random_discount_rate(draws: RandomDraws) -> Column:
    low = float(shop.MIN_DISCOUNT)
    high = float(shop.MAX_DISCOUNT)
    rate = low + draws.uniform("discount rate") * (high - low)
    is_discounted = draws.uniform("discounted") < shop.DISCOUNT_PROBABILITY
    return when(is_discounted, rate).otherwise(0.0).cast("decimal(5,4)")
