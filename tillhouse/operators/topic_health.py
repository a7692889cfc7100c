"""Topic health metrics: ingest rates, rejected messages, offset gaps and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    map_entries,
    max_by,
    min_by,
    schema_of_variant,
    shiftright,
    transform_values,
    try_divide,
)
from pyspark.sql.types import MapType, VariantType

from tillhouse.functions import wire
from tillhouse.functions.money import sum_money
from tillhouse.functions.text import first_match
from tillhouse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    utc_day,
)
from tillhouse.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    decode,
    is_accepted,
    parse_envelopes,
    transform_and_union_topics,
)
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    PURCHASE_RECORDS,
    STRING,
    RecordKind,
    build_schema,
)

# Audit in blocks of 2**14 offsets so that no single task sorts an entire topic partition.
OFFSET_BLOCK_BITS = 14

# Exclusive upper bound of each lag band, in microseconds. Larger lags are labelled "older".
LAG_BANDS = {
    "future": 0,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
    "month": 30 * MICROS_PER_DAY,
}

# Spark type name prefix for each JSON type. Any other Spark type is a JSON number.
JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "array": "ARRAY",
    "object": "OBJECT",
}


def deliveries(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Return each delivery with its size in bytes and whether ingestion accepts it."""
    return parse_envelopes(messages, kind.only()).select(
        *MESSAGE_ID_COLUMNS,
        "msg_time",
        is_accepted(kind).alias("accepted"),
        length("msg_value").alias("value_bytes"),
    )


def compute_ingest_statistics(
    customer_messages: DataFrame, purchase_messages: DataFrame
) -> DataFrame:
    """Compute accepted counts per topic, total errors, and rates over the messages' time range."""
    messages = (
        transform_and_union_topics(customer_messages, purchase_messages, deliveries)
        .drop("value_bytes")
        .distinct()
    )
    accepted = col("accepted")
    topic = col("topic")
    duration_minutes = (
        micros_between(F.min("msg_time"), F.max("msg_time")) / MICROS_PER_MINUTE
    )

    def rate_per_minute(count_col: str) -> Column:
        return coalesce(try_divide(count_col, "duration_minutes"), lit(0.0))

    return messages.agg(
        count_if(accepted & (topic == CUSTOMER_RECORDS.name)).alias("customers_sent"),
        count_if(accepted & (topic == PURCHASE_RECORDS.name)).alias("purchases_sent"),
        count_if(~accepted).alias("errors"),
        coalesce(duration_minutes, lit(0.0)).alias("duration_minutes"),
    ).withColumns(
        {
            "customers_per_minute": rate_per_minute("customers_sent"),
            "purchases_per_minute": rate_per_minute("purchases_sent"),
        }
    )


def quarantined(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Return messages rejected by any target table, with the first failure reason and raw bytes."""
    payload = col("envelope.data")

    def is_null_or_empty(field: str) -> Column:
        return payload[field].isNull() | (payload[field] == "")

    rejection_rules = {
        "empty_value": col("msg_value").isNull() | (length("msg_value") == 0),
        "not_json_object": col("envelope").isNull(),
        "no_payload": payload.isNull(),
        "missing_id": payload[kind.id_column].isNull(),
        "empty_id": payload[kind.id_column] == "",
    }
    key_projection = kind.only()
    if kind == PURCHASE_RECORDS:
        key_projection = kind.only("customer_id", "purchase_date", "product_category")
        rejection_rules |= {
            "missing_customer": is_null_or_empty("customer_id"),
            "missing_date": wire.parse_time(payload["purchase_date"]).isNull(),
            "missing_category": is_null_or_empty("product_category"),
        }
    return (
        parse_envelopes(messages, key_projection)
        .withColumn("reason", first_match(rejection_rules))
        .select(*MESSAGE_ID_COLUMNS, "msg_time", "reason", "msg_key", "msg_value")
        .where(col("reason").isNotNull())
        .distinct()
    )


def field_drift(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Count payloads by field name and JSON type, with first-seen and last-seen timestamps."""
    variant_schema = build_schema(data=MapType(STRING, VariantType()))
    field_types = transform_values(
        "envelope.data", lambda _, value: schema_of_variant(value)
    )
    time_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    spark_type = coalesce("value", lit("VOID"))
    json_type = first_match(
        {name: spark_type.startswith(prefix) for name, prefix in JSON_TYPES.items()},
        "number",
    )
    # Producers send few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        messages.withColumn(
            "envelope",
            wire.parse_json_text(wire.decode_utf8("msg_value"), variant_schema),
        )
        .select(
            "msg_partition",
            "msg_offset",
            "msg_time",
            map_entries(field_types).alias("shape"),
        )
        .distinct()
        .withColumns({"first_seen": col("msg_time"), "last_seen": col("msg_time")})
        .groupBy("shape")
        .agg(count("*").alias("messages"), *time_aggs)
    )
    return (
        schema_counts.select("*", inline("shape"))
        .groupBy(
            lit(kind.name).alias("topic"),
            col("key").alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.sum("messages").alias("messages"), *time_aggs)
        .withColumn("in_schema", col("field_name").isin(kind.columns))
    )


def offset_audit(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Audit each partition for redeliveries, missing offsets and out-of-order timestamps.

    Message values are not read.
    """
    # Each row is an offset range with its counts. Start with one range per message.
    offset_ranges = (
        messages.groupBy("msg_partition", "msg_offset", "msg_time")
        .agg(count("*").alias("deliveries"))
        .select(
            "msg_partition",
            shiftright("msg_offset", OFFSET_BLOCK_BITS).alias("block"),
            "deliveries",
            lit(1).alias("messages"),
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
            col("msg_time").alias("first_time"),
            col("msg_time").alias("last_time"),
            lit(0).alias("gaps"),
            lit(0).alias("out_of_order"),
        )
    )
    blocks = _merge_offset_ranges(offset_ranges, ["msg_partition", "block"])
    expected_count = col("last_offset") - col("first_offset") + 1
    return _merge_offset_ranges(blocks, ["msg_partition"]).select(
        lit(kind.name).alias("topic"),
        "msg_partition",
        "deliveries",
        "messages",
        "first_offset",
        "last_offset",
        (expected_count - col("messages")).alias("missing_offsets"),
        "gaps",
        "out_of_order",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge each group's ranges, counting gaps and ordering errors within and between them."""
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    flagged_ranges = offset_ranges.withColumns(
        {
            "jumps": col("first_offset") - F.lag("last_offset").over(offset_window) > 1,
            "goes_back": col("first_time") < F.lag("last_time").over(offset_window),
        }
    )
    return flagged_ranges.groupBy(*group_cols).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_time", "first_offset").alias("first_time"),
        max_by("last_time", "last_offset").alias("last_time"),
        (F.sum("gaps") + count_if("jumps")).alias("gaps"),
        (F.sum("out_of_order") + count_if("goes_back")).alias("out_of_order"),
    )


def profile_late_arrivals(purchase_messages: DataFrame) -> DataFrame:
    """Aggregate message count, amount and distinct purchase days by send date and lag band."""
    lag = micros_between("purchase_date", "msg_time")
    bands = {
        "unknown": lag.isNull(),
        **{name: lag < bound for name, bound in LAG_BANDS.items()},
    }
    return (
        decode(
            purchase_messages, PURCHASE_RECORDS.only("purchase_date", "total_amount")
        )
        .select(
            "msg_partition", "msg_offset", "msg_time", "purchase_date", "total_amount"
        )
        .distinct()
        .withColumns(
            {"sent_day": utc_day("msg_time"), "lag_band": first_match(bands, "older")}
        )
        .groupBy("sent_day", "lag_band")
        .agg(
            count("*").alias("messages"),
            sum_money().alias("amount"),
            count_distinct(utc_day("purchase_date")).alias("days_touched"),
        )
    )
