"""Message encoding and decoding. All functions support both batch and streaming DataFrames.

A message value is the JSON envelope `{"event_type": ..., "timestamp": ..., "data": {record}}`.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    nullif,
    rtrim,
    struct,
    to_json,
)

from tillhouse.functions import wire
from tillhouse.functions.times import timestamp_lit
from tillhouse.schemas import (
    BINARY,
    CUSTOMER_RECORDS,
    PURCHASE_RECORDS,
    STRING,
    RecordKind,
    build_schema,
)

# The columns that identify a message. Rows that share them are deliveries of the same message.
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")


def encode(
    records: DataFrame, kind: RecordKind, sent_at: datetime | None = None
) -> DataFrame:
    """Serialize records to `msg_time`, `msg_key` and `msg_value`. `sent_at` defaults to now.

    Both kinds are keyed by customer, so that one customer's messages share a partition.
    """
    msg_time = current_timestamp() if sent_at is None else timestamp_lit(sent_at)
    envelope = struct(
        lit(kind.event_type).alias("event_type"),
        msg_time.alias("timestamp"),
        struct(*kind.columns).alias("data"),
    )
    return records.select(
        msg_time.alias("msg_time"),
        nullif("customer_id", lit("")).cast(BINARY).alias("msg_key"),
        to_json(envelope, wire.WRITE_OPTIONS).cast(BINARY).alias("msg_value"),
    )


def wrap_payloads(payloads: DataFrame, kind: RecordKind) -> DataFrame:
    """Like `encode`, but for rows of `customer_id` and a JSON `payload` to embed verbatim."""
    msg_time = current_timestamp()
    header = struct(
        lit(kind.event_type).alias("event_type"), msg_time.alias("timestamp")
    )
    prefix = rtrim(to_json(header, wire.WRITE_OPTIONS), lit("}"))
    return payloads.select(
        msg_time.alias("msg_time"),
        nullif("customer_id", lit("")).cast(BINARY).alias("msg_key"),
        concat(prefix, lit(',"data":'), "payload", lit("}"))
        .cast(BINARY)
        .alias("msg_value"),
    )


def parse_envelopes(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Add `topic` and the parsed `envelope` to every message.

    `envelope` is null unless the value is a single JSON object, and `envelope.data` is null unless
    it is also an object. Its fields keep their raw values; `flatten` casts them to the schema.
    """
    schema = build_schema(
        event_type=STRING, timestamp=STRING, data=wire.raw_schema(kind.schema)
    )
    envelope = wire.parse_json_text(wire.decode_utf8("msg_value"), schema)
    return messages.withColumns({"topic": lit(kind.name), "envelope": envelope})


def is_accepted(kind: RecordKind) -> Column:
    """Check that a parsed message has a payload with an id, regardless of event type and key."""
    return col(f"envelope.data.{kind.id_column}").isNotNull()


def flatten(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Return one row per delivery with the message metadata and typed payload fields.

    The payload fields are all null if the message has no payload.
    """
    fields = wire.cast_fields(col("envelope.data"), kind.schema)
    return parse_envelopes(messages, kind).select(
        *MESSAGE_ID_COLUMNS, "msg_time", *fields
    )


def decode(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Decode accepted messages into records, keeping all versions and duplicate deliveries."""
    return flatten(messages, kind).where(col(kind.id_column).isNotNull())


def transform_and_union_topics(
    customer_messages: DataFrame,
    purchase_messages: DataFrame,
    transform: Callable[[DataFrame, RecordKind], DataFrame],
) -> DataFrame:
    """Apply `transform` to the messages of each topic and union the results."""
    customers = transform(customer_messages, CUSTOMER_RECORDS)
    return customers.unionByName(transform(purchase_messages, PURCHASE_RECORDS))


def get_known_customer_ids(customer_messages: DataFrame) -> DataFrame:
    """Return the distinct ids of the customers published so far."""
    return (
        decode(customer_messages, CUSTOMER_RECORDS.only())
        .select("customer_id")
        .distinct()
    )
