"""The event log: filling it from the topics, and replaying what was never processed."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions import wire
from tillhouse.functions.text import first_match, deterministic_uuid
from tillhouse.operators.copies import TARGET_TABLES_BY_KIND
from tillhouse.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    is_accepted,
    parse_envelopes,
)
from tillhouse.operators.upkeep import upsert_records
from tillhouse.relational.frames import materialize
from tillhouse.relational.versions import (
    POSITION_COL,
    POSITION_TYPE,
    get_latest_by_key,
    message_position,
)
from tillhouse.schemas import RECORD_KINDS, STRING, RecordKind
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import STREAMING_EVENTS


def build_log_entries(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Build one log row per delivery, including the message position.

    The event type and timestamp come from the envelope, so they may be null. The payload is kept
    as JSON text, preserving unknown fields and numeric precision. `event_id` depends only on the
    topic, partition and offset, so a redelivery produces an identical row.
    """
    envelope = col("envelope")
    payload = wire.extract_json_field(col("msg_value").cast(STRING), "data")
    return parse_envelopes(messages, kind.only("customer_id")).select(
        deterministic_uuid(*map(col, MESSAGE_ID_COLUMNS)).alias("event_id"),
        envelope["event_type"].alias("event_type"),
        wire.parse_time(envelope["timestamp"]).alias("event_timestamp"),
        envelope["data"]["customer_id"].alias("customer_id"),
        when(envelope["data"].isNotNull(), payload).alias("event_data"),
        is_accepted(kind).alias("processed"),
        col("msg_time").alias("created_at"),
        message_position(),
    )


def replay_unprocessed(warehouse: Warehouse) -> DataFrame:
    """Apply the unprocessed events in the log and return the outcome of each.

    The `outcome` is `rejected` without a valid target key, `superseded` if a later event has the
    same target key, and otherwise `replaced` or `inserted`. Events are marked as processed only
    after the tables are written, so an interrupted run is safe to retry.
    """
    log_table = warehouse.table(STREAMING_EVENTS)
    events = log_table.read(bookkeeping=True)
    results = run_in_parallel(
        warehouse.spark, partial(_apply_events, warehouse, events), RECORD_KINDS
    )
    outcomes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
    processed_events = outcomes.where(col("outcome") != "rejected").select("event.*")
    log_table.upsert(processed_events.withColumn("processed", lit(True)))
    return outcomes.drop("event")


def _apply_events(
    warehouse: Warehouse, events: DataFrame, kind: RecordKind
) -> DataFrame:
    """Upsert the latest payload per key for one record kind, unless already processed.

    Returns the outcome of each unprocessed event, with its full log row in `event`.
    """
    spec = TARGET_TABLES_BY_KIND[kind.name][0]
    event_key = STREAMING_EVENTS.key
    payloads = materialize(_parse_payloads(events, kind))
    latest = get_latest_by_key(
        payloads.where(spec.has_usable_key()), spec.key, by=event_key
    )
    existing = (
        warehouse.table(spec).read().select(*spec.key, lit("replaced").alias("outcome"))
    )
    upserts = materialize(
        latest.where(col("event").isNotNull())
        .join(existing, spec.key, "left")
        .fillna({"outcome": "inserted"})
        .drop("event")
    )

    # Use the event time as the position, so it overrides loaded history but not newer messages.
    position = struct("event_timestamp", lit(None), lit(None), lit(kind.name))
    upsert_records(
        warehouse, upserts.withColumn(POSITION_COL, position.cast(POSITION_TYPE)), kind
    )

    has_valid_key = spec.has_usable_key()
    skipped_outcome = first_match({"superseded": has_valid_key}, otherwise="rejected")
    return (
        payloads.where(col("event").isNotNull())
        .join(upserts.select(*event_key, "outcome"), event_key, "left")
        .select(
            *event_key,
            coalesce("outcome", skipped_outcome).alias("outcome"),
            *(when(has_valid_key, col(column)).alias(column) for column in spec.key),
            "event",
        )
    )


def _parse_payloads(events: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse the event payloads of one record kind into typed columns.

    Processed events are only needed to find the latest event per key, so they keep just their
    keys. Unprocessed events also keep their full log row in `event`.
    """
    is_pending = ~col("processed").eqNullSafe(True)
    key_cols = TARGET_TABLES_BY_KIND[kind.name][0].key
    fields = zip(kind.columns, wire.cast_fields(col("payload"), kind.schema))
    payload = wire.parse_json_text(col("event_data"), wire.raw_schema(kind.schema))
    return (
        events.where(col("event_type") == kind.event_type)
        .withColumn("payload", payload)
        .select(
            *STREAMING_EVENTS.key,
            when(is_pending, struct(*STREAMING_EVENTS.columns, POSITION_COL)).alias(
                "event"
            ),
            *(
                when(is_pending | (name in key_cols), field).alias(name)
                for name, field in fields
            ),
        )
    )
