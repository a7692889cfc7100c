"""Streaming sessionization with unbounded session length and merging on late messages.

Spark's session windows would require a watermark and send all of a hot customer's rows to one
task. Instead, time is divided into buckets (the `cell` column) as wide as the session gap, so a
bucket never spans two sessions. Incoming messages are pre-aggregated by customer and bucket, then
merged into adjacent sessions. Elapsed time bounds the number of buckets, even for a continuously
active customer.

Distinct purchase counts are not additive across buckets. Each purchase in a bucket is therefore
grouped by the previous bucket it appeared in, and counted only if that bucket is outside the
session. Historical bucket counts are reread only when a late message moves a session's start.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import (
    MICROS_PER_MINUTE,
    floor_timestamp,
    micros_between,
    add_micros,
    utc_day_text,
)
from tillhouse.operators.copies import build_table_writes
from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import cached
from tillhouse.relational.versions import get_latest_by_key
from tillhouse.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    PURCHASE_RECORDS,
    STRING,
    build_schema,
)
from tillhouse.sources.keyed_table import (
    DELETED_COL,
    FIRST_COMMIT_COL,
    PARTITION_COL,
    PRECEDENCE_COLUMNS,
    Commit,
    KeyedTable,
)
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.day_log import LOG_DAY, build_day_log_spec, start_log_stream
from tillhouse.streaming.memory import read_log_range
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import ASC, PURCHASES, TableSpec

SESSION_GAP = 30 * MICROS_PER_MINUTE

PURCHASE_SESSIONS = TableSpec(
    "purchase_sessions",
    build_schema(
        customer_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        messages=LONG,
        purchases=LONG,
    ),
    "customer_id",
    clustering=(("session_start", ASC),),
)

# The same sessions partitioned by end date, so a batch can prune older partitions.
_SESSIONS_BY_END = replace(
    PURCHASE_SESSIONS,
    name="purchase_sessions_by_end",
    partition_key="session_end",
    clustering=(("customer_id", ASC),),
    folder_of=utc_day_text,
)

_MESSAGE_LOG = build_day_log_spec(
    "purchase_sessions_messages",
    build_schema(
        customer_id=STRING,
        purchase_id=STRING,
        msg_partition=INT,
        msg_offset=LONG,
        msg_time=TIMESTAMP,
    ),
    (*PURCHASES.key, "msg_partition", "msg_offset"),
)

_BUCKET_COUNTS = TableSpec(
    "purchase_sessions_tallies",
    build_schema(
        customer_id=STRING,
        cell=TIMESTAMP,
        previous_cell=TIMESTAMP,
        change=LONG,
        first=TIMESTAMP,
        last=TIMESTAMP,
        messages=LONG,
        purchases=LONG,
    ),
    "cell",
    clustering=(("customer_id", ASC), ("previous_cell", ASC), ("change", ASC)),
    folder_of=utc_day_text,
)

WORKING_TABLES = (_MESSAGE_LOG, _BUCKET_COUNTS, _SESSIONS_BY_END)

_COUNT_ENTRY_SCHEMA = build_schema(
    previous_cell=TIMESTAMP, messages=LONG, purchases=LONG
)


def start_sessions(
    runner: StreamRunner, topic: Topic, warehouse: Warehouse, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Start a stream that maintains all sessions, including open ones, in `PURCHASE_SESSIONS`.

    Inactivity over `gap` microseconds starts a new session. `gap` must not change across restarts.
    """
    message_log, counts_table, by_end_table, sessions_table = map(
        warehouse.table, (*WORKING_TABLES, PURCHASE_SESSIONS)
    )

    def apply_change(change: Commit, messages_df: DataFrame) -> None:
        deltas_df = counts_table.written(
            counts_table.upsert(
                _compute_count_deltas(change, messages_df, gap), change.write_id
            )
        )
        with cached(
            _assign_session_starts(
                _find_reopened_sessions(by_end_table, deltas_df, gap), deltas_df, gap
            )
        ) as segments_df:
            old_sessions_df = segments_df.where("was_session")
            corrected_df = segments_df.unionByName(
                _compute_double_count_corrections(
                    counts_table, old_sessions_df, change, gap
                ),
                allowMissingColumns=True,
            )
            # Write `by_end_table` last: it is also an input, so a replay must find it unchanged.
            for table in (sessions_table, by_end_table):
                table.upsert(
                    _build_upserts_and_deletes(
                        old_sessions_df,
                        _aggregate_sessions(corrected_df, gap),
                        table.spec,
                    ),
                    change.write_id,
                )

    name = sessions_table.spec.name
    maintained_tables = [counts_table, by_end_table, sessions_table]
    records_df = decode(
        runner.subscribe(name, topic), PURCHASE_RECORDS.only("customer_id")
    )
    writes_df = build_table_writes(
        records_df.withColumn(LOG_DAY, utc_day_text("msg_time")), _MESSAGE_LOG
    )
    return start_log_stream(
        runner,
        name,
        writes_df,
        message_log,
        PURCHASES.key,
        apply_change,
        maintained_tables,
    )


def _compute_count_deltas(
    change: Commit, messages_df: DataFrame, gap: int
) -> DataFrame:
    """Compute bucket count deltas (new minus previous) for the purchases in a commit."""
    bucketed_df = (
        messages_df.groupBy(*_MESSAGE_LOG.columns)
        .agg((F.min(FIRST_COMMIT_COL) == change.number).alias("is_new"))
        .groupBy(*PURCHASES.key, floor_timestamp("msg_time", gap).alias("cell"))
        .agg(
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
            count_if("is_new").alias("arrivals"),
            bool_or(~col("is_new")).alias("was_there"),
        )
    )
    preceding_window = (
        Window.partitionBy(*PURCHASES.key)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_prev_bucket = F.max("cell").over(preceding_window)
    old_prev_bucket = F.max(when(col("was_there"), col("cell"))).over(preceding_window)
    entries = array(
        struct(new_prev_bucket, "arrivals", lit(1)).cast(_COUNT_ENTRY_SCHEMA),
        struct(old_prev_bucket, lit(0), -col("was_there").cast(INT)).cast(
            _COUNT_ENTRY_SCHEMA
        ),
    )
    return (
        bucketed_df.withColumn("entries", entries)
        .select("customer_id", "cell", "first", "last", inline("entries"))
        .where(col("purchases") != 0)
        .groupBy("customer_id", "cell", "previous_cell")
        .agg(
            lit(change.number).alias("change"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
            F.sum("purchases").alias("purchases"),
        )
        .where((col("messages") != 0) | (col("purchases") != 0))
    )


def _find_reopened_sessions(
    by_end_table: KeyedTable, deltas_df: DataFrame, gap: int
) -> DataFrame:
    """Return existing sessions within `gap` of the time range of each customer's deltas."""
    (cutoff_micros,) = deltas_df.agg(unix_micros(F.min("first")) - gap).first()
    cutoff = timestamp_micros(lit(cutoff_micros).cast(LONG))
    time_ranges_df = deltas_df.groupBy("customer_id").agg(
        F.min("first").alias("since"), F.max("last").alias("until")
    )
    recent_df = (
        by_end_table.versions(folders=col(PARTITION_COL) >= utc_day_text(cutoff))
        .where(col("session_end") >= cutoff)
        .join(time_ranges_df, "customer_id")
        .where(col("session_end") >= add_micros("since", -gap))
    )
    current_df = get_latest_by_key(
        recent_df, _SESSIONS_BY_END.key, PRECEDENCE_COLUMNS
    ).where(~col(DELETED_COL))
    return current_df.where(col("session_start") <= add_micros("until", gap)).select(
        *_SESSIONS_BY_END.columns
    )


def _assign_session_starts(
    reopened_df: DataFrame, deltas_df: DataFrame, gap: int
) -> DataFrame:
    """Union the deltas with the reopened sessions and assign each row its new `session_start`."""
    session_counts_df = reopened_df.withColumnsRenamed(
        {"session_start": "first", "session_end": "last"}
    )
    segments_df = deltas_df.unionByName(
        session_counts_df.withColumns(
            {"cell": floor_timestamp("first", gap), "was_session": lit(True)}
        ),
        allowMissingColumns=True,
    )
    customer_window = Window.partitionBy("customer_id").orderBy("cell")
    prev_max_end = F.max("last").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = micros_between(prev_max_end, "first") <= gap
    session_starts_df = (
        segments_df.groupBy("customer_id", "cell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", when(is_within_gap, None).otherwise(col("first")))
        .select(
            "customer_id",
            "cell",
            F.max("opens").over(customer_window).alias("session_start"),
        )
    )
    return segments_df.join(session_starts_df, ["customer_id", "cell"])


def _compute_double_count_corrections(
    counts_table: KeyedTable, old_sessions_df: DataFrame, change: Commit, gap: int
) -> DataFrame:
    """Return negative `purchases` to offset double counting when a session start moves earlier."""
    extended_df = old_sessions_df.where(col("session_start") < col("cell"))
    bucket_micros = sequence(
        unix_micros("cell"), unix_micros("last"), lit(gap).cast(LONG)
    )
    buckets_df = extended_df.select(
        "customer_id",
        "session_start",
        col("cell").alias("old_start"),
        explode(transform(bucket_micros, timestamp_micros)).alias("cell"),
    )
    prev_bucket = col("previous_cell")
    return (
        read_log_range(counts_table, extended_df, "cell", "last")
        .where(col("change") < change.number)
        .join(buckets_df, ["customer_id", "cell"])
        .where(
            (prev_bucket >= floor_timestamp("session_start", gap))
            & (prev_bucket < col("old_start"))
        )
        .select("customer_id", "session_start", (-col("purchases")).alias("purchases"))
    )


def _aggregate_sessions(segments_df: DataFrame, gap: int) -> DataFrame:
    is_already_counted = col("previous_cell") >= floor_timestamp("session_start", gap)
    return segments_df.groupBy("customer_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum(when(is_already_counted, 0).otherwise(col("purchases"))).alias(
            "purchases"
        ),
    )


def _build_upserts_and_deletes(
    old_sessions_df: DataFrame, new_sessions_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the new sessions plus tombstones for old session keys that no longer exist."""
    time_cols = (col("first").alias("session_start"), col("last").alias("session_end"))
    joined_df = new_sessions_df.join(
        old_sessions_df.select("customer_id", *time_cols).select(*spec.key),
        spec.key,
        "full",
    )
    return joined_df.withColumn(DELETED_COL, col("messages").isNull())
