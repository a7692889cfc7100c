"""Streaming aggregates over current purchases, with retractions for corrected records.

Spark's streaming aggregations do not support retractions, so each stream keeps a narrow ledger of
the purchases it has processed. Each batch looks up the versions it supersedes, reading only the
day partitions they were logged in, and applies just the delta.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import avg_order_value, sum_money
from tillhouse.functions.times import utc_day, utc_day_text
from tillhouse.operators.copies import build_table_writes
from tillhouse.operators.envelopes import decode
from tillhouse.relational.frames import cached
from tillhouse.relational.skew import KeySet, null_safe_join
from tillhouse.relational.versions import POSITION_COL, get_latest_by_key
from tillhouse.schemas import (
    DATE,
    LONG,
    MONEY_SUM,
    PURCHASE_RECORDS,
    STRING,
    build_schema,
)
from tillhouse.sources.keyed_table import (
    COMMIT_COL,
    DELETED_COL,
    PRECEDENCE_COLUMNS,
    Commit,
    KeyedTable,
)
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.day_log import (
    LOG_DAY,
    ChangeHandler,
    build_day_log_spec,
    start_log_stream,
)
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import ASC, CUSTOMER_SUMMARY, PURCHASES, TableSpec

DAILY_CATEGORY_REVENUE = TableSpec(
    "daily_category_revenue",
    build_schema(
        purchase_day=DATE, product_category=STRING, purchases=LONG, revenue=MONEY_SUM
    ),
    "purchase_day",
    clustering=(("product_category", ASC),),
)

_SALE_COLUMNS = ("purchase_date", "product_category", "payment_method", "total_amount")
_LEDGER_RECORDS = PURCHASE_RECORDS.only(*PURCHASES.key, *_SALE_COLUMNS)

# Per-customer counts of each category and payment method determine these summary columns.
_FAVORITE_SOURCE_COLUMNS = {
    "favorite_category": "product_category",
    "preferred_payment_method": "payment_method",
}
_CHOICE_COUNTS = TableSpec(
    "customer_summary_choices",
    build_schema(customer_id=STRING, field=STRING, choice=STRING, purchases=LONG),
    "customer_id",
    clustering=(("field", ASC), ("choice", ASC)),
)

# Other jobs also write to the summary, so the stream accumulates totals here and copies them over.
_RUNNING_SUMMARY = replace(CUSTOMER_SUMMARY, name="customer_summary_running")

_LEDGERS = {
    spec.name: build_day_log_spec(
        f"{spec.name}_ledger", _LEDGER_RECORDS.schema, PURCHASES.key
    )
    for spec in (DAILY_CATEGORY_REVENUE, CUSTOMER_SUMMARY)
}

WORKING_TABLES = (*_LEDGERS.values(), _CHOICE_COUNTS, _RUNNING_SUMMARY)


def start_daily_revenue(
    runner: StreamRunner,
    topic: Topic,
    warehouse: Warehouse,
    history_df: DataFrame | None = None,
) -> StreamingQuery:
    """Stream purchase counts and revenue by sale date and category into `DAILY_CATEGORY_REVENUE`.

    The first run requires a new table and backfills it from `history_df`, if provided.
    """
    revenue_table = warehouse.table(DAILY_CATEGORY_REVENUE)

    def apply_change(change: Commit, versions_df: DataFrame) -> None:
        deltas_df = (
            _to_signed_rows(_pair_old_and_new_versions(change, versions_df))
            .groupBy(utc_day("purchase_date").alias("purchase_day"), "product_category")
            .agg(
                F.sum("sign").alias("more_purchases"),
                sum_money(col("sign") * col("total_amount")).alias("more_revenue"),
            )
        )
        revenue_table.upsert(
            _apply_deltas(deltas_df, revenue_table.read(), revenue_table.spec),
            change.write_id,
        )

    return _start_ledger_stream(
        runner, topic, warehouse, [revenue_table], apply_change, history_df
    )


def recompute_daily_revenue(warehouse: Warehouse) -> None:
    """Rebuild daily revenue after purchases are erased from the ledger. Stop the stream first."""
    ledger = warehouse.table(_LEDGERS[DAILY_CATEGORY_REVENUE.name])
    if ledger.commits():
        warehouse.table(DAILY_CATEGORY_REVENUE).replace(
            _get_latest_versions(ledger.versions())
            .groupBy(utc_day("purchase_date").alias("purchase_day"), "product_category")
            .agg(count("*").alias("purchases"), sum_money().alias("revenue"))
        )


def start_customer_summary(
    runner: StreamRunner,
    topic: Topic,
    warehouse: Warehouse,
    history_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that upserts summary rows for the customers in each batch.

    The first run requires a new table and backfills it from `history_df`, if provided.
    Other jobs may rebuild the table afterwards. `last_updated` is the timestamp of the customer's
    latest message, or null if none has arrived.
    """
    tables = list(
        map(warehouse.table, (CUSTOMER_SUMMARY, _RUNNING_SUMMARY, _CHOICE_COUNTS))
    )
    summary_table, running_table, choices_table = tables
    ledger = warehouse.table(_LEDGERS[CUSTOMER_SUMMARY.name])

    def apply_change(change: Commit, versions_df: DataFrame) -> None:
        customer_keys = KeySet.of(ledger.written(change), ["customer_id"])
        with cached(
            _pair_old_and_new_versions(change, versions_df)
        ) as version_pairs_df:
            counts_df = _apply_deltas(
                _compute_choice_deltas(version_pairs_df),
                choices_table.read(among=customer_keys),
                _CHOICE_COUNTS,
            )
            choices_table.upsert(counts_df, change.write_id)
            with cached(
                _update_running_summary(
                    running_table.read(among=customer_keys), version_pairs_df
                )
            ) as metrics_df:
                favorites_df = _compute_favorites(
                    choices_table.read(among=customer_keys)
                )
                summary_df = _recompute_stale_dates(metrics_df, ledger).join(
                    favorites_df, "customer_id", "left"
                )
                updated_df = running_table.written(
                    running_table.upsert(summary_df, change.write_id)
                )
        summary_table.upsert(updated_df, change.write_id)

    return _start_ledger_stream(
        runner, topic, warehouse, tables, apply_change, history_df
    )


def _start_ledger_stream(
    runner: StreamRunner,
    topic: Topic,
    warehouse: Warehouse,
    tables: list[KeyedTable],
    apply_change: ChangeHandler,
    history_df: DataFrame | None,
) -> StreamingQuery:
    """Feed a ledger from the topic, and have `update` apply each change to `tables`."""
    name = tables[0].spec.name
    spec = _LEDGERS[name]
    ledger = warehouse.table(spec)
    if tables[0].commits() and not ledger.commits():
        raise ValueError(
            f"{name} was filled by another job, so its rows cannot be corrected"
        )
    if history_df is not None and not tables[0].commits():
        log_day = coalesce(utc_day_text("purchase_date"), lit("undated"))
        backfill_commit = ledger.upsert(
            history_df.withColumn(LOG_DAY, log_day), "history"
        )
        apply_change(backfill_commit, ledger.written(backfill_commit))

    records_df = decode(runner.subscribe(name, topic), _LEDGER_RECORDS)
    writes_df = build_table_writes(
        records_df.withColumn(LOG_DAY, utc_day_text("msg_time")), spec
    )
    return start_log_stream(
        runner, name, writes_df, ledger, PURCHASES.key, apply_change, upkeep=tables
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return get_latest_by_key(versions_df, PURCHASES.key, PRECEDENCE_COLUMNS)


def _pair_old_and_new_versions(change: Commit, versions_df: DataFrame) -> DataFrame:
    """Pair each changed purchase's current version (`new`) with its prior one (`old`), if any."""
    sale = struct(*_SALE_COLUMNS, f"{POSITION_COL}.msg_time")
    precedence = struct(*PRECEDENCE_COLUMNS)
    return versions_df.groupBy(*PURCHASES.key).agg(
        max_by(sale, precedence).alias("new"),
        max_by(sale, when(col(COMMIT_COL) < change.number, precedence)).alias("old"),
    )


def _to_signed_rows(version_pairs_df: DataFrame) -> DataFrame:
    """Unpivot version pairs into rows with `sign` 1 for new versions and -1 for retractions."""
    versions_df = version_pairs_df.unpivot(
        "customer_id", ["new", "old"], "version", "sale"
    )
    sign = when(col("version") == "new", 1).otherwise(-1).alias("sign")
    return versions_df.where(col("sale").isNotNull()).select(
        "customer_id", "sale.*", sign
    )


def _add_delta(name: str) -> Column:
    """Add the delta in `more_<name>` to the stored value, which defaults to zero if null."""
    return coalesce(name, lit(0)) + col(f"more_{name}")


def _apply_deltas(
    deltas_df: DataFrame, stored_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return updated metrics for changed groups, marking those with no purchases as deleted."""
    metric_exprs = {
        name: _add_delta(name) for name in spec.columns if name not in spec.key
    }
    updated_df = null_safe_join(deltas_df, stored_df, spec.key, "left").withColumns(
        metric_exprs
    )
    return updated_df.withColumn(DELETED_COL, col("purchases") == 0)


def _compute_choice_deltas(version_pairs_df: DataFrame) -> DataFrame:
    return (
        _to_signed_rows(version_pairs_df)
        .unpivot(
            ["customer_id", "sign"],
            list(_FAVORITE_SOURCE_COLUMNS.values()),
            "field",
            "choice",
        )
        .dropna()
        .groupBy(*_CHOICE_COUNTS.key)
        .agg(F.sum("sign").alias("more_purchases"))
    )


def _compute_favorites(choices: DataFrame) -> DataFrame:
    def get_most_frequent(field: str) -> Column:
        sort_key = struct(-col("purchases"), "choice")
        return min_by("choice", when(col("field") == field, sort_key))

    return choices.groupBy("customer_id").agg(
        *(
            get_most_frequent(field).alias(name)
            for name, field in _FAVORITE_SOURCE_COLUMNS.items()
        )
    )


def _update_running_summary(
    stored_df: DataFrame, version_pairs_df: DataFrame
) -> DataFrame:
    """Return changed customers' metrics; `in_doubt` flags a retracted first or last date."""
    old_date = col("old.purchase_date")
    new_date = col("new.purchase_date")
    retracted_date = when(~old_date.eqNullSafe(new_date), old_date)
    deltas_df = version_pairs_df.groupBy("customer_id").agg(
        count_if(col("old").isNull()).alias("more_total_purchases"),
        (sum_money("new.total_amount") - sum_money("old.total_amount")).alias(
            "more_total_spent"
        ),
        F.min(new_date).alias("first_added"),
        F.max(new_date).alias("last_added"),
        F.min(retracted_date).alias("first_withdrawn"),
        F.max(retracted_date).alias("last_withdrawn"),
        F.max("new.msg_time").alias("last_sent"),
    )
    first_date = least("first_purchase_date", "first_added")
    last_date = greatest("last_purchase_date", "last_added")
    return deltas_df.join(
        stored_df.drop(*_FAVORITE_SOURCE_COLUMNS), "customer_id", "left"
    ).withColumns(
        {
            "total_purchases": _add_delta("total_purchases"),
            "total_spent": _add_delta("total_spent"),
            "average_order_value": avg_order_value(
                _add_delta("total_spent"), _add_delta("total_purchases")
            ),
            "first_purchase_date": first_date,
            "last_purchase_date": last_date,
            "last_updated": greatest("last_updated", "last_sent"),
            "in_doubt": (col("first_withdrawn") <= first_date)
            | (col("last_withdrawn") >= last_date),
        }
    )


def _recompute_stale_dates(metrics_df: DataFrame, ledger: KeyedTable) -> DataFrame:
    """Recompute first and last purchase dates from the ledger for the few `in_doubt` customers."""
    is_stale = col("in_doubt").eqNullSafe(True)
    stale_df = metrics_df.where(is_stale).drop(
        "first_purchase_date", "last_purchase_date"
    )
    if stale_df.isEmpty():
        return metrics_df
    dates_df = (
        _get_latest_versions(
            KeySet.of(stale_df, ["customer_id"]).rows_of(ledger.versions())
        )
        .groupBy("customer_id")
        .agg(
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
        )
    )
    return metrics_df.where(~is_stale).unionByName(
        stale_df.join(dates_df, "customer_id")
    )
