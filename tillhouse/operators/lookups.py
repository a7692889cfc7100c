"""Point lookups and range scans on the tables' keys and indexes.

Matches are exact, and null matches nothing. Time ranges are half-open: [start, end).
Ordered results include `row_no`, because a distributed result has no guaranteed row order.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, length, lit, sequence

from tillhouse.functions.times import to_utc, timestamp_lit
from tillhouse.operators.copies import build_denormalized_copy
from tillhouse.relational.frames import materialize
from tillhouse.relational.ordered import RowNumber, apply_window_ops
from tillhouse.relational.skew import find_hot_keys, many_to_many_join, salted_join
from tillhouse.sources.keyed_table import PARTITION_COL, KeyedTable
from tillhouse.tables import (
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    STREAMING_EVENTS,
    TableSpec,
)

# Up to this many rows, a limit is cheapest as a per-task top-k. Above it, the final merge would
# overload a single task, so the rows are numbered using a range shuffle instead.
TOP_K_LIMIT = 1_000

_NO_LIMIT = 2**63 - 1


def filter_by_value(
    rows: DataFrame | KeyedTable, column: str, value: str | datetime
) -> DataFrame:
    """Return the rows where `column` equals `value`. The filter is pushed down to the scan."""
    return rows.where(
        col(column) == (to_utc(value) if isinstance(value, datetime) else value)
    )


def lookup_by_customer_id(rows: DataFrame, lookup: str | DataFrame) -> DataFrame:
    """Look up customers, or their summary rows, by id.

    `lookup` is a single id, or a DataFrame of `request_id` and `lookup_value`, in which case
    matches are returned separately for each request.
    """
    if isinstance(lookup, str):
        return filter_by_value(rows, "customer_id", lookup)
    requests = lookup.select("request_id", col("lookup_value").alias("customer_id"))
    return salted_join(requests, rows, ["customer_id"]).select(
        "request_id", *rows.columns
    )


def lookup_by_email(customers: DataFrame, lookup: str | DataFrame) -> DataFrame:
    """Return all customers with a given email. `lookup` works as in `lookup_by_customer_id`."""
    if isinstance(lookup, str):
        return filter_by_value(customers, "email", lookup)
    requests = lookup.select("request_id", col("lookup_value").alias("email"))
    matches = many_to_many_join(customers, requests, ["email"])
    return matches.select("request_id", *customers.columns)


def lookup_customer_purchases(
    purchases: DataFrame, customer_id: str, limit: int | None = None
) -> DataFrame:
    """Return a customer's purchases by descending `purchase_id`, which is not chronological."""
    return _numbered(
        lookup_by_customer_id(purchases, customer_id), [desc("purchase_id")], limit
    )


def batch_lookup_purchases(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up purchases for a batch of requests, as in `lookup_customer_purchases`.

    `requests` has the columns `request_id`, `lookup_value` and `row_limit`.

    Each customer's purchases are numbered once, regardless of the number of requests. A request
    then joins only the row-number buckets within its limit, each 16 times the size of the
    previous one, so a small request for a very large account does not join all of its rows.
    """
    valid_requests = requests.select(
        "request_id",
        col("lookup_value").alias("customer_id"),
        coalesce("row_limit", lit(_NO_LIMIT)).alias("row_limit"),
    ).where(col("row_limit") > 0)
    max_limits = valid_requests.groupBy("customer_id").agg(
        F.max("row_limit").alias("deepest")
    )
    hot_keys = find_hot_keys(purchases, ["customer_id"])
    numbered = apply_window_ops(
        salted_join(purchases, max_limits, ["customer_id"], hot=hot_keys),
        ["customer_id"],
        [desc("purchase_id")],
        {"row_no": RowNumber()},
        hot_keys,
    ).where(col("row_no") <= col("deepest"))
    bucketed_requests = valid_requests.withColumn(
        "band", explode(sequence(lit(1), _magnitude_bucket("row_limit")))
    )
    bucketed_purchases = materialize(
        numbered.withColumn("band", _magnitude_bucket("row_no"))
    )
    return (
        many_to_many_join(
            bucketed_purchases, bucketed_requests, ["customer_id", "band"]
        )
        .where(col("row_no") <= col("row_limit"))
        .select("request_id", "row_no", *purchases.columns)
    )


def lookup_purchases_in_range(
    source: KeyedTable | DataFrame,
    start: datetime,
    end: datetime,
    limit: int | None = None,
) -> DataFrame:
    """Return the purchases in a time range, newest first.

    If `source` is the by-date table, only the month partitions in range are read. If that table
    is unavailable, pass the purchases DataFrame; only the requested range is denormalized.
    """
    if isinstance(source, DataFrame):
        denormalized = build_denormalized_copy(
            source.where(_in_time_range("purchase_date", start, end)), PURCHASES_BY_DATE
        )
        return _scan_time_range(denormalized, PURCHASES_BY_DATE, start, end, limit)
    first_day, last_day = (lit(to_utc(ts).date().isoformat()) for ts in (start, end))
    to_month = source.spec.folder_of
    rows = source.read(
        folders=col(PARTITION_COL).between(to_month(first_day), to_month(last_day))
    )
    filtered = rows.where(col("date_bucket").between(first_day, last_day))
    return _scan_time_range(filtered, source.spec, start, end, limit)


def lookup_purchases_on_day(
    by_date: KeyedTable, day: date, limit: int | None = None
) -> DataFrame:
    """Return one UTC day of purchases from the by-date table, newest first."""
    start = datetime.combine(day, time())
    return lookup_purchases_in_range(by_date, start, start + timedelta(days=1), limit)


def lookup_category_purchases_in_range(
    source: KeyedTable | DataFrame,
    category: str,
    start: datetime,
    end: datetime,
    limit: int | None = None,
) -> DataFrame:
    """Return one category's purchases in a time range, newest first.

    If `source` is the by-category table, only that category's partition is read. If that table
    is unavailable, pass the purchases DataFrame, as for `lookup_purchases_in_range`.
    """
    if isinstance(source, KeyedTable):
        rows = _read_partition(source, category)
    else:
        filtered = source.where(_in_time_range("purchase_date", start, end))
        rows = build_denormalized_copy(
            filter_by_value(filtered, "product_category", category),
            PURCHASES_BY_CATEGORY,
        )
    return _scan_time_range(rows, PURCHASES_BY_CATEGORY, start, end, limit)


def lookup_events_by_type(
    events: KeyedTable | DataFrame,
    event_type: str,
    start: datetime,
    end: datetime,
    limit: int | None = None,
) -> DataFrame:
    """Return the events of one type in a time range, newest first."""
    if isinstance(events, KeyedTable):
        rows = _read_partition(events, event_type)
    else:
        rows = filter_by_value(events, "event_type", event_type)
    return _scan_time_range(rows, STREAMING_EVENTS, start, end, limit)


def _read_partition(table: KeyedTable, value: str) -> DataFrame:
    rows = table.read(folders=col(PARTITION_COL) == table.spec.folder_of(lit(value)))
    return filter_by_value(rows, table.spec.partition_key, value)


def _scan_time_range(
    rows: DataFrame, spec: TableSpec, start: datetime, end: datetime, limit: int | None
) -> DataFrame:
    """Scan a time range in clustering order. The first clustering column must be a timestamp."""
    filtered = rows.where(_in_time_range(spec.clustering[0][0], start, end))
    return _numbered(filtered, spec.clustering_order(), limit)


def _in_time_range(column: str, start: datetime, end: datetime) -> Column:
    return (col(column) >= timestamp_lit(start)) & (col(column) < timestamp_lit(end))


def _numbered(rows: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    if limit is not None and limit <= TOP_K_LIMIT:
        rows = rows.orderBy(*order).limit(max(limit, 0))
    numbered = apply_window_ops(rows, [], order, {"row_no": RowNumber()}).select(
        "row_no", *rows.columns
    )
    return numbered if limit is None else numbered.where(col("row_no") <= limit)


def _magnitude_bucket(number: str) -> Column:
    return length(F.hex(number))
