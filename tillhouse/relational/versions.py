"""Last-write-wins deduplication, where the latest version replaces the entire row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from tillhouse.schemas import TIMESTAMP, INT, LONG, STRING, build_schema

# The position of a version's source message. A greater position means a later version.
# Rows without a position, such as loaded history, are treated as older than any message.
POSITION_COL = "_position"
POSITION_TYPE = build_schema(
    msg_time=TIMESTAMP, msg_partition=INT, msg_offset=LONG, topic=STRING
)


def message_position() -> Column:
    """Build the position struct from a row's message metadata columns."""
    return struct(*POSITION_TYPE.fieldNames()).alias(POSITION_COL)


def get_top_n_by_key(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per key, ordered by `order_by` and numbered in `rank_no`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most `limit`
    rows per task.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= limit)


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str] = (POSITION_COL,)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `by` columns."""
    return get_top_n_by_key(df, key_cols, [desc(name) for name in by], 1).drop(
        "rank_no"
    )


def filter_current_rows(
    stored: DataFrame, updates: DataFrame, key_cols: Sequence[str], predicate: Column
) -> DataFrame:
    """Return the rows that match `predicate` after upserting `updates` into `stored`.

    The predicate is pushed down to the scan of `stored`. Dropping a non-matching update early would
    expose the version it replaces, so it is kept as a key-only tombstone during deduplication.
    """
    payload = when(predicate, struct(*stored.drop(*key_cols).columns)).alias("row")
    candidates = updates.select(*key_cols, payload, POSITION_COL).unionByName(
        stored.where(predicate).select(*key_cols, payload), allowMissingColumns=True
    )
    return (
        get_latest_by_key(candidates, key_cols)
        .where(col("row").isNotNull())
        .select(*key_cols, "row.*")
    )
