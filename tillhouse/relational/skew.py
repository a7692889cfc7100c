"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.relational.frames import materialize
from tillhouse.session import get_shuffle_partitions

# Sampling is used only to detect hot keys; the operations themselves always process every row.
SAMPLE_RATE = 0.01
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 2_000

# Broadcast limits: row count, and total size of the string and binary columns.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 80 * 2**20

# Bloom filter size in 64-bit words. The false positive rate is 1 in 30 with 30 million keys.
SIEVE_WORDS = 2**22


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to split across tasks, matched by the predicate `test`. Falsy if there are none.

    This only affects how work is distributed. Results are the same whichever keys match.
    """

    test: Column | None = None

    def __bool__(self) -> bool:
        return self.test is not None


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample `rows` to find the largest keys that would each fill over half a shuffle partition."""
    counts = (
        rows.select(xxhash64(*columns).alias("hash"))
        .sample(SAMPLE_RATE, seed=1)
        .rollup("hash")
        .agg((count("*") / SAMPLE_RATE).alias("size"))
    )
    sizes = _collect_largest_keys(counts)
    return _select_hot_keys(rows.sparkSession, columns, sizes.pop(None, 0), sizes)


def find_hot_keys_where(
    rows: DataFrame, columns: Sequence[str], predicate: Column
) -> tuple[HotKeys, int]:
    """Return the hot keys among rows matching `predicate` and the exact count of all other rows.

    Both are computed in a single scan.
    """
    key_hash = when(predicate, xxhash64(*columns)).otherwise(0)
    top_counts = (
        rows.select(key_hash.alias("hash"), predicate.eqNullSafe(True).alias("usable"))
        .sampleBy("usable", {True: SAMPLE_RATE, False: 1.0}, seed=1)
        .rollup("hash")
        .agg((count_if("usable") / SAMPLE_RATE).alias("size"), count_if(~col("usable")))
        .where(col("hash").isNull() | (col("size") > MIN_HOT_ROWS))
        .orderBy(col("hash").isNotNull(), desc("size"))
    )
    (_, total, excluded_count), *key_counts = top_counts.take(MAX_HOT_KEYS + 1) or [
        (None, 0, 0)
    ]
    sizes = {row["hash"]: row["size"] for row in key_counts}
    return _select_hot_keys(rows.sparkSession, columns, total, sizes), excluded_count


def find_hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], count_col: str = "count"
) -> HotKeys:
    """Find hot keys without a shuffle, given one row per key with its row count in `count_col`."""
    sizes = _collect_largest_keys(
        counts.select(xxhash64(*columns).alias("hash"), col(count_col).alias("size"))
    )
    total = counts.agg(F.sum(count_col)).first()[0] if sizes else 0
    return _select_hot_keys(counts.sparkSession, columns, total, sizes)


def _collect_largest_keys(counts: DataFrame) -> dict[int | None, float]:
    candidates = counts.where(col("size") > MIN_HOT_ROWS)
    return dict(candidates.orderBy(desc("size")).take(MAX_HOT_KEYS + 1))


def _select_hot_keys(
    spark: SparkSession, columns: Sequence[str], total: float, sizes: dict[int, float]
) -> HotKeys:
    hashes = [
        key
        for key, size in sizes.items()
        if size > total / (2 * get_shuffle_partitions(spark))
    ]
    return HotKeys(xxhash64(*columns).isin(hashes) if hashes else None)


def get_num_salt_buckets(spark: SparkSession) -> int:
    """Return a salt bucket count that spreads a hot key roughly evenly across all tasks."""
    return max(64, get_shuffle_partitions(spark))


def is_broadcastable(rows: DataFrame) -> bool:
    """Check a narrow table's row count and string/binary size against the broadcast limits."""
    lengths = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *byte_sizes = rows.agg(count("*"), *map(F.sum, lengths)).first()
    return (
        row_count <= MAX_BROADCAST_KEYS
        and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its measured size is within the limits."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per join key.

    Rows with a hot key are salted across all tasks, and only the lookup rows for hot keys are
    replicated. `how` must be inner, left, left_semi or left_anti. Pass `hot` if the hot keys are
    already known or are cheaper to detect upstream of `rows`.
    """
    if hot is None:
        hot = find_hot_keys(rows, on)
    if not hot:
        return rows.join(lookup, list(on), how)
    num_salts = when(hot.test, get_num_salt_buckets(rows.sparkSession)).otherwise(1)
    # Hashing the partition ID spreads duplicate rows and, unlike `rand()`, is stable on task retry.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, detecting hot keys by output row count rather than input size.

    For each hot key, the larger side is salted across all tasks and the smaller side is replicated.
    """
    tagged_keys = [
        rows.select(*on, lit(n).alias("_side")) for n, rows in enumerate((left, right))
    ]
    left_count, right_count = (count_if(col("_side") == n) for n in range(2))
    counts = materialize(
        reduce(DataFrame.union, tagged_keys)
        .dropna()
        .groupBy(*on)
        .agg(
            (left_count.cast("double") * right_count).alias("count"),
            (left_count >= right_count).alias("_by_left"),
        )
        .where(col("count") > 0)
    )
    hot = find_hot_keys_from_counts(counts, on)
    if not hot:
        return left.join(right, list(on))
    left_heavy_hashes = (
        counts.where(hot.test & col("_by_left")).select(xxhash64(*on)).collect()
    )
    is_left_heavy = xxhash64(*on).isin([key_hash for key_hash, in left_heavy_hashes])
    num_salts = when(hot.test, get_num_salt_buckets(left.sparkSession)).otherwise(1)

    def add_salt(rows: DataFrame, is_salted_side: Column) -> DataFrame:
        row_salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
        salts = when(is_salted_side, array(row_salt)).otherwise(
            sequence(lit(0), num_salts - 1)
        )
        salted = rows.withColumn("_salt", salts).withColumn("_salt", explode("_salt"))
        # Repartition explicitly, or AQE would coalesce the partitions based on input size alone.
        return salted.repartition(
            get_shuffle_partitions(rows.sparkSession), *on, "_salt"
        )

    return (
        add_salt(left, is_left_heavy)
        .join(add_salt(right, ~is_left_heavy), [*on, "_salt"])
        .drop("_salt")
    )


@dataclass(frozen=True)
class KeySet:
    """A set of key values used to filter a much larger table.

    A set within the broadcast limits is broadcast, so the table is scanned but not shuffled.
    For a larger set, a fixed-size Bloom filter drops most non-matching rows before the join.
    Key comparisons are null-safe.
    """

    keys: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Build a key set from the distinct values of `columns`.

        `rows` should be cheap to count: stored, cached or materialized.
        """
        return cls(
            rows.select(*columns).distinct(), is_broadcastable(rows.select(*columns))
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        return self._join(table if self.is_small else self._sieved(table), "left_semi")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `table` into possible matches and definite non-matches without shuffling it."""
        filter_rows = self._join if self.is_small else self._sieved
        return filter_rows(table, "left_semi"), filter_rows(table, "left_anti")

    def other_rows_of(self, table: DataFrame) -> DataFrame:
        return self._join(table, "left_anti")

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return null_safe_join(table, broadcast(self.keys), self.keys.columns, how)
        join_key = struct(*self.keys.columns).alias("_key")
        joined = salted_join(
            table.select("*", join_key), self.keys.select(join_key), ["_key"], how
        )
        return joined.drop("_key")

    def _sieved(self, table: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter `table` using a Bloom filter built from the keys.

        Each key hashes to one word and three bits within it. A row matches if all three are set.
        """
        key_hash = xxhash64(*self.keys.columns)
        word_index = pmod(key_hash, SIEVE_WORDS)
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 48, 56)
        ]
        a, b, c = (
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        mask = a.bitwiseOR(b).bitwiseOR(c)
        bloom_filter = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return table.join(broadcast(bloom_filter), might_contain, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of `left`."""
    aliases = {name: f"_other_{name}" for name in on}
    condition = reduce(
        and_, [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
