"""A merge-on-read Parquet table with one current row per key.

Parquet has no `MERGE`, so a table is stored as a snapshot followed by delta commits, each a
regular Spark write to a new directory:

    purchases/0000000001.0-snapshot-9f2c41d7/
    purchases/0000000017.1-since2-60c1be02/
    purchases/0000000018.0-since18-5be0aa31.16/

An upsert writes only the incoming rows. A commit becomes visible once Spark writes its `_SUCCESS`
marker and is immutable afterwards, so readers are isolated from failed and concurrent writes.
Only one job may upsert into a table at a time; compaction may run concurrently with it.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, pmod, row_number, when
from pyspark.sql.types import StructType

from tillhouse.relational.frames import materialize
from tillhouse.relational.skew import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    KeySet,
    find_hot_keys,
    get_num_salt_buckets,
)
from tillhouse.relational.versions import POSITION_COL, POSITION_TYPE, get_latest_by_key
from tillhouse.schemas import BOOLEAN, LONG, STRING, build_schema
from tillhouse.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from tillhouse.tables import TableSpec

COMMIT_COL = "_commit"
FIRST_COMMIT_COL = "_first_commit"
VERSION_COUNT_COL = "_versions"
DELETED_COL = "_deleted"
METADATA_SCHEMA = build_schema(
    **{
        POSITION_COL: POSITION_TYPE,
        COMMIT_COL: LONG,
        FIRST_COMMIT_COL: LONG,
        VERSION_COUNT_COL: LONG,
        DELETED_COL: BOOLEAN,
    }
)

# Versions are ordered by message position, with the commit number as tiebreaker.
PRECEDENCE_COLUMNS = (POSITION_COL, COMMIT_COL)

# The snapshot partition column, for tables with a partitioned layout.
PARTITION_COL = "key_folder"

# Deltas are compacted together once there are this many commits, and merged into the snapshot
# once they reach this fraction of its size. This keeps write amplification low regardless of
# table size.
COMPACT_AFTER_COMMITS = 16
COMPACT_AT_SHARE = 0.25

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})\.(\d+)-(?:snapshot|since(\d+))-(.+)")


@dataclass(frozen=True, order=True)
class Commit:
    """A commit directory, covering the writes numbered `since` through `number`.

    Compaction writes a higher `revision` of the last write that it covers.
    """

    number: int
    revision: int
    since: int
    write_id: str

    @property
    def is_snapshot(self) -> bool:
        return self.since == 0

    @property
    def name(self) -> str:
        kind = "snapshot" if self.is_snapshot else f"since{self.since}"
        return f"{self.number:010d}.{self.revision}-{kind}-{self.write_id}"

    def covers(self, other: "Commit") -> bool:
        return self.since <= other.number and other < self

    def extended_to(self, since: int) -> "Commit":
        return Commit(self.number, self.revision + 1, since, _random_token())


class KeyedTable:
    """A table defined by `spec` and stored in its own directory under `root`.

    The `on_commit` callback is called with the table after every completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        on_commit: Callable[["KeyedTable"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self._layout = [PARTITION_COL] if spec.folder_of else []
        self._on_commit = on_commit
        self._size_of = cache(self.folder.size)
        self._complete: set[Commit] = set()

    def read(
        self,
        among: KeySet | None = None,
        folders: Column | None = None,
        bookkeeping: bool = False,
        scan_once: bool = False,
    ) -> DataFrame:
        """Return the current rows as of this call.

        `among` restricts the result to a set of key column values. `folders` is a predicate on
        `PARTITION_COL` that only prunes snapshot partitions, so also filter the result by key.
        `bookkeeping` includes the metadata columns. Filters on key columns are pushed down to
        every scan, and snapshot rows with no matching delta are not shuffled.

        Finding those rows requires extra full table scans. `scan_once` avoids them by shuffling
        every row selected by `among`, which is cheaper for batch lookups.
        """
        snapshot, deltas = self._split(self.commits())
        filter_keys = among.rows_of if among else lambda rows: rows
        if not deltas:
            rows = filter_keys(self._scan(snapshot, folders))
        elif not snapshot:
            rows = self._latest(filter_keys(self._scan(deltas)))
        elif scan_once:
            rows = self._updated(
                filter_keys(self._scan(snapshot, folders)),
                filter_keys(self._scan(deltas)),
            )
        else:
            snapshot_df = filter_keys(self._scan(snapshot, folders))
            delta_df = self._scan(deltas)
            matched_df, unchanged_df = KeySet.of(delta_df, self.spec.key).split(
                snapshot_df
            )
            rows = unchanged_df.unionByName(
                self._latest(matched_df.unionByName(filter_keys(delta_df)))
            )
        return rows if bookkeeping else rows.select(*self.spec.columns)

    def where(self, condition: Column) -> DataFrame:
        """Return the current rows matching a `condition` on any columns, such as an indexed one.

        The condition is pushed down to the scans that read full rows. For other versions, only
        the key and precedence columns are read, to check whether a match has been superseded.
        """
        commits = self.commits()
        versions_df = self._versions(commits)
        matched_df = versions_df.where(condition)
        if self._split(commits)[1]:
            precedence_df = versions_df.select(*self.spec.key, *PRECEDENCE_COLUMNS)
            same_key_df, _ = KeySet.of(matched_df, self.spec.key).split(precedence_df)
            candidates_df = matched_df.unionByName(
                same_key_df, allowMissingColumns=True
            )
            matched_df = get_latest_by_key(
                candidates_df, self.spec.key, (*PRECEDENCE_COLUMNS, DELETED_COL)
            )
        return matched_df.where(~col(DELETED_COL)).select(*self.spec.columns)

    def versions(self, folders: Column | None = None) -> DataFrame:
        """Return all row versions not yet removed by compaction, including metadata columns."""
        return self._versions(self.commits(), folders)

    def written(self, commit: Commit) -> DataFrame:
        """Return the rows written by a commit."""
        return self._scan([commit])

    def find(self, write_id: str) -> Commit | None:
        """Return the completed commit with this `write_id`, or None."""
        attempts = (commit for commit in self._listed() if commit.write_id == write_id)
        return next(filter(self._is_complete, attempts), None)

    def upsert(self, rows: DataFrame, write_id: str | None = None) -> Commit:
        """Insert or update rows. A row with `DELETED_COL` true is a tombstone that deletes its key.

        The write is skipped if `write_id` is already committed, which makes replaying a
        streaming batch idempotent.
        """
        if write_id and (existing_commit := self.find(write_id)):
            return existing_commit
        number = self._next_number()
        commit = Commit(number, 0, number, write_id or _random_token())
        self._write(self._stored_form(rows, commit), commit)
        return commit

    def replace(
        self, rows: DataFrame, prefer: Sequence[str] = (), hot: HotKeys | None = None
    ) -> Commit:
        """Overwrite the table with `rows`.

        Deduplicates by key, keeping the row that ranks highest on the `prefer` columns. Without
        `prefer`, keys must be unique. Pass the `hot` keys, if known, to save a scan.
        """
        commit = Commit(self._next_number(), 0, 0, _random_token())
        partitioned_df = self._in_key_ranges(
            self._stored_form(rows, commit), prefer, hot
        )
        self._write_snapshot(partitioned_df, commit)
        return commit

    def adopt(self, rows: DataFrame) -> Commit:
        """Like `replace`, but without a shuffle: files are sorted, but their key ranges overlap."""
        commit = Commit(self._next_number(), 0, 0, _random_token())
        self._write_snapshot(self._with_folder(self._stored_form(rows, commit)), commit)
        return commit

    def merge(self) -> None:
        """Like `compact`, but shuffle only changed keys, writing them to separate sorted files."""
        snapshot, deltas = self._split(self.commits())
        if deltas:
            delta_df = self._scan(deltas)
            matched_df, unchanged_df = KeySet.of(delta_df, self.spec.key).split(
                self._scan(snapshot)
            )
            merged_df = self._in_key_ranges(
                materialize(matched_df.unionByName(delta_df)), PRECEDENCE_COLUMNS
            )
            rows = self._with_folder(unchanged_df).unionByName(
                merged_df.where(~col(DELETED_COL))
            )
            self._write_snapshot(rows, deltas[-1].extended_to(0))

    def compact(self) -> None:
        """Compact deltas into a new snapshot, counting each key's writes in `VERSION_COUNT_COL`."""
        commits = self.commits()
        if commits and not commits[-1].is_snapshot:
            rows = self._in_key_ranges(self._versions(commits), PRECEDENCE_COLUMNS)
            self._write_snapshot(
                rows.where(~col(DELETED_COL)), commits[-1].extended_to(0)
            )

    def retain(self, keep: Callable[[DataFrame], DataFrame], shuffles: bool) -> None:
        """Write a new snapshot containing only the rows returned by `keep`.

        Set `shuffles` if `keep` shuffles the rows; otherwise the existing key ranges are reused.
        """
        self.compact()
        snapshot, _ = self._split(self.commits())
        if snapshot:
            retained_df = keep(self._scan(snapshot))
            partitioned_df = (
                self._in_key_ranges(retained_df)
                if shuffles
                else self._with_folder(retained_df)
            )
            self._write_snapshot(partitioned_df, snapshot[0].extended_to(0))

    def compact_if_due(self) -> None:
        """Compact once enough deltas accumulate, retaining one generation for active readers."""
        snapshot, deltas = self._split(self.commits())
        if len(deltas) < COMPACT_AFTER_COMMITS:
            return
        self.remove_superseded()
        if self._bytes(deltas) >= COMPACT_AT_SHARE * self._bytes(snapshot):
            self.compact()
            return
        while len(deltas) > 2 and self._bytes(deltas[:1]) > self._bytes(deltas[1:]):
            del deltas[0]
        compacted_df = self._in_key_ranges(self._scan(deltas), PRECEDENCE_COLUMNS).drop(
            PARTITION_COL
        )
        self._write(compacted_df, deltas[-1].extended_to(deltas[0].since))

    def remove_superseded(self) -> list[str]:
        """Delete superseded commit directories that were written in this run.

        Directories from other runs are never deleted. Their paths are returned for cleanup by an
        operator or a storage retention policy.
        """
        active_commits = self.commits()
        inactive_commits = (
            commit for commit in self._listed() if commit not in active_commits
        )
        return self.folder.discard(
            c.name
            for c in inactive_commits
            if any(active.covers(c) for active in active_commits)
        )

    def commits(self) -> list[Commit]:
        """Return the active commits: the latest snapshot, if any, and the deltas after it."""
        active_deltas = []
        for commit in reversed(self._listed()):
            if commit.is_snapshot and self._is_complete(commit):
                return [commit, *active_deltas]
            if not (
                active_deltas and active_deltas[0].covers(commit)
            ) and self._is_complete(commit):
                active_deltas.insert(0, commit)
        return active_deltas

    def has_many_changes(self) -> bool:
        """Return whether deltas are large enough for a new snapshot or too large to broadcast."""
        snapshot_bytes, delta_bytes = map(self._bytes, self._split(self.commits()))
        return delta_bytes > min(COMPACT_AT_SHARE * snapshot_bytes, MAX_BROADCAST_BYTES)

    def snapshot_path(self) -> str | None:
        """Return the latest snapshot's path, if any. It can be read as plain Parquet."""
        snapshot, _ = self._split(self.commits())
        return self.folder.child(snapshot[0].name) if snapshot else None

    def path_patterns(self) -> tuple[str | None, str | None]:
        """Return glob patterns for the snapshot and the deltas, or None where there are no files."""

        def has_files(commit: Commit) -> bool:
            is_partitioned = commit.is_snapshot and self._layout
            commit_folder = Folder(self.spark, self.folder.child(commit.name))
            return not is_partitioned or any(
                name.startswith(PARTITION_COL) for name in commit_folder.names()
            )

        def build_glob(commits: list[Commit]) -> str | None:
            names = ",".join(commit.name for commit in filter(has_files, commits))
            return f"{self.folder.full_path()}/{{{names}}}" if names else None

        return tuple(map(build_glob, self._split(self.commits())))

    def _versions(
        self, commits: list[Commit], folders: Column | None = None
    ) -> DataFrame:
        dfs = [self._scan(group, folders) for group in self._split(commits) if group]
        return reduce(DataFrame.unionByName, dfs or [self._scan([])])

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_by_key(versions_df, self.spec.key, PRECEDENCE_COLUMNS).where(
            ~col(DELETED_COL)
        )

    def _updated(self, snapshot_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Apply the deltas. Duplicate snapshot rows tie on rank and remain until their key is updated."""
        versions_df = snapshot_df.unionByName(
            get_latest_by_key(delta_df, self.spec.key, PRECEDENCE_COLUMNS)
        )
        rank = F.rank().over(
            Window.partitionBy(*self.spec.key).orderBy(*map(desc, PRECEDENCE_COLUMNS))
        )
        is_current = (col("_rank") == 1) & ~col(DELETED_COL)
        return versions_df.withColumn("_rank", rank).where(is_current).drop("_rank")

    def _in_key_ranges(
        self, rows: DataFrame, prefer: Sequence[str] = (), hot: HotKeys | None = None
    ) -> DataFrame:
        """Range-partition rows by the full key, which spreads a hot partition key across tasks.

        With `prefer`, the same shuffle is reused to deduplicate by key. Keys with very many
        versions are first salted and partially deduplicated across all tasks.
        """
        if prefer and hot is None:
            hot = find_hot_keys(rows, self.spec.key)
        if prefer and hot:
            version_hash = F.hash(*(name for name in prefer if name != COMMIT_COL))
            salt = pmod(version_hash, get_num_salt_buckets(self.spark))
            deduplicated_hot_df = _deduplicate_versions(
                rows.where(hot.test).distinct(), [*self.spec.key, salt], prefer
            )
            rows = rows.where(~hot.test).unionByName(deduplicated_hot_df)
        partitioned_df = self._with_folder(rows).repartitionByRange(*self._order())
        return (
            _deduplicate_versions(
                partitioned_df, [*self._layout, *self.spec.key], prefer
            )
            if prefer
            else partitioned_df
        )

    def _with_folder(self, rows: DataFrame) -> DataFrame:
        key = col(self.spec.partition_key)
        return (
            rows.withColumn(PARTITION_COL, self.spec.folder_of(key))
            if self._layout
            else rows
        )

    def _order(self) -> list[Column | str]:
        return [*self._layout, self.spec.partition_key, *self.spec.clustering_order()]

    def _scan(self, commits: list[Commit], folders: Column | None = None) -> DataFrame:
        schema = StructType([*self.spec.schema, *METADATA_SCHEMA])
        if not commits:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        paths = [self.folder.child(commit.name) for commit in commits]
        if not (commits[0].is_snapshot and self._layout):
            return self.spark.read.schema(schema).parquet(*paths)
        rows = self.spark.read.schema(schema.add(PARTITION_COL, STRING)).parquet(*paths)
        return (rows if folders is None else rows.where(folders)).drop(PARTITION_COL)

    def _stored_form(self, rows: DataFrame, commit: Commit) -> DataFrame:
        """Cast incoming rows to the table schema and add the metadata columns."""
        metadata_exprs = {
            POSITION_COL: POSITION_COL if POSITION_COL in rows.columns else "NULL",
            COMMIT_COL: commit.number,
            FIRST_COMMIT_COL: commit.number,
            VERSION_COUNT_COL: 1,
            DELETED_COL: DELETED_COL if DELETED_COL in rows.columns else "false",
        }
        return rows.selectExpr(
            *(
                f"CAST({metadata_exprs.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in (*self.spec.schema, *METADATA_SCHEMA)
            )
        )

    def _write_snapshot(self, rows: DataFrame, commit: Commit) -> None:
        self._write(rows.sortWithinPartitions(*self._order()), commit)

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS)
        if commit.is_snapshot:
            writer = writer.partitionBy(*self._layout)
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
            for column in self.spec.indexed:
                writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(self.folder.new_child(commit.name))
        if self._on_commit:
            self._on_commit(self)

    def _listed(self) -> list[Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return sorted(
            Commit(int(m[1]), int(m[2]), int(m[3] or 0), m[4]) for m in matches
        )

    def _next_number(self) -> int:
        return max((commit.number for commit in self._listed()), default=0) + 1

    def _is_complete(self, commit: Commit) -> bool:
        if commit not in self._complete and self.folder.is_complete(commit.name):
            self._complete.add(commit)
        return commit in self._complete

    def _bytes(self, commits: list[Commit]) -> int:
        return sum(self._size_of(commit.name) for commit in commits)

    @staticmethod
    def _split(commits: list[Commit]) -> tuple[list[Commit], list[Commit]]:
        """Split commits into the snapshot (a list of at most one) and the deltas."""
        split_index = 1 if commits and commits[0].is_snapshot else 0
        return commits[:split_index], commits[split_index:]


def _deduplicate_versions(
    versions_df: DataFrame, key: list[Column | str], prefer: Sequence[str]
) -> DataFrame:
    """Keep the top-ranked version per key, with the key's total version count and first commit."""
    rank_window = Window.partitionBy(*key).orderBy(*map(desc, prefer))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    redelivery_flag = when(
        col(POSITION_COL) == lag(POSITION_COL).over(rank_window), 1
    ).otherwise(0)
    aggregates = {
        VERSION_COUNT_COL: F.sum(VERSION_COUNT_COL).over(full_window),
        FIRST_COMMIT_COL: F.min(FIRST_COMMIT_COL).over(full_window),
    }
    return (
        versions_df.withColumns(
            {
                "_rank": row_number().over(rank_window),
                VERSION_COUNT_COL: col(VERSION_COUNT_COL) - redelivery_flag,
            }
        )
        .withColumns(aggregates)
        .where(col("_rank") == 1)
        .drop("_rank")
    )


def _random_token() -> str:
    return uuid.uuid4().hex[:8]
