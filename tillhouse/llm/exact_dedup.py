"""Exact deduplication with stateful streaming, using only built-in Spark operators.

Corpus files are ingested incrementally. A RocksDB state store with no TTL maps each digest to the
id and locator of the first document seen with it; text is not stored. A later document with the
same digest is a candidate duplicate (a hit). Both texts are then fetched by locator and compared
in full, so hash collisions never merge different texts.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    least,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import StoredCorpus, text_bytes
from tillhouse.relational.frames import materialize_as_parquet, write_table
from tillhouse.relational.skew import (
    find_hot_keys_from_counts,
    get_num_salt_buckets,
    salted_join,
)
from tillhouse.session import JOB_SETTINGS, default_settings, workspace
from tillhouse.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from tillhouse.streaming.runner import StreamRunner, await_streams

# State stores on an executor share one memory budget and are unloaded after each micro-batch.
STATE_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Texts with more copies than this are salted to spread the comparisons across tasks.
COPIES_PER_SALT = 32

DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are grouped by their full text, regardless of length, with null treated as empty. Each
    group keeps its largest id; null ids sort lowest. Duplicate rows all count toward `group_size`,
    but only one is `kept`. Other columns are ignored regardless of name. Empty input returns no
    rows.
    """
    return _compute_groups(StoredCorpus.of(docs)).drop("locator")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest `doc_id` and all of its columns."""
    corpus = StoredCorpus.of(docs)
    duplicate_locators = _compute_groups(corpus).where(~col("kept")).select("locator")
    return corpus.without(materialize_as_parquet(duplicate_locators))


class DuplicateIndex:
    """Incremental duplicate index for a growing corpus, persisted under `folder` across runs.

    State is keyed by the first `digest_bytes` bytes of each text's SHA-256. A shorter prefix means
    less state and more text comparisons, but the same results. `source_options` are passed to
    Spark's file source, for example to limit the number of files per micro-batch.
    """

    def __init__(
        self,
        corpus: StoredCorpus,
        folder: str,
        digest_bytes: int = 32,
        source_options: Mapping[str, str] | None = None,
    ):
        self._corpus = corpus
        self._spark = corpus.spark
        self._runner = StreamRunner(self._spark, f"{folder}/checkpoints")
        self._arrivals = f"{folder}/arrivals"
        self._hits = Folder(self._spark, f"{folder}/hits")
        self._scratch = Folder(self._spark, f"{folder}/scratch")
        self._digest = unhex(substring("text_sha256", 1, 2 * digest_bytes))
        self._options = dict(source_options or {})

    def catch_up(self) -> None:
        """Ingest files added since the last call. Safe to retry after a failure."""
        hashed_docs = _hash_texts(self._corpus.text_stream(self._options))
        with default_settings(self._spark, STATE_SETTINGS):
            writer = self._runner.writer("arrivals", hashed_docs).format("parquet")
            await_streams(writer.start(self._arrivals))
            reader = self._spark.readStream.schema(hashed_docs.schema).options(
                **self._options
            )
            updates = self._sightings(reader.parquet(self._arrivals))
            await_streams(
                self._runner.for_each_batch("state", updates, self._log, mode="update")
            )

    def groups(self) -> DataFrame:
        """Return the duplicate group of every row ingested so far.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator`.
        Rows are grouped by identical text, with null treated as empty. `keep_id` is the group's
        largest id; null ids sort lowest. Duplicate rows all count toward `group_size`, and exactly
        one row per group is `kept`.
        """
        schema = _hash_texts(self._corpus.texts()).schema
        hashed_docs = self._spark.read.schema(schema).parquet(self._arrivals)
        current_doc = struct("doc_id", "locator")
        if paths := list(self._logged_batches().values()):
            duplicates = _group_matches(self._spark.read.parquet(*paths))
            hashed_docs = hashed_docs.join(duplicates, "locator", "left")
            canonical_doc = coalesce("keeper", current_doc)
            group_size = coalesce("group_size", lit(1))
        else:
            canonical_doc, group_size = current_doc, lit(1)
        return hashed_docs.select(
            "doc_id",
            canonical_doc["doc_id"].alias("keep_id"),
            group_size.cast("long").alias("group_size"),
            (canonical_doc["locator"] == col("locator")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def _sightings(self, hashed_docs: DataFrame) -> DataFrame:
        """Union each batch's documents with the state updates for digests seen more than once.

        Aggregation combines duplicates before the shuffle, whereas `dropDuplicates` would send
        them all to one task. `current_timestamp` is the batch timestamp, so later batches never
        change `first`.
        """
        documents = hashed_docs.select(
            self._digest.alias("digest"), struct("doc_id", "locator").alias("document")
        )
        state = (
            documents.withColumn("seen", current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(struct("seen", "document")).alias("first"),
                count("*").alias("count"),
            )
            .where(col("count") > 1)
            .withColumn("first", col("first.document"))
        )
        return documents.unionByName(state, allowMissingColumns=True)

    def _log(self, batch_df: DataFrame, batch_id: str) -> None:
        """Verify one micro-batch's candidate duplicates and write the results.

        A replayed batch must still be evaluated, or its state would not be committed.
        """
        attempt_id = f"{batch_id}_{uuid.uuid4().hex}"
        scratch_dir = self._scratch.new_child(attempt_id)
        batch_df.write.parquet(f"{scratch_dir}/batch")
        if batch_id not in self._logged_batches():
            # Read with the main session because AQE is disabled in the streaming session.
            updates = self._spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/batch"
            )
            verified = self._compared(
                write_table(_hits(updates), f"{scratch_dir}/hits"), scratch_dir
            )
            verified.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self._hits.child(attempt_id)
            )
        self._scratch.discard([attempt_id])

    def _compared(self, candidates: DataFrame, scratch_dir: str) -> DataFrame:
        """Compare the texts of each candidate pair byte for byte.

        Returns `document`, `first` and `other_text`, which is null when the texts match.
        """
        locators = candidates.select(
            explode(array("document.locator", "first.locator")).alias("locator")
        )
        fetched = self._corpus.texts_at(locators).select(
            "locator", text_bytes().alias("text")
        )
        texts = write_table(fetched, f"{scratch_dir}/texts")

        def with_text(df: DataFrame, doc_col: str) -> DataFrame:
            joined = df.select("*", f"{doc_col}.locator").join(texts, "locator", "left")
            text = coalesce(
                "text", raise_error("a file of the corpus has changed or gone")
            )
            return joined.select(*df.columns, text.alias(f"{doc_col}_text"))

        first_docs = with_text(candidates.select("first", "salt").distinct(), "first")
        pairs = with_text(candidates, "document").join(
            first_docs.hint("merge"), ["first", "salt"]
        )
        mismatched_text = when(
            col("document_text") != col("first_text"), col("document_text")
        )
        return pairs.select("document", "first", mismatched_text.alias("other_text"))

    def _logged_batches(self) -> dict[str, str]:
        completed_attempts = filter(self._hits.is_complete, self._hits.names())
        return {
            name.partition("_")[0]: self._hits.child(name)
            for name in completed_attempts
        }


def _compute_groups(corpus: StoredCorpus) -> DataFrame:
    with workspace(corpus.spark, "exact-dedup") as work_dir:
        index = DuplicateIndex(corpus, work_dir)
        index.catch_up()
        return index.groups()


def _hash_texts(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", "locator", sha2(text_bytes(), 256).alias("text_sha256")
    )


def _hits(updates: DataFrame) -> DataFrame:
    """Pair each candidate duplicate with its digest's `first` document, salted by frequency."""
    state = updates.where(col("count").isNotNull()).select("digest", "first", "count")
    documents = updates.where(col("count").isNull()).select("digest", "document")
    num_salts = least(
        ceil(col("count") / COPIES_PER_SALT),
        lit(get_num_salt_buckets(state.sparkSession)),
    )
    return (
        salted_join(
            documents,
            state,
            ["digest"],
            hot=find_hot_keys_from_counts(state, ["digest"]),
        )
        .where(col("document.locator") != col("first.locator"))
        .select(
            "document", "first", pmod(xxhash64("document"), num_salts).alias("salt")
        )
    )


def _group_matches(matches: DataFrame) -> DataFrame:
    """Return `locator`, `keeper` and `group_size` for both documents of every digest match."""
    first_docs = matches.select(col("first").alias("document"), "first").distinct()
    members = matches.unionByName(first_docs, allowMissingColumns=True).select(
        "document", struct("first.locator", "other_text").alias("group")
    )
    group_stats = materialize_as_parquet(
        members.groupBy("group").agg(
            F.max("document").alias("keeper"), count("*").alias("group_size")
        )
    )
    joined = salted_join(
        members,
        group_stats,
        ["group"],
        hot=find_hot_keys_from_counts(group_stats, ["group"], "group_size"),
    )
    return joined.select("document.locator", "keeper", "group_size")
