"""Readers for document tables, and row locators for looking up individual documents."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tillhouse.relational.skew import KeySet, broadcast_if_small
from tillhouse.session import new_scratch_path
from tillhouse.sources.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased as `label`, from the `labels` table."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", col(label_col).alias("label"))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


@dataclass(frozen=True)
class StoredCorpus:
    """A Parquet-backed corpus in which each row has a `locator`: its file id and row index.

    Locators distinguish even exact duplicate rows. New files may be added, but existing files must
    not be modified.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of(cls, docs_df: DataFrame) -> "StoredCorpus":
        """Reuse the files of a plain Parquet scan, or write `docs_df` to shared scratch storage."""
        spark = docs_df.sparkSession
        if path := _parquet_path(docs_df):
            return cls(spark, path, docs_df.schema)
        corpus = cls(spark, new_scratch_path(spark, "corpus"), docs_df.schema)
        docs_df.write.parquet(corpus.path)
        return corpus

    def texts(self) -> DataFrame:
        """Return `doc_id`, `text` and `locator` for every row."""
        return _select_with_locator(self._scan())

    def text_stream(self, options: Mapping[str, str]) -> DataFrame:
        """Return `texts` as a stream that processes each file once, regardless of its age."""
        folder = Folder(self.spark, self.path)
        parent, _, name = folder.full_path().rpartition("/")
        # The streaming file source only accepts a single file if it is given as a glob pattern.
        path = f"{parent}/{{{name}}}" if folder.is_file("") else self.path
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        return _select_with_locator(reader.options(**options).parquet(path))

    def texts_at(self, locators_df: DataFrame) -> DataFrame:
        """Return the `texts` rows for materialized locators, reading only the referenced files.

        The file ids are collected to the driver. The list is no larger than Spark's file listing.
        """
        (file_ids,) = locators_df.agg(collect_set("locator.file")).first()
        scan_df = self._scan()
        return KeySet.of(locators_df, ["locator"]).rows_of(
            _select_with_locator(scan_df.where(_file_id(scan_df).isin(file_ids)))
        )

    def without(self, locators_df: DataFrame) -> DataFrame:
        """Anti-join the corpus against materialized locators, keeping all document columns."""
        scan_df = self._scan()
        rows_df = scan_df.select(struct("*").alias("row"), _locator(scan_df))
        excluded_df = broadcast_if_small(locators_df.select("locator"))
        return rows_df.join(excluded_df, "locator", "left_anti").select("row.*")

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def _parquet_path(df: DataFrame) -> str | None:
    """Return the source path if `df` is a plain scan of one Parquet path with no other options."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    options = plan.relation().options()
    return (
        options.apply("path").rstrip("/")
        if options.keys().mkString() == "path"
        else None
    )


def _select_with_locator(scan_df: DataFrame) -> DataFrame:
    return scan_df.select("doc_id", "text", _locator(scan_df))


def _locator(scan_df: DataFrame) -> Column:
    row_index = scan_df.metadataColumn("_metadata")["row_index"]
    return struct(_file_id(scan_df).alias("file"), row_index.alias("row")).alias(
        "locator"
    )


def _file_id(scan_df: DataFrame) -> Column:
    return xxhash64(scan_df.metadataColumn("_metadata")["file_path"])
