"""Ready-to-run corpus jobs, each taking a SparkSession and a data directory.

The directory contains `documents.parquet` and, for the classifiers, `labels.parquet`. Vocabularies
are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    byte_bpe,
    exact_dedup,
    language,
    mixing,
    personal_data,
    quality,
    simhash,
    token_store,
    toxicity,
)
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.workers import ensure_min_partitions
from tillhouse.session import workspace

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's exact-duplicate group."""
    return exact_dedup.duplicate_groups(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    with workspace(spark, "near-duplicates"):
        groups = simhash.near_duplicate_groups(_load_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, read them back and return each document's position and checksum."""
    encoder = token_store.DocumentEncoder.from_file(
        _vocabulary_path(tokenizer_dir, WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    with workspace(spark, "token-ids") as work_dir:
        token_store.write_tokens(read_documents(spark, data_dir), encoder, work_dir)
    checksum = arrow_udf(_crc32_of_ids, "long")("ids")
    return (
        token_store.read_tokens(spark, work_dir)
        .withColumn("ids_crc32", checksum)
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the graded `toxic` label."""
    labels = read_labels(spark, data_dir, "toxic")
    with workspace(spark, "toxicity"):
        model = toxicity.train_severity_model(read_documents(spark, data_dir), labels)
    return toxicity.score_toxicity(_load_documents(spark, data_dir), model)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` of training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = _load_documents(spark, data_dir)
    with workspace(spark, "languages"):
        model = language.train_language_model(docs.where(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *language.PREDICTION_SCHEMA.names
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality filter."""
    return quality.score_quality(
        _load_documents(spark, data_dir), quality_model(spark, data_dir)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for kinds needing no context cue."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = personal_data.PATTERN_KINDS
    return personal_data.find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with its sources rebalanced."""
    with workspace(spark, "source-mixture"):
        return mixing.mix_sources(read_documents(spark, data_dir))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = byte_pair_codec(tokenizer_dir)
    return byte_bpe.encode_documents(
        _load_documents(spark, data_dir), codec, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a model on the `quality` label. Shared by the jobs and the pipeline."""
    labels = read_labels(spark, data_dir, "quality")
    with workspace(spark, "quality"):
        return quality.train_quality_model(read_documents(spark, data_dir), labels)


def byte_pair_codec(tokenizer_dir: str | None = None) -> byte_bpe.BytePairCodec:
    """Load the byte-level BPE codec shared by the jobs and the pipeline."""
    return byte_bpe.BytePairCodec.from_rank_file(
        _vocabulary_path(tokenizer_dir, BYTE_PAIR_RANKS)
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_documents(spark, data_dir))


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )
