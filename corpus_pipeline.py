"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return only the columns of the documents table. See each stage's underlying
operator for how it handles nulls, duplicate rows and empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillhouse.llm import byte_bpe, exact_dedup, jobs, mixing, quality, simhash
from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_documents
from tillhouse.llm.workers import ensure_min_partitions
from tillhouse.relational.frames import write_table
from tillhouse.session import build_session, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a model trained on the labels in `sf_dir`."""
    model = jobs.quality_model(spark, sf_dir)
    return quality.drop_low_quality(
        ensure_min_partitions(docs.select(*_document_columns(docs))), model
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest `doc_id`."""
    return exact_dedup.drop_exact_duplicates(docs).select(*_document_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest `doc_id` in each group."""
    return simhash.drop_near_duplicates(docs).select(*_document_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance the sources. A document appears once for each time it is sampled."""
    return mixing.mix_sources(docs, keep=_document_columns(docs)).select(
        *_document_columns(docs)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and the decoded text's SHA-256."""
    encoded_df = byte_bpe.encode_documents(docs, jobs.byte_pair_codec(), decode=True)
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared workspace."""
    docs = read_documents(spark, sf_dir)
    with workspace(spark, "corpus-pipeline") as work_dir:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _document_columns(docs: DataFrame) -> list[str]:
    return [name for name in DOCUMENT_COLUMNS if name in docs.columns]


if __name__ == "__main__":
    main()
