"""Near-duplicate detection using SimHash fingerprints of word shingles.

Texts are read once. Later stages operate on distinct fingerprints, so exact duplicates add no
search cost.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import StoredCorpus
from tillhouse.llm.hamming_search import find_spanning_edges
from tillhouse.llm.pigeonhole import BITS, unpack_bits
from tillhouse.llm.workers import map_texts
from tillhouse.relational.components import connected_components
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.skew import find_hot_keys_from_counts, salted_join
from tillhouse.schemas import LONG, build_schema

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased, and shingles are not deduplicated. A text with fewer than
    `shingle_words` words forms a single shingle. A text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `id_columns`, `fingerprint`, `component_id` and `is_first` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, including those of texts with
    no words. `component_id` is the minimum `doc_id` in the row's connected component, and is null
    only if all its ids are null. `is_first` flags the rows with the smallest `id_columns` values in
    their component, which is exactly one row if `id_columns` form a unique key.

    Null text is treated as empty, long texts are not truncated, and duplicate rows are preserved.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """

    def compute_fingerprints(texts: list[str]) -> dict[str, list[int]]:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    hashed_df = materialize_as_parquet(
        map_texts(
            docs, compute_fingerprints, build_schema(fingerprint=LONG), id_columns
        )
    )
    row_key = struct(col("doc_id").isNull().alias("lacks_id"), *id_columns)
    fingerprints_df = materialize_as_parquet(
        hashed_df.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), count("*").alias("count")
        )
    )
    representatives_df = _with_component_representative(fingerprints_df, max_distance)
    joined_df = salted_join(
        hashed_df,
        representatives_df,
        ["fingerprint"],
        "left",
        find_hot_keys_from_counts(representatives_df, ["fingerprint"]),
    )
    min_key = coalesce("first", row_key)
    return joined_df.select(
        *hashed_df.columns,
        min_key["doc_id"].alias("component_id"),
        (min_key == row_key).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum `doc_id` per component, preserving all columns."""
    corpus = StoredCorpus.of(docs)
    id_columns = ("doc_id", "locator")
    groups_df = near_duplicate_groups(
        corpus.texts(), shingle_words, max_distance, id_columns
    )
    return corpus.without(
        materialize_as_parquet(groups_df.where(~col("is_first")).select("locator"))
    )


def _with_component_representative(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Set `first` to each component's minimum row key, dropping single-document components."""
    members_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    )
    members_df = members_df.withColumnRenamed("node", "fingerprint")
    components_df = materialize_as_parquet(
        members_df.join(fingerprints_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"), count("*").alias("size"))
    )
    hot_keys = find_hot_keys_from_counts(components_df, ["component"], "size")
    linked_df = salted_join(members_df, components_df, ["component"], hot=hot_keys)
    return materialize_as_parquet(
        fingerprints_df.join(linked_df, "fingerprint", "left")
        .where((col("count") > 1) | col("component").isNotNull())
        .select(
            "fingerprint", coalesce("first_linked", "first").alias("first"), "count"
        )
    )
