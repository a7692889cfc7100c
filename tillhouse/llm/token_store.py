"""ORC storage for token ids, supporting parallel scans and document lookups by training jobs.

    <path>/shards/    doc_id, shard, offset, n_tokens, ids; sorted by doc_id across files
    <path>/starts/    global token offset of each shard; written last

ORC stores the ids as run-length encoded integers in independently readable stripes. Stripe
statistics, row indexes and Bloom filters let predicates on `doc_id` skip nearly all data.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from tillhouse.llm.corpus import text_bytes
from tillhouse.llm.workers import (
    concat_lists,
    lengths_to_offsets,
    prepare_workers,
    iter_chunks,
    decode_texts,
)
from tillhouse.schemas import INT, LONG, build_schema

ORC_OPTIONS = {
    "compression": "zstd",
    # This format version supports adaptive integer run-length encoding (RLEv2).
    "orc.write.format": "0.12",
    "orc.stripe.size": str(32 * 2**20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# Maximum number of words in each worker's token id cache, at about 40 bytes per entry.
REMEMBERED_WORDS = 1_000_000

_CHUNK_BYTES = 8 * 2**20
_TEXTS_PER_CALL = 256
_SPACING_PROBE = "One two,\tthree  3rd\nit's É."

# A plain word is a run of Latin, Greek or Cyrillic letters with optional trailing punctuation. The
# dotted capital I is excluded: its lowercase ends in a combining mark that would join punctuation.
_ALPHABETS = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıɏ", "ΑΡ", "Σω", "Ѐѿ")
_LETTERS = "".join(
    chr(code) for a, z in _ALPHABETS for code in range(ord(a), ord(z) + 1)
)
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a `tokenizers` tokenizer and terminates each with `end_id`.

    `by_word` requires a case-insensitive tokenizer that splits letters from punctuation, discards
    whitespace and uses no context across it. Each distinct word is then tokenized once, producing
    the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> "DocumentEncoder":
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _get_tokenizer(definition)
        if by_word and tokenizer.by_word([_SPACING_PROBE]) != tokenizer.whole(
            [_SPACING_PROBE]
        ):
            raise ValueError(
                f"white space matters to {path}, so it cannot encode by word"
            )
        return cls(definition, end_id, by_word)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids followed by `end_id`, adding no other special tokens."""
        tokenizer = _get_tokenizer(self.definition)
        ids = tokenizer.by_word(texts) if self.by_word else tokenizer.whole(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )


def write_tokens(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    orc_options: Mapping[str, str] | None = None,
) -> None:
    """Tokenize all documents and write them to a new store at `path`.

    Null or empty text is stored as just the end id, and long texts are not truncated. Null ids sort
    first. Rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored
    regardless of name. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    schema = build_schema(
        doc_id=docs.schema["doc_id"].dataType,
        offset=LONG,
        n_tokens=LONG,
        ids=ArrayType(INT),
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids = encoder.encode(decode_texts(chunk))
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            columns = [chunk["doc_id"], offsets[:-1], np.diff(offsets), ids]
            yield from pa.table(columns, schema.names).to_batches()
            pa.default_memory_pool().release_unused()

    # The last key lets range partitioning split a long run of identical rows across partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    shards_df = (
        docs.select("doc_id", text_bytes().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_shard, schema)
        .withColumn("shard", spark_partition_id())
    )
    shards_df.write.options(**{**ORC_OPTIONS, **(orc_options or {})}).orc(
        f"{path}/shards"
    )

    stored_df = spark.read.schema(shards_df.schema).orc(f"{path}/shards")
    shard_sizes_df = stored_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", start.alias("shard_start")).write.orc(
        f"{path}/starts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids`, where `start` is the global token offset.

    Filters on `doc_id` are pushed down to the ORC indexes. The broadcast offset table has only one
    row per file.
    """
    starts_df = broadcast(spark.read.orc(f"{path}/starts"))
    start = col("shard_start") + col("offset")
    shards_df = spark.read.orc(f"{path}/shards").join(starts_df, "shard")
    return shards_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


class _CachingTokenizer:
    """A worker-local tokenizer with an LRU cache of token ids by word."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def whole(self, texts: list[str]) -> pa.ListArray:
        def encode(batch: list[str]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        return _encode_in_batches(texts, encode)

    def by_word(self, texts: list[str]) -> pa.ListArray:
        return _encode_distinct_words(
            pa.array(texts, pa.string()),
            lambda words: _encode_distinct_words(_normalize_words(words), self._ids_of),
        )

    def _by_model(self, words: list[str]) -> pa.ListArray:
        """Encode a-z words directly with the model.

        They need no normalisation or pre-tokenization, which dominate the cost of a call.
        """
        tokenize = self._tokenizer.model.tokenize
        return _encode_in_batches(
            words, lambda batch: [[t.id for t in tokenize(word)] for word in batch]
        )

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Return token ids for distinct `words` and move them to the front of the LRU cache."""
        is_requested = pc.is_in(self._words, words)
        cache_hits = self._words.filter(is_requested)
        is_unused = pc.invert(is_requested)
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits)))
        is_lowercase = pc.and_(
            pc.ascii_is_alpha(cache_misses), pc.ascii_is_lower(cache_misses)
        )
        lowercase_words = cache_misses.filter(is_lowercase)
        other_words = cache_misses.filter(pc.invert(is_lowercase))
        recent_words = pa.concat_arrays([cache_hits, lowercase_words, other_words])
        encoded = (
            self._by_model(lowercase_words.to_pylist()),
            self.whole(other_words.to_pylist()),
        )
        ids = pa.concat_arrays([self._ids.filter(is_requested), *encoded])
        self._words = pa.concat_arrays([recent_words, self._words.filter(is_unused)])[
            :REMEMBERED_WORDS
        ]
        self._ids = pa.concat_arrays([ids, self._ids.filter(is_unused)])[
            :REMEMBERED_WORDS
        ]
        return ids.take(pc.index_in(words, recent_words))


def _encode_in_batches(
    texts: list[str], encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Encode texts in small batches to limit the number of token ids held as Python objects."""
    parts = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        parts.append(
            pa.array(encode(texts[start : start + _TEXTS_PER_CALL]), parts[0].type)
        )
    return pa.concat_arrays(parts)


def _encode_distinct_words(
    texts: pa.StringArray, encode_words: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return concat_lists(
        encode_words(words.dictionary).take(words.indices),
        word_lists.offsets.to_numpy(),
    )


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Normalise plain words, e.g. "Word," to "word ,", so that variants share cached token ids."""
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
    letters = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(letters, suffixes, " "), words
    )


_get_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)
