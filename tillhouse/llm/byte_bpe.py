"""Vectorized byte-level byte-pair encoding (BPE) over batches of texts.

Each task pre-tokenizes a batch of the corpus into words and deduplicates them. An inverted index
maps every mergeable token pair to its positions in those words. Merges are then replayed in rank
order, each applied to all of its positions in one step, and only the pairs adjacent to a merge are
reindexed. Neither texts nor words are shuffled.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType

from tillhouse.llm.workers import (
    concat_lists,
    map_texts,
    lengths_to_offsets,
    prepare_workers,
)
from tillhouse.schemas import INT, build_schema

# Pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have fewer distinct words per byte and need fewer replays, but use more memory.
REPLAY_BYTES = 6 * 2**20

_NONE = -1


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._size = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(map(id_to_token.get, range(self._size)), pa.binary())
        merges = sorted(
            (ranks[token[:split_at]] * self._size + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pair_keys, merged_ids = zip(*merges, (self._size**2, _NONE))
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids. No special tokens are used."""
        split = regex.compile(self._pattern).findall
        word_to_id = defaultdict(count().__next__)
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, split(text)), np.int32)
            for text in texts
        ]
        word_tokens = self._replay([word.encode() for word in word_to_id])
        occurrences = word_tokens.take(
            np.concatenate([np.empty(0, np.int32), *word_ids])
        )
        return concat_lists(occurrences, lengths_to_offsets(list(map(len, word_ids))))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. A null list or an unknown id yields null."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, self._size)
        )
        tokens = self._spellings.take(pc.if_else(in_range, ids.values, None))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None) if ids.null_count else decoded

    def _replay(self, words: list[bytes]) -> pa.ListArray:
        """Apply merges to all words, stored contiguously as doubly linked lists of tokens."""
        offsets = lengths_to_offsets(list(map(len, words)))
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NONE
        index = _PairIndex(len(tokens))

        def index_pairs(positions: np.ndarray) -> None:
            pair_keys = (
                tokens[positions] * np.int64(self._size) + tokens[next_pos[positions]]
            )
            idx = np.searchsorted(self._pairs, pair_keys)
            index.put(
                positions,
                np.where(self._pairs[idx] == pair_keys, self._merged[idx], _NONE),
            )

        pair_starts = np.flatnonzero(next_pos != _NONE).astype(np.int32)
        for positions in np.array_split(pair_starts, len(pair_starts) // 2**18 + 1):
            index_pairs(positions)
        for rank, positions in index.in_rank_order():
            left = _drop_overlapping_pairs(positions, next_pos)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _NONE
            index.forget(right)
            next_pos[left] = next_pos[right]
            left_with_next = left[next_pos[left] != _NONE]
            prev_pos[next_pos[left_with_next]] = left_with_next
            predecessors = prev_pos[left]
            predecessors[1:][predecessors[1:] == left[:-1]] = _NONE
            index_pairs(
                np.concatenate([predecessors[predecessors != _NONE], left_with_next])
            )

        remaining = np.flatnonzero(tokens != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, offsets), tokens[remaining]
        )


def encode_documents(
    docs_df: DataFrame,
    codec: BytePairCodec,
    decode: bool = False,
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Tokenize documents into `doc_id` and token `ids`. Null or empty text yields an empty array.

    If `decode` is set, the same tasks also decode the ids back to bytes in a `decoded` column.

    When pairs of equal rank overlap, the leftmost is merged. Long texts are not truncated, and
    duplicate rows and null ids are encoded like any other row. Other columns are ignored
    regardless of name, and empty input produces no rows.
    """
    schema = build_schema(
        ids=ArrayType(INT), **({"decoded": BinaryType()} if decode else {})
    )

    def encode_batch(texts: list[str]) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)} if decode else {"ids": ids}

    return map_texts(docs_df, encode_batch, schema, slab_bytes=replay_bytes)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column by applying `BytePairCodec.decode` to the `ids` column."""
    prepare_workers(encoded_df.sparkSession)

    @arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


class _PairIndex:
    """Inverted index from merge rank to the start positions of matching token pairs."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at `positions`, invalidating earlier entries for them."""
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(
            ranks != np.concatenate([[_NONE], ranks[:-1]])[: len(ranks)]
        )
        offsets = [*starts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), offsets, offsets[1:]):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._waiting, rank)
            self._postings[rank].append(positions[start:end])

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop each rank and its valid positions in ascending order. `put` is safe mid-iteration."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._postings.pop(rank))
            valid_positions = positions[self._rank_at[positions] == rank]
            if len(valid_positions):
                yield rank, np.sort(valid_positions)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaa"), starting from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
