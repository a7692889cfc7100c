"""Hashed n-gram text features and sparse linear models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.workers import lengths_to_offsets

# (column indices, values)
SparseVector = tuple[np.ndarray, np.ndarray]

EMPTY_VECTOR: SparseVector = (np.empty(0, np.int32), np.empty(0, np.float32))

# Fibonacci hashing multiplier (about 2^32 / golden ratio). Mixes all input bits into the high bits.
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_STEP = 2**19


def character_grams(text: str, longest: int, bits: int) -> SparseVector:
    """Count character n-grams of length 1 to `longest`, hashed into 2^`bits` buckets."""
    if len(text) <= _CHARACTERS_PER_STEP:
        return count_hash_buckets(
            _character_ngram_hashes(text, longest, len(text)), bits
        )
    counts = np.zeros(2**bits, np.float32)
    for start in range(0, len(text), _CHARACTERS_PER_STEP):
        chunk = text[start : start + _CHARACTERS_PER_STEP + longest - 1]
        columns, chunk_counts = count_hash_buckets(
            _character_ngram_hashes(chunk, longest, _CHARACTERS_PER_STEP), bits
        )
        counts[columns] += chunk_counts
    columns = np.flatnonzero(counts).astype(np.int32)
    return columns, counts[columns]


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 32-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).astype(
        np.uint32
    )


def count_hash_buckets(hashes: np.ndarray, bits: int) -> SparseVector:
    """Bucket 32-bit hashes by their top `bits` bits and return the count per bucket."""
    columns, counts = np.unique(hashes >> np.uint32(32 - bits), return_counts=True)
    return columns.astype(np.int32), counts.astype(np.float32)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format: row r is `offsets[r]:offsets[r + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: Iterable[SparseVector]) -> "SparseRows":
        columns, values = zip(EMPTY_VECTOR, *vectors)
        offsets = lengths_to_offsets([len(row_columns) for row_columns in columns[1:]])
        return cls(offsets, np.concatenate(columns), np.concatenate(values))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "SparseRows":
        start, stop, _ = rows.indices(len(self))
        entries = slice(self.offsets[start], self.offsets[stop])
        offsets = self.offsets[start : stop + 1] - entries.start
        return SparseRows(offsets, self.columns[entries], self.values[entries])

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def weighted_sums(
        self, weights: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Sum `values * weights[output, weight_indices]` for each row and output."""
        sums = np.zeros((len(self), len(weights)))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        for output, coefs in enumerate(weights):
            sums[nonempty_rows, output] = np.add.reduceat(
                coefs[weight_indices] * self.values, self.offsets[nonempty_rows]
            )
        return sums


@dataclass(frozen=True)
class SparseWeights:
    """Sparse linear model weights over 2^`bits` features.

    `weights[output, n]` is the weight of feature `columns[n]`. All other features have weight 0.
    """

    bits: int
    columns: np.ndarray
    weights: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the dot product of each row with each output's weights."""
        weight_indices, weights = self._lookup
        return rows.weighted_sums(weights, weight_indices[rows.columns])

    @cached_property
    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        weight_indices = np.zeros(2**self.bits, np.int32)
        weight_indices[self.columns] = np.arange(1, len(self.columns) + 1)
        return weight_indices, np.pad(self.weights, ((0, 0), (1, 0)))

    def __reduce__(self):
        """Pickle without the large cached lookup table, which tasks rebuild locally."""
        return SparseWeights, (self.bits, self.columns, self.weights)


def _character_ngram_hashes(text: str, longest: int, num_starts: int) -> np.ndarray:
    """Return rolling hashes of the n-grams that start in the first `num_starts` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes_by_length = [(code_points + np.uint32(1)) * _MULTIPLIER]
    for length in range(1, longest):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + code_points[length:]) * _MULTIPLIER
        )
    return np.concatenate([hashes[:num_starts] for hashes in hashes_by_length])
