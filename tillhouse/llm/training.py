"""Train sparse linear classifiers on a bounded sample of labelled documents."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from tillhouse.llm.features import SparseRows, SparseVector, SparseWeights
from tillhouse.llm.workers import map_texts
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.versions import get_top_n_by_key
from tillhouse.schemas import INT, build_schema

# Fraction of the sample held out from training for probability calibration.
CALIBRATION_FRACTION = 0.2

_VECTOR_SCHEMA = build_schema(columns=ArrayType(INT), values=ArrayType(FloatType()))


@dataclass(frozen=True)
class SampleBounds:
    """Limits on a training sample: labelled `rows` and total feature `entries` (8 bytes each).

    Rows are sampled by a hash of `seed`, id and label. Texts are never truncated.
    """

    rows: int
    entries: int = 4_000_000
    seed: int = 0


@dataclass(frozen=True)
class Sample:
    """Document features and labels, in random order."""

    rows: SparseRows
    labels: np.ndarray

    def split(self) -> tuple["Sample", "Sample"]:
        """Split the sample into training and calibration sets."""
        train_size = len(self.labels) - int(CALIBRATION_FRACTION * len(self.labels))
        train_sample = Sample(self.rows[:train_size], self.labels[:train_size])
        return train_sample, Sample(self.rows[train_size:], self.labels[train_size:])


def sample_rows(
    df: DataFrame, limit: int, seed: int, balanced: bool = False
) -> DataFrame:
    """Sample up to `limit` rows by content hash, equally from each `label` if `balanced`.

    A row's priority approximates its rank in a random ordering of its label, or of all rows.
    Rows ranked well past the limit are filtered out first, so the final sort is small at any scale.
    """
    columns = df.columns
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53
    if balanced:
        label_counts = (
            df.groupBy("label").count().orderBy("count", "label").limit(limit)
        )
        df = df.join(broadcast(label_counts), "label")
        priority = uniform_hash * col("count")
    else:
        priority = uniform_hash * df.count()
    return (
        df.where(priority < 2 * limit).orderBy(priority).limit(limit).select(*columns)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[str], SparseVector],
    bounds: SampleBounds,
    balanced: bool = False,
) -> Sample:
    """Sample documents that have a `label` in `labels`, computing features on the executors.

    Null ids, null labels and texts without features are dropped, and rows are deduplicated by id.
    `balanced` samples each label equally, up to its available rows, so rare labels are represented.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = sample_rows(valid_labels, bounds.rows, bounds.seed, balanced)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = get_top_n_by_key(
        labelled_docs, ["doc_id"], ["label", xxhash64("text")], 1
    )

    def featurize_batch(texts: list[str]) -> dict[str, pa.Array]:
        rows = SparseRows.of(map(featurize, texts))
        return {
            n: pa.ListArray.from_arrays(rows.offsets, getattr(rows, n))
            for n in _VECTOR_SCHEMA.names
        }

    sort_key = xxhash64("doc_id", lit(bounds.seed)).alias("place")
    features = materialize_as_parquet(
        map_texts(deduplicated, featurize_batch, _VECTOR_SCHEMA, ("doc_id", "label"))
        .select(
            sort_key, "label", *_VECTOR_SCHEMA.names, size("columns").alias("entries")
        )
        .where(col("entries") > 0)
    )
    remaining_entries = bounds.entries
    for sort_value, num_entries in sorted(
        features.select("place", "entries").collect()
    ):
        if (remaining_entries := remaining_entries - num_entries) < 0:
            features = features.where(col("place") < sort_value)
            break
    table = features.toArrow().sort_by("place")
    columns, values = (table[name].combine_chunks() for name in _VECTOR_SCHEMA.names)
    csr_arrays = (
        array.to_numpy() for array in (columns.offsets, columns.values, values.values)
    )
    return Sample(SparseRows(*csr_arrays), np.array(table["label"].to_pylist()))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and an elastic-net penalty.

    See McMahan et al., "Ad click prediction: a view from the trenches", 2013.
    """

    rate: float
    l1: float
    l2: float
    epochs: int
    smoothing: float = 1.0
    batch_rows: int = 32
    least_steps: int = 100
    least_weight: float = -np.inf

    def fit(
        self,
        rows: SparseRows,
        bits: int,
        num_outputs: int,
        loss_gradient: Callable[[np.ndarray, slice], np.ndarray],
    ) -> SparseWeights:
        """Minimise a loss, given its `loss_gradient` with respect to a mini-batch's margins."""
        columns = np.unique(rows.columns, return_counts=True)[0]
        z, grad_sq_sum = np.zeros((2, num_outputs, len(columns)))
        batches = []
        for start in range(0, len(rows), self.batch_rows):
            batch_slice = slice(start, start + self.batch_rows)
            batch_columns, local_indices = np.unique(
                rows[batch_slice].columns, return_inverse=True
            )
            active_indices = np.searchsorted(columns, batch_columns)
            batches.append(
                (
                    batch_slice,
                    active_indices.astype(np.int32),
                    local_indices.astype(np.int32),
                )
            )

        num_steps = max(self.epochs * len(batches), self.least_steps)
        for batch_slice, active_indices, local_indices in islice(
            cycle(batches), num_steps
        ):
            batch, old_sq_sum = rows[batch_slice], grad_sq_sum[:, active_indices]
            weights = self._weights(z[:, active_indices], old_sq_sum)
            margin_grads = loss_gradient(
                batch.weighted_sums(weights, local_indices), batch_slice
            )
            gradient = np.array(
                [
                    np.bincount(local_indices, batch.values * batch.per_entry(grad))
                    for grad in margin_grads.T
                ]
            )
            new_sq_sum = grad_sq_sum[:, active_indices] = old_sq_sum + gradient**2
            z[:, active_indices] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
            )

        weights = self._weights(z, grad_sq_sum)
        is_nonzero = weights.any(axis=0)
        return SparseWeights(
            bits, columns[is_nonzero], weights[:, is_nonzero].astype(np.float32)
        )

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        weights = -soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )
        return np.maximum(weights, self.least_weight)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert each row of margins to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)
