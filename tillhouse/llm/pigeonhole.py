"""Query planning for Hamming-distance search using the generalised pigeonhole principle.

Split the 64 bits into partitions and assign each a threshold of at least -1, such that
sum(threshold + 1) equals max_distance + 1. Any two fingerprints within the maximum distance are
then within the threshold of at least one partition. Every such plan finds all pairs; the cheapest
depends on the data distribution. See Qin et al., "GPH: similarity search in Hamming space", 2018.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tillhouse.llm.workers import prepare_workers

BITS = 64

# Partition widths to evaluate. Wider partitions need more probes but produce fewer candidates.
LAYOUTS = ((16, 16, 16, 16), (24, 24, 16), (32, 32))

# Cost of one key lookup relative to verifying one candidate.
PROBE_COST = 4

_HISTOGRAM_BITS = 8


@dataclass(frozen=True)
class BitPartition:
    """Bit positions in descending order of variance, and their Hamming distance threshold."""

    bits: tuple[int, ...]
    threshold: int


def plan_partitions(
    fingerprints_df: DataFrame, count: int, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions for searching the `count` distinct values of `fingerprint`.

    Statistics are computed over all fingerprints, and their size is independent of the input.
    """
    covariance = _bit_covariance(fingerprints_df, count)
    layouts = [group_correlated_bits(covariance, widths) for widths in LAYOUTS]
    masks = {
        mask for layout in layouts for bits in layout for mask in _histogram_masks(bits)
    }
    distributions = _distance_distributions(fingerprints_df, sorted(masks))

    def estimate_costs(bits: Sequence[int]) -> list[float]:
        """Estimate the cost per fingerprint of each threshold from 0, assuming independent masks."""
        probabilities = reduce(
            np.convolve, (distributions[mask] for mask in _histogram_masks(bits))
        )
        probes = [math.comb(len(bits), distance) for distance in range(len(bits) + 1)]
        return np.cumsum(
            count * probabilities + PROBE_COST * np.array(probes, float)
        ).tolist()

    plans = [
        (*allocate_thresholds(list(map(estimate_costs, layout)), max_distance), layout)
        for layout in layouts
    ]
    _, thresholds, best_layout = min(plans)
    return [
        BitPartition(
            tuple(sorted(bits, key=lambda bit: -covariance[bit, bit])), threshold
        )
        for bits, threshold in zip(best_layout, thresholds)
        if threshold >= 0
    ]


def group_correlated_bits(
    covariance: np.ndarray, widths: Sequence[int]
) -> list[list[int]]:
    """Build each partition greedily from the most correlated unassigned bits."""
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in widths:
        group = []
        while len(group) < width:
            scores = (
                correlation[group].sum(axis=0)
                if group
                else correlation[unassigned].max(axis=0)
            )
            group.append(unassigned.pop(int(np.argmax(scores[unassigned]))))
        groups.append(group)
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, using dynamic programming over partitions.

    `costs[p][t]` is the cost of threshold t in partition p. A threshold of -1 has zero cost.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        options = defaultdict(list)
        for allocated, (total, thresholds) in best.items():
            for units, cost in enumerate(
                [0.0, *partition_costs][: max_distance + 2 - allocated]
            ):
                options[allocated + units].append(
                    (total + cost, (*thresholds, units - 1))
                )
        best = {allocated: min(choices) for allocated, choices in options.items()}
    return best[max_distance + 1]


def mask_of(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    octets = values.astype("<u8").view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(-1, BITS)


def _histogram_masks(bits: Sequence[int]) -> list[int]:
    return [
        mask_of(bits[i : i + _HISTOGRAM_BITS])
        for i in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _bit_covariance(fingerprints_df: DataFrame, count: int) -> np.ndarray:
    prepare_workers(fingerprints_df.sparkSession)
    partial_counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        _count_bit_pairs, "pair long, both long"
    )
    joint_probs = np.zeros((BITS, BITS))
    for pair, pair_count in partial_counts_df.groupBy("pair").sum("both").collect():
        joint_probs.flat[pair] = joint_probs.T.flat[pair] = pair_count / count
    return joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))


def _count_bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        pair_counts += (bits.T @ bits).astype(np.int64)
    pairs = np.flatnonzero(np.triu(pair_counts))
    yield pa.record_batch({"pair": pairs, "both": pair_counts.flat[pairs]})


def _distance_distributions(
    fingerprints_df: DataFrame, masks: list[int]
) -> dict[int, np.ndarray]:
    """Return the distribution of pairwise Hamming distances between fingerprints for each mask."""
    histograms = defaultdict(list)
    exploded_df = fingerprints_df.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    )
    masked_value = col("fingerprint").bitwiseAND(col("mask"))
    for mask, *entry in exploded_df.groupBy("mask", masked_value).count().collect():
        histograms[mask].append(entry)
    distributions = {}
    for mask in masks:
        values, counts = np.array(histograms[mask], np.int64).reshape(-1, 2).T
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        probabilities = counts / counts.sum()
        weights = np.outer(probabilities, probabilities).ravel()
        distributions[mask] = np.bincount(
            distances.ravel(), weights, _HISTOGRAM_BITS + 1
        )
    return distributions
