"""Hamming-distance similarity search over 64-bit fingerprints: route, probe and verify.

A subset of each planned bit partition's bits forms a bucket key (`cell`). Each fingerprint is
indexed in its own cell and sent as a query to every cell within the partition's threshold, with
the remaining distance budget as its `slack`. The query probes that cell's index on the partition's
other bits, and each candidate is verified on all 64 bits. Oversized cells are split into tiles to
bound each task's input. A tile returns only a spanning forest of its matches, which avoids
emitting every pair in a group.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.pigeonhole import BitPartition, mask_of, plan_partitions
from tillhouse.llm.workers import lengths_to_offsets
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.skew import (
    MAX_BROADCAST_KEYS,
    find_hot_keys_from_counts,
    salted_join,
)

# Approximate limit on indexed fingerprints per tile. Cells are sized to average a quarter of this.
TILE_SIZE = 4096

_PROBES_PER_INDEXED = 8
_STEP_SIZE = 2**19
_INDEXED = -1
_CELL = ["partition", "cell"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (`node`, `neighbour`) edges between distinct values of the `fingerprint` column.

    The edges have the same connected components as the graph of all pairs within Hamming distance
    `max_distance`. `fingerprints` is scanned several times, so materialize it first.
    """
    count = fingerprints.count()
    partitions = plan_partitions(fingerprints, count, max_distance)
    cell_bits = (4 * count // tile_size).bit_length()
    probe_bits = [partition.bits[cell_bits:] for partition in partitions]

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_forest(
            tile, probe_bits[tile["partition"][0].as_py()], max_distance
        )

    tiles = _assign_tiles(
        _route_to_cells(fingerprints, partitions, cell_bits), tile_size
    )
    return tiles.groupBy(*_CELL, "tile").applyInArrow(
        find_tile_edges, "node long, neighbour long"
    )


def _route_to_cells(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], cell_bits: int
) -> DataFrame:
    """Emit one row per fingerprint for each cell that it is indexed in or queries."""
    routes = []
    for partition_id, partition in enumerate(partitions):
        bits = partition.bits[:cell_bits]
        routes.append((partition_id, mask_of(bits), 0, _INDEXED))
        for distance in range(partition.threshold + 1):
            slack = partition.threshold - distance
            routes += [
                (partition_id, mask_of(bits), flip, slack)
                for flip in _bit_flip_masks(bits, distance)
            ]
    route_array = arrays_zip(*(lit(list(column)) for column in zip(*routes)))
    exploded = fingerprints.select(
        "fingerprint", inline(route_array).alias("partition", "mask", "flip", "slack")
    )
    index_cell = col("fingerprint").bitwiseAND(col("mask"))
    # Edges are undirected, so only query from the higher cell to the lower one.
    return (
        exploded.withColumn("cell", index_cell.bitwiseXOR(col("flip")))
        .where(col("cell") <= index_cell)
        .select(*_CELL, "fingerprint", "slack")
    )


def _assign_tiles(routed: DataFrame, tile_size: int) -> DataFrame:
    """Add `tile`, splitting oversized cells into one tile per (index block, query block) pair."""
    is_indexed = col("slack") == _INDEXED
    capacities = {
        "rows": (is_indexed, 1),
        "columns": (~is_indexed, _PROBES_PER_INDEXED),
    }
    block_counts = [
        (floor(count_if(condition) / (multiplier * tile_size)) + 1).alias(name)
        for name, (condition, multiplier) in capacities.items()
    ]
    cell_stats = routed.groupBy(*_CELL).agg(*block_counts, F.count("*").alias("count"))
    oversized = materialize_as_parquet(
        cell_stats.where(col("rows") * col("columns") > 1)
    )
    if oversized.count() <= MAX_BROADCAST_KEYS:
        joined = routed.join(broadcast(oversized), _CELL, "left")
    else:
        joined = salted_join(
            routed,
            oversized,
            _CELL,
            "left",
            find_hot_keys_from_counts(oversized, _CELL),
        )

    grid_rows, grid_cols = (coalesce(name, lit(1)) for name in capacities)
    hash_to_block = partial(pmod, xxhash64("fingerprint"))
    other_block = explode(
        sequence(lit(0), when(is_indexed, grid_cols).otherwise(grid_rows) - 1)
    )
    tile = when(
        is_indexed, hash_to_block(grid_rows) * grid_cols + col("other")
    ).otherwise(col("other") * grid_cols + hash_to_block(grid_cols))
    return joined.withColumn("other", other_block).select(
        *routed.columns, tile.alias("tile")
    )


def _spanning_forest(
    tile: pa.Table, bits: tuple[int, ...], max_distance: int
) -> pa.Table:
    fingerprints, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(fingerprints))
    for queries, indexed in _iter_candidate_pairs(
        fingerprints, nodes, tile["slack"].to_numpy(), bits
    ):
        distances = np.bitwise_count(
            (fingerprints[queries] ^ fingerprints[indexed]).view(np.uint64)
        )
        _union_components(
            roots,
            queries[distances <= max_distance],
            indexed[distances <= max_distance],
        )
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[has_parent], "neighbour": fingerprints[roots[has_parent]]}
    )


def _iter_candidate_pairs(
    fingerprints: np.ndarray,
    nodes: np.ndarray,
    slack: np.ndarray,
    bits: tuple[int, ...],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, indexed) node pairs within the query's slack on `bits`."""
    keys = fingerprints & mask_of(bits)
    indexed = nodes[slack == _INDEXED]
    indexed = indexed[np.argsort(keys[indexed])]
    sorted_keys = keys[indexed]
    for distance in range(min(slack.max(), len(bits)) + 1):
        flip_masks = np.array(_bit_flip_masks(bits, distance), np.int64)
        eligible = nodes[slack >= distance]
        for queries in np.array_split(
            eligible, len(eligible) * len(flip_masks) // _STEP_SIZE + 1
        ):
            probes = (keys[queries, None] ^ flip_masks).ravel()
            starts = np.searchsorted(sorted_keys, probes)
            counts = np.searchsorted(sorted_keys, probes, side="right") - starts
            hits = np.flatnonzero(counts)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts[hits]) // _STEP_SIZE)) + 1
            )
            for batch in np.split(hits, split_points):
                offsets = lengths_to_offsets(counts[batch])
                positions = np.arange(offsets[-1]) + np.repeat(
                    starts[batch] - offsets[:-1], counts[batch]
                )
                yield np.repeat(
                    queries[batch // len(flip_masks)], counts[batch]
                ), indexed[positions]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each (`left`, `right`) edge in place using union-find.

    `roots` must be fully path-compressed on entry, and is again on return.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


@cache
def _bit_flip_masks(bits: tuple[int, ...], distance: int) -> list[int]:
    return [mask_of(flipped_bits) for flipped_bits in combinations(bits, distance)]
