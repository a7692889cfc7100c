"""Distributed connected components for graphs of any size.

Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
then contracts the graph. This removes a constant fraction of the nodes, so even a long chain
converges in a logarithmic number of progressively cheaper iterations. The algorithm is randomised
contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.skew import HotKeys, find_hot_keys_from_counts, salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node that is connected to another node.

    `input_edges` has `node` and `neighbour` columns. Large components contract into high-degree
    nodes, so each iteration computes node degrees and salts the joins on those hot keys.
    """
    iterations = []
    edges = _symmetrize_edges(input_edges)
    while not iterations or not edges.isEmpty():
        mapping = _find_min_neighbours(edges, seed=len(iterations))
        hot_keys = find_hot_keys_from_counts(mapping, ["node"], "degree")
        iterations.append((mapping.drop("degree"), hot_keys))
        edges = _symmetrize_edges(_contract_edges(edges, *iterations[-1]))

    labels, _ = iterations.pop()
    for mapping, hot_keys in reversed(iterations):
        joined = salted_join(
            mapping.toDF("member", "node"), labels, ["node"], "left", hot_keys
        )
        labels = joined.select("member", coalesce("component", "node")).toDF(
            *mapping.columns
        )
    return materialize_as_parquet(labels) if iterations else labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    symmetric_edges = edges.where(col("node") != col("neighbour")).select(
        inline(array(struct("node", "neighbour"), reverse_edge))
    )
    return materialize_as_parquet(symmetric_edges.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("node", "neighbour")
    ]
    min_hash_node = F.min(least(*ranked_endpoints))["id"]
    return materialize_as_parquet(
        edges.groupBy("node").agg(
            min_hash_node.alias("component"), count("*").alias("degree")
        )
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Map both endpoints of each edge to their components, reversing the edge after each join."""
    contracted = edges.where(col("node") < col("neighbour"))
    for _ in range(2):
        swapped = salted_join(contracted, mapping, ["node"], hot=hot_keys).select(
            "neighbour", "component"
        )
        contracted = swapped.toDF("node", "neighbour")
    return contracted
