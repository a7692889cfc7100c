import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted
from tests.llm.documents import EDGE_CASE_ROWS, sorted_rows
from tillhouse.llm import jobs, pigeonhole, simhash
from tillhouse.llm.hamming_search import find_spanning_edges


def reference_fingerprint(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return [(fingerprints[a], fingerprints[b]) for a, b in pair_indices]


def expected_groups(input_rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in input_rows]
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    min_doc_ids = {}
    for row, value in zip(input_rows, fingerprints):
        if row[0] is not None:
            min_doc_ids[components[value]] = min(
                row[0], min_doc_ids.get(components[value], row[0])
            )
    return [
        (row[0], value, min_doc_ids.get(components[value]))
        for row, value in zip(input_rows, fingerprints)
    ]


@settings(deadline=None, database=None)
@given(st.text("aAbÄİ \t\n\v\x1c\x85😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_job_matches_brute_force_comparison(spark, shop_data):
    table = pq.read_table(f"{shop_data}/documents.parquet", columns=["doc_id", "text"])
    expected = expected_groups(list(zip(*table.to_pydict().values())))
    actual = collect_sorted(jobs.near_duplicates(spark, shop_data))
    assert actual == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_handles_edge_case_rows(odd_docs):
    actual = collect_sorted(
        simhash.near_duplicate_groups(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    actual_unsigned = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ]
    assert sorted_rows(actual_unsigned) == sorted_rows(expected_groups(EDGE_CASE_ROWS))


def test_handles_empty_input(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize(
    "layout, distance, tile_size",
    [
        ((16,) * 4, 4, 16),
        ((24, 24, 16), 4, 64),
        ((32, 32), 4, 32),
        ((16,) * 4, 9, 4096),
    ],
)
def test_preserves_connectivity_with_skewed_buckets(
    spark, monkeypatch, layout, distance, tile_size
):
    monkeypatch.setattr(pigeonhole, "LAYOUTS", (layout,))
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ pigeonhole.mask_of(rng.sample(range(64), num_bits))

    random_fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    boundary_fingerprints = [
        flip_random_bits(value, distance + n % 2)
        for n, value in enumerate(random_fingerprints)
    ]
    clustered_fingerprints = [
        flip_random_bits(-1, rng.randint(0, 6)) for _ in range(500)
    ]
    fingerprints = sorted(
        {0, *random_fingerprints, *boundary_fingerprints, *clustered_fingerprints}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))

    edges = collect_sorted(find_spanning_edges(fingerprints_df, distance, tile_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_connects_clique_without_emitting_all_pairs(spark):
    fingerprints = list(map(pigeonhole.mask_of, combinations(range(64), 2)))
    edges = collect_sorted(
        find_spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
        )
    )
    assert len(set(reference_components(fingerprints, edges).values())) == 1 and len(
        edges
    ) < 10 * len(fingerprints)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 99), min_size=5, max_size=5), min_size=1, max_size=4
    )
)
def test_threshold_allocation_covers_distance_at_minimum_cost(costs):
    def total_cost(thresholds):
        return sum(
            partition_costs[t]
            for partition_costs, t in zip(costs, thresholds)
            if t >= 0
        )

    valid_allocations = [
        t for t in product(range(-1, 5), repeat=len(costs)) if sum(t) + len(t) == 5
    ]
    cost, thresholds = pigeonhole.allocate_thresholds(costs, 4)
    assert thresholds in valid_allocations and cost == total_cost(thresholds) == min(
        map(total_cost, valid_allocations)
    )


def test_groups_correlated_bits_into_one_unprobed_partition(spark):
    correlated_bits = list(range(3, 64, 4))
    mask = pigeonhole.mask_of(correlated_bits)
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 3000)
    values = np.where(values & 8, values | mask, values & ~mask)
    covariance = np.cov(pigeonhole.unpack_bits(values).T)
    assert (
        sorted(pigeonhole.group_correlated_bits(covariance, (16,) * 4)[0])
        == correlated_bits
    )

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    plan = pigeonhole.plan_partitions(fingerprints_df, len(values), 4)
    assert sorted(partition.threshold for partition in plan) == [0, 1, 1]
    assert not {bit for partition in plan for bit in partition.bits} & set(
        correlated_bits
    )
