import math
from collections import Counter

import pytest

from tests.builders import get_physical_plan, rows, collect_sorted
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, sorted_rows
from tillhouse.llm import mixing
from tillhouse.llm.mixing import MixTargets, choose_exponent, mix_sources

SOURCES = ["web"] * 12 + ["books"] * 5 + ["code"] * 2 + [None]
ROWS = [(n, "word " * (n % 29), None, SOURCES[n % 20]) for n in range(4000)]
SIZES = {100_000: 1, 20_000: 2, 5_000: 3}


def expected_weights(exponent, sizes):
    powers = [size**exponent for size in sizes]
    return [power / sum(powers) for power in powers]


def test_bisection_reaches_target_entropy_unless_capped_by_max_epochs():
    sizes = list(Counter(SIZES).elements())
    weights = expected_weights(
        choose_exponent(SIZES, MixTargets(0.95, max_epochs=99)), sizes
    )
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.95 * math.log(6))
    weights = expected_weights(
        choose_exponent(SIZES, MixTargets(0.95, max_epochs=1.5)), sizes
    )
    assert weights[-1] * sum(sizes) / sizes[-1] == pytest.approx(1.5)


def test_choose_exponent_handles_boundary_targets():
    assert choose_exponent(SIZES, MixTargets(entropy=0.1)) == 1
    assert choose_exponent({7: 1}, MixTargets()) == 1
    assert choose_exponent(SIZES, MixTargets(1, max_epochs=99)) == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="cannot fill"):
        choose_exponent(SIZES, MixTargets(max_epochs=2, budget=10**6))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fills_each_source_quota_from_permuted_blocks(spark, monkeypatch):
    targets = MixTargets(entropy=0.95, max_epochs=4, budget=70_000, block_tokens=300)
    mixed_df = mix_sources(make_documents_df(spark, ROWS), targets)
    sampled_rows = rows(mixed_df, "position")
    source_tokens = Counter()
    sampled_tokens = Counter()
    first_half_tokens = Counter()
    for _, text, _, source in ROWS:
        source_tokens[source] += len(text.split()) + 1
    for row in sampled_rows:
        sampled_tokens[row["source"]] += row["n_tokens"]
        first_half_tokens[row["source"]] += row["n_tokens"] * (row["position"] < 0.5)

    exponent = choose_exponent(Counter(source_tokens.values()), targets)
    sample_counts = Counter(row["doc_id"] for row in sampled_rows)
    for source, weight in zip(
        source_tokens, expected_weights(exponent, source_tokens.values())
    ):
        assert 0 <= round(weight * targets.budget) - sampled_tokens[source] < 29
        assert first_half_tokens[source] / sampled_tokens[source] == pytest.approx(
            0.5, abs=0.06
        )
        epochs = sampled_tokens[source] // source_tokens[source]
        assert {sample_counts[row[0]] for row in ROWS if row[3] == source} == {
            epochs,
            epochs + 1,
        }
    first_epoch_ids, second_epoch_ids = (
        [
            row["doc_id"]
            for row in sampled_rows
            if (row["source"], row["epoch"]) == (None, epoch)
        ]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "InArrow", "hashpartitioning")
    )

    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    reordered_df = make_documents_df(spark, ROWS[::-1]).repartition(5)
    assert collect_sorted(mix_sources(reordered_df, targets)) == collect_sorted(
        mixed_df
    )


def test_proportional_mixing_samples_each_edge_case_row_once(odd_docs):
    mixed_df = mix_sources(odd_docs, MixTargets(entropy=0), keep=odd_docs.columns)
    assert sorted_rows(
        collect_sorted(mixed_df, "doc_id", "text", "lang", "source")
    ) == sorted_rows(EDGE_CASE_ROWS)
    assert set(collect_sorted(mixed_df, "epoch", "draw")) == {(0, "clash")}


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs).collect() == []
