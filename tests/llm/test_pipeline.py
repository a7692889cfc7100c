import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import rows
from tests.llm.documents import EDGE_CASE_ROWS
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import expected_groups
from tillhouse.llm.corpus import DOCUMENT_COLUMNS

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, shop_data, monkeypatch):
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            stage_inputs.append(
                [row["doc_id"] for row in rows(docs.select("doc_id"), "doc_id")]
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_input(stage)) for name, stage in STAGES.items()]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_rows = rows(corpus_pipeline.run(spark, shop_data), "doc_id")
    raw_ids, filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = stage_inputs
    table = pq.read_table(f"{shop_data}/documents.parquet").to_pydict()
    text_by_id = dict(zip(table["doc_id"], table["text"]))

    clean_ids = {
        doc_id
        for doc_id in raw_ids
        if (stats := reference_statistics(text_by_id[doc_id]))
        and not stats[-1]
        and not stats[2]
    }
    assert (
        raw_ids == sorted(text_by_id)
        and clean_ids <= set(filtered_ids)
        and len(filtered_ids) < 1.01 * len(clean_ids)
    )
    assert (
        exact_deduped_ids
        == sorted({text_by_id[doc_id]: doc_id for doc_id in filtered_ids}.values())
        != filtered_ids
    )
    groups = expected_groups(
        [(doc_id, text_by_id[doc_id]) for doc_id in exact_deduped_ids]
    )
    assert (
        near_deduped_ids
        == sorted({component_id for *_, component_id in groups})
        != exact_deduped_ids
    )
    assert (
        set(mixed_ids) < set(near_deduped_ids) and max(Counter(mixed_ids).values()) == 2
    )
    assert [(row["doc_id"], row["decoded_sha256"]) for row in encoded_rows] == [
        (doc_id, hashlib.sha256(text_by_id[doc_id].encode()).hexdigest())
        for doc_id in mixed_ids
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("exact_dedup", [-9, 2, 3, 4, 6, 7, 8, 8, 11, 2**63 - 1, None]),
        ("simhash_near_dedup", [-9, 1, 4, 5, 7, 8, 8, 11, 2**63 - 1, None]),
        ("byte_bpe", [-9, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 11, 2**63 - 1, None, None]),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, odd_docs, shop_data, name, kept):
    actual_df = STAGES[name](spark, odd_docs, shop_data)
    assert [row["doc_id"] for row in rows(actual_df, "doc_id")] == kept


@pytest.mark.parametrize("name", ["quality_rules", "source_mixing"])
def test_stage_does_not_modify_retained_edge_case_rows(
    spark, odd_docs, shop_data, name
):
    actual = rows(STAGES[name](spark, odd_docs, shop_data))
    assert actual and all(tuple(row) == DOCUMENT_COLUMNS for row in actual)
    assert {tuple(row.values())[:4] for row in actual} <= set(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", STAGES)
def test_handles_empty_input(spark, no_docs, shop_data, name):
    assert STAGES[name](spark, no_docs, shop_data).collect() == []
