import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows, collect_sorted
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    labels,
    generate_text,
)
from tillhouse.llm import jobs, quality
from tillhouse.llm.quality import TextStatistics


def reference_statistics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(re.search(word_pattern, line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def sample_text(seed: int) -> str:
    """Generate synthetic text. Every third seed yields one of three low-quality variants."""
    words = generate_text(seed).split()
    low_quality_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(f"{w} {w}" for w in words),
    ]
    return " ".join(words) if seed % 3 else low_quality_texts[seed // 3 % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, [(n, sample_text(n)) for n in range(600)])
    labels_df = labels(
        spark, {n: min(n % 3, 1) for n in range(600)} | {None: 0, 600: 1, 5: None}
    )
    return quality.train_quality_model(docs, labels_df)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["a ", "b ", "a b ", "\n", "\v", "é|", "\x85", "😀"]),
        max_size=60,
    )
)
def test_statistics_match_reference(fragments):
    assert quality.examine("".join(fragments))[0] == reference_statistics(
        "".join(fragments)
    )


def test_repetition_rule_fails_only_above_20_percent():
    def fails_rules(num_unique_words):
        filler = " ".join(map(str, range(num_unique_words)))
        return quality.examine(f"a b c d e {filler} a b c d e")[0].base_failed

    assert (fails_rules(40), fails_rules(39)) == (False, True)


def test_model_rejects_held_out_low_quality_text_and_is_calibrated(spark, model):
    docs = make_documents_df(spark, [(n, sample_text(n)) for n in range(900, 1200)])
    scored_rows = rows(quality.score_quality(docs, model), "doc_id")
    assert [row["kept"] for row in scored_rows] == [n % 3 > 0 for n in range(900, 1200)]
    assert not any(row["base_failed"] for row in scored_rows)
    assert sum(row["quality"] for row in scored_rows) == pytest.approx(200, abs=8)


def test_job_matches_reference_statistics_and_labels(spark, shop_data):
    results_by_id = {
        row["doc_id"]: row for row in rows(jobs.quality_verdicts(spark, shop_data))
    }
    for row in pq.read_table(f"{shop_data}/documents.parquet").to_pylist():
        actual_stats = tuple(
            map(results_by_id[row["doc_id"]].get, TextStatistics._fields)
        )
        assert actual_stats == reference_statistics(row["text"])
    label_rows = pq.read_table(f"{shop_data}/labels.parquet").to_pylist()
    rows_passing_rules = [
        row for row in label_rows if not results_by_id[row["doc_id"]]["base_failed"]
    ]
    assert (
        sum(
            results_by_id[row["doc_id"]]["kept"] != row["quality"]
            for row in rows_passing_rules
        )
        < len(rows_passing_rules) / 100
    )


def test_handles_edge_case_rows(odd_docs, model):
    scored_df = quality.score_quality(odd_docs, model)
    expected = [(row[0], *reference_statistics(row[1])) for row in EDGE_CASE_ROWS]
    assert sorted_rows(
        collect_sorted(scored_df.drop("kept", "quality"))
    ) == sorted_rows(expected)
    filtered_df = quality.drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    expected_retained = [(row[0], "clash") for row in expected if not row[-1]]
    assert sorted_rows(collect_sorted(filtered_df, "doc_id", "kept")) == sorted_rows(
        expected_retained
    )


@pytest.mark.parametrize("known", [{}, {5: 0, 7: 0}])
def test_falls_back_to_rules_without_both_label_classes(
    spark, odd_docs, no_docs, known
):
    model = quality.train_quality_model(odd_docs, labels(spark, known))
    assert list(model.judge(["too short", sample_text(0)])["kept"]) == [False, True]
    assert quality.score_quality(no_docs, model).collect() == []
