"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.builders import rows, collect_sorted
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, labels, generate_text
from tillhouse.llm import toxicity
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.features import SparseRows
from tillhouse.llm.training import Sample

INSULTS = {0: [""], 1: ["daft", "silly"], 2: ["nitwit", "oaf"], 5: ["vermin", "wretch"]}
GRADES = list(INSULTS)


def make_graded_text(doc_id: int) -> str:
    insult = random.Random(doc_id).choice(INSULTS[GRADES[doc_id % 4]])
    return (
        f"{generate_text(doc_id, 20)} «{insult.title()}!» {generate_text(-doc_id, 20)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(spark, [(n, make_graded_text(n)) for n in range(800)])
    return toxicity.train_severity_model(
        docs_df, labels(spark, dict(enumerate(GRADES * 200)))
    )


def test_ordinal_model_predicts_held_out_grades(spark, model):
    docs_df = make_documents_df(
        spark, [(n, make_graded_text(n)) for n in range(1000, 1200)]
    )
    actual = rows(toxicity.score_toxicity(docs_df, model), "doc_id")
    assert len(model.weights.weights) == 1 and all(np.diff(model.thresholds) > 0)
    assert [row["grade"] for row in actual] == GRADES * 50
    assert [row["toxic"] for row in actual] == [False, True, True, True] * 50
    assert [row["expected_severity"] for row in actual] == pytest.approx(
        GRADES * 50, abs=0.5
    )


def test_detects_insult_in_long_benign_text(model):
    padding = generate_text("long", 5000)
    assert list(model.predict([padding, f"{padding} vermin"])["toxic"]) == [False, True]


def test_detects_unseen_variant_of_short_insult():
    variants = ["", "", "", "dolt", "dolts", "doltish"]
    texts = [f"{generate_text(n, 20)} {variants[n % 6]}" for n in range(600)]
    features = SparseRows.of(map(toxicity.word_presence, texts))
    model = toxicity.fit_severity_model(Sample(features, np.arange(600) % 6 // 3))
    assert list(model.predict(["such doltery", "such dolphins"])["toxic"]) == [
        True,
        False,
    ]


def test_precision_and_recall_on_held_out_documents(spark, large_shop_data):
    docs_df = read_documents(spark, large_shop_data)
    labels_df = read_labels(spark, large_shop_data, "toxic")
    model = toxicity.train_severity_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    scores_df = toxicity.score_toxicity(docs_df.where("doc_id % 4 = 0"), model)
    flagged, toxic = np.array(
        collect_sorted(scores_df.join(labels_df, "doc_id"), "toxic", "label"), bool
    ).T
    assert toxic[flagged].mean() > 0.95 and flagged[toxic].mean() > 0.8


def test_edge_case_rows_are_not_flagged(odd_docs, model):
    actual = collect_sorted(toxicity.score_toxicity(odd_docs, model))
    assert [row[-1] for row in actual] == [False] * len(EDGE_CASE_ROWS)
    assert actual[1:4] == [(n, 0, 0, 0, False) for n in (1, 2, 3)]


@pytest.mark.parametrize("known, grade", [({}, 0), ({5: 3, 7: 3, 8: None}, 3)])
def test_trains_with_fewer_than_two_grades(spark, odd_docs, no_docs, known, grade):
    model = toxicity.train_severity_model(odd_docs, labels(spark, known))
    assert list(model.predict(["any text"])["expected_severity"]) == [grade]
    assert toxicity.score_toxicity(no_docs, model).collect() == []
