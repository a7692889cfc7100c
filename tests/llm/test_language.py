import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import rows, collect_sorted
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_document_table,
    make_documents_df,
    generate_text,
)
from tillhouse.llm import jobs, language
from tillhouse.llm.training import SampleBounds, softmax

LANGUAGE_SYLLABLES = {
    "aa": "ba de fi go".split(),
    "bb": "sch ä ung ei".split(),
    "cc": "на то ли за".split(),
}


def test_held_out_predictions_are_accurate_and_calibrated(spark, shop_data):
    table = pq.read_table(f"{shop_data}/documents.parquet").to_pydict()
    lang_by_id = dict(zip(table["doc_id"], table["lang"]))
    predictions = rows(jobs.language_predictions(spark, shop_data))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(lang_by_id)
    assert {r["doc_id"] for r in held_out} == {
        doc_id for doc_id in lang_by_id if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    accuracy = np.mean(
        [row["lang_pred"] == lang_by_id[row["doc_id"]] for row in held_out]
    )
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    def train_and_predict(name, make_held_out_row):
        input_rows = [
            (
                make_held_out_row(n)
                if zlib.crc32(b"%d" % n) % 4 == 2
                else (n, generate_text(n, 9, syllables), lang)
            )
            for n, (lang, syllables) in enumerate(list(LANGUAGE_SYLLABLES.items()) * 20)
        ]
        (tmp_path / name).mkdir()
        pq.write_table(
            make_document_table(input_rows), tmp_path / name / "documents.parquet"
        )
        return collect_sorted(
            jobs.language_predictions(spark, str(tmp_path / name)).where("NOT held_out")
        )

    assert train_and_predict(
        "a", lambda n: (n, generate_text(n), "zz")
    ) == train_and_predict("b", lambda n: (n, None))


def test_small_training_sample_includes_rare_language(spark, odd_docs):
    langs = ["aa"] * 1500 + ["bb"] * 490 + ["cc"] * 10
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n, 12, LANGUAGE_SYLLABLES[lang]), lang)
            for n, lang in enumerate(langs)
        ],
    )
    model = language.train_language_model(docs, SampleBounds(rows=45))
    texts = [
        generate_text("new", 12, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    assert list(model.predict([*texts, "12 + 3 😀"])["lang_pred"]) == [
        *LANGUAGE_SYLLABLES,
        "und",
    ]

    predictions = collect_sorted(language.identify_languages(odd_docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3)
    ]


def test_handles_empty_input(no_docs):
    model = language.train_language_model(no_docs)
    assert list(model.predict(["some text"])["lang_pred"]) == ["und"]
    assert language.identify_languages(no_docs, model).collect() == []


def test_idf_aggregates_across_partitions(spark):
    docs = make_documents_df(
        spark, [(n, "a" if n % 4 else "b") for n in range(99)]
    ).repartition(5)
    idf = language.inverse_document_frequencies(docs)
    expected = [1 + np.log(100 / (1 + count)) for count in (99, 74, 25, 0)]
    assert np.unique(idf) == pytest.approx(expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    one_hot_labels = rng.multinomial(1, softmax(logits)) > 0
    assert language.fit_temperature(3 * logits, one_hot_labels) == pytest.approx(
        3, rel=0.1
    )
