from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.builders import collect_sorted
from tests.llm.documents import make_documents_df, labels, generate_text
from tillhouse.llm import features
from tillhouse.llm.features import SparseRows, character_grams
from tillhouse.llm.training import Ftrl, SampleBounds, labelled_sample, sigmoid
from tillhouse.llm.workers import map_texts, iter_chunks
from tillhouse.schemas import STRING, build_schema


def test_sample_respects_bounds_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n)) for n in [*range(200), *[7] * 100]]
    )
    labels_df = labels(spark, {n: n for n in range(200)})
    sample = partial(
        labelled_sample, featurize=partial(character_grams, longest=2, bits=16)
    )
    row_limited = sample(docs_df, labels_df, bounds=SampleBounds(rows=50))
    entry_limited = sample(
        docs_df.repartition(7), labels_df, bounds=SampleBounds(rows=50, entries=2000)
    )
    assert len(set(row_limited.labels)) == len(row_limited.rows) == 50
    assert 1800 < len(entry_limited.rows.columns) <= 2000
    assert list(entry_limited.labels) == list(
        row_limited.labels[: len(entry_limited.labels)]
    )


def test_l1_penalty_zeroes_most_noise_weights():
    present = np.random.default_rng(0).random((2000, 50)) < 0.3
    present[:, 1] = ~present[:, 0]
    rows = SparseRows.of((np.flatnonzero(row), np.ones(row.sum())) for row in present)
    model = Ftrl(rate=1, l1=20, l2=1, epochs=3).fit(
        rows, 6, 1, lambda margins, indices: sigmoid(margins) - present[indices, :1]
    )
    assert list(model.columns[:2]) == [0, 1] and len(model.columns[2:]) < 48 / 10
    assert np.array_equal(model.margins(rows) > 0, present[:, :1])


def test_character_ngrams_are_independent_of_chunk_size(monkeypatch):
    expected = character_grams(generate_text(1), 3, 12)
    monkeypatch.setattr(features, "_CHARACTERS_PER_STEP", 7)
    assert np.array_equal(character_grams(generate_text(1), 3, 12), expected)


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = [b"x" * size for size in (0, 300, 5000, 0, 0, 400, 400, 400, 10)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 1000)]
    assert chunks == [texts[:3], texts[3:7], texts[7:]]


def test_map_texts_handles_invalid_utf8_and_task_retries(spark):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")
        return {"seen": texts}

    # The invalid UTF-8 bytes are synthetic test data.
    docs_df = (
        spark.range(2).toDF("doc_id").withColumn("text", lit(b"a\xff").cast(STRING))
    )
    result_df = map_texts(docs_df, fail_on_first_attempt, build_schema(seen=STRING))
    assert collect_sorted(result_df) == [(0, "a�"), (1, "a�")]
