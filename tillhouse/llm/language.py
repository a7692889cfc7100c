"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are fitted on a bounded
sample with follow-the-regularised-leader (FTRL), whose elastic-net penalty keeps them sparse.
Probabilities are then calibrated by temperature scaling on held-out rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tillhouse.llm.corpus import text_bytes
from tillhouse.llm.features import (
    EMPTY_VECTOR,
    SparseRows,
    SparseVector,
    SparseWeights,
    character_grams,
)
from tillhouse.llm.training import Ftrl, Sample, SampleBounds, labelled_sample, softmax
from tillhouse.llm.workers import map_texts, prepare_workers, iter_chunks, decode_texts
from tillhouse.schemas import STRING, build_schema

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
SAMPLE_BOUNDS = SampleBounds(rows=8_000)
OPTIMISER = Ftrl(rate=1.0, l1=0.01, l2=0.01, epochs=4)

PREDICTION_SCHEMA = build_schema(lang_pred=STRING, score=DoubleType())

_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier: class labels, IDF vector, weights and softmax temperature."""

    languages: np.ndarray
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Predict each text's language, returning the columns of `PREDICTION_SCHEMA`."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(self.languages):
            features = SparseRows.of(tf_idf(self.idf, text) for text in texts)
            probabilities = softmax(self.weights.margins(features) / self.temperature)
            has_features = np.diff(features.offsets) > 0
            labels[has_features] = self.languages[
                probabilities[has_features].argmax(axis=1)
            ]
            scores[has_features] = probabilities[has_features].max(axis=1)
        return {"lang_pred": labels, "score": scores}


def train_language_model(
    docs: DataFrame, bounds: SampleBounds = SAMPLE_BOUNDS
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang`.

    The training sample is limited by `bounds` and balanced across languages.
    """
    labelled = docs.where(col("lang").isNotNull())
    idf = inverse_document_frequencies(labelled)
    labels = labelled.select("doc_id", col("lang").alias("label"))
    sample = labelled_sample(
        labelled, labels, partial(tf_idf, idf), bounds, balanced=True
    )
    return fit_language_model(sample, idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its calibrated probability `score`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model
    had no training data. Ties are broken alphabetically. Long texts are not truncated, and
    duplicate rows and null ids are scored normally. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    return map_texts(docs, model.predict, PREDICTION_SCHEMA)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature.

    Each task emits at most one count per feature, regardless of its input size.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_document_frequencies, "gram long, n long")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(2**FEATURE_BITS + 1)
    frequencies[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def tf_idf(idf: np.ndarray, text: str) -> SparseVector:
    """Return the L2-normalised TF-IDF vector of `text`, using sublinear term frequencies."""
    columns, counts = _extract_ngrams(text)
    values = (1 + np.log(counts)) * idf[columns]
    return columns, values / np.sqrt(np.square(values).sum())


def fit_language_model(
    sample: Sample, idf: np.ndarray, optimiser: Ftrl = OPTIMISER
) -> LanguageModel:
    """Minimise cross-entropy on the training split, then calibrate on the held-out split."""
    languages = np.unique(sample.labels)
    train, calibration = sample.split()
    y_true = train.labels[:, None] == languages
    weights = optimiser.fit(
        train.rows,
        FEATURE_BITS,
        len(languages),
        lambda logits, batch: softmax(logits) - y_true[batch],
    )
    temperature = fit_temperature(
        weights.margins(calibration.rows), calibration.labels[:, None] == languages
    )
    return LanguageModel(languages, idf, weights, temperature)


def fit_temperature(logits: np.ndarray, y_true: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy. Return 1 for empty input.

    Label smoothing with one pseudo-observation prevents overconfidence when the calibration set
    has no misclassifications.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (y_true * num_rows + 1 / num_classes) / (num_rows + 1)
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _extract_ngrams(text: str) -> SparseVector:
    if not any(map(str.isalpha, text)):
        return EMPTY_VECTOR
    return character_grams(f" {text.lower()} ", MAX_NGRAM_LENGTH, FEATURE_BITS)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per feature. An extra final index holds the total document count."""
    counts = np.zeros(2**FEATURE_BITS + 1, np.int64)
    for chunk in iter_chunks(batches):
        counts[-1] += chunk.num_rows
        for text in decode_texts(chunk):
            counts[_extract_ngrams(text)[0]] += 1
    feature_indices = np.flatnonzero(counts)
    yield pa.record_batch({"gram": feature_indices, "n": counts[feature_indices]})
