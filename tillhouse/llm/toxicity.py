"""Toxicity grading with cumulative-link ordinal regression.

A single sparse weight vector scores each text, and ordered thresholds map the score to grades:
P(grade <= k) = sigmoid(threshold k - score). Features are binary indicators of words and their
stems. Weights are non-negative, so adding harmless text cannot lower a toxic text's score.
"""

import re
import string
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from tillhouse.llm.features import (
    SparseRows,
    SparseVector,
    SparseWeights,
    count_hash_buckets,
    word_hashes,
)
from tillhouse.llm.training import Ftrl, Sample, SampleBounds, labelled_sample, sigmoid
from tillhouse.llm.workers import map_texts
from tillhouse.schemas import BOOLEAN, LONG, build_schema

# Large enough that hash collisions between harmless and toxic words are very rare.
FEATURE_BITS = 24
# Prefixes of several lengths let inflected forms share features, wherever the suffix starts.
STEM_BYTES = (4, 6, 8)
SAMPLE_BOUNDS = SampleBounds(rows=12_000)
OPTIMISER = Ftrl(rate=1.0, l1=3.0, l2=0.01, epochs=10, least_weight=0.0)

SEVERITY_SCHEMA = build_schema(
    expected_severity=DoubleType(),
    grade=LONG,
    toxic_probability=DoubleType(),
    toxic=BOOLEAN,
)

# Pseudo-count of neutral documents used to smooth each feature's log odds ratio.
_SMOOTHING_DOCUMENTS = 20
_MIN_THRESHOLD_GAP = 1e-3

_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending `grades`, the `thresholds` between them and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: SparseWeights

    def predict(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Score the texts and return one array per column of `SEVERITY_SCHEMA`."""
        features = SparseRows.of(map(word_presence, texts))
        cumulative_probs = sigmoid(
            _pad_thresholds(self.thresholds) - self.weights.margins(features)
        )
        cumulative_probs[np.diff(features.offsets) == 0, 1:] = 1
        grade_probs = np.diff(cumulative_probs)
        toxic_probs = np.minimum(grade_probs @ (self.grades > 0), 1)
        return {
            "expected_severity": grade_probs @ self.grades,
            "grade": self.grades[grade_probs.argmax(axis=1)],
            "toxic_probability": toxic_probs,
            "toxic": toxic_probs >= 0.5,
        }


def train_severity_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SAMPLE_BOUNDS
) -> SeverityModel:
    """Train on a sample limited by `bounds`. Each `label` is an integer grade; 0 is harmless.

    If the sample has only one grade, the model always predicts it. With no labels, it predicts 0.
    """
    return fit_severity_model(labelled_sample(docs, labels, word_presence, bounds))


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return `doc_id`, `expected_severity`, the most likely `grade`, `toxic_probability` and `toxic`.

    A text is toxic if P(grade > 0) >= 0.5. Null texts and texts with no words get the lowest grade
    with probability 1, and ties resolve to the lower grade. Long texts are not truncated, and
    duplicate rows and null ids are scored normally. Other columns are ignored regardless of their
    names, and empty input returns no rows.
    """
    return map_texts(docs, model.predict, SEVERITY_SCHEMA)


def word_presence(text: str) -> SparseVector:
    """Return hashed binary features for the lower-cased words and word stems in `text`."""
    normalised = (
        _UNICODE_PUNCTUATION.sub(" ", text)
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
    )
    words = set(normalised.split())
    stems = {word[:length] for length in STEM_BYTES for word in words}
    columns, _ = count_hash_buckets(word_hashes(list(words | stems)), FEATURE_BITS)
    return columns, np.ones(len(columns), np.float32)


def fit_severity_model(sample: Sample, optimiser: Ftrl = OPTIMISER) -> SeverityModel:
    """Fit the model by maximum likelihood. Thresholds use unregularised AdaGrad updates."""
    grades, ranks, counts = np.unique(
        sample.labels.astype(np.int64), return_inverse=True, return_counts=True
    )
    cdf = np.cumsum(counts)[:-1] / max(len(ranks), 1)
    thresholds = np.log(cdf / (1 - cdf))
    grad_sq_sum = np.zeros(len(cdf))

    def compute_loss_gradient(margins: np.ndarray, batch_slice: slice) -> np.ndarray:
        rank = ranks[batch_slice]
        cutpoints = _pad_thresholds(thresholds)
        cdf_lower, cdf_upper = (
            sigmoid(cutpoints[rank + offset] - margins[:, 0]) for offset in (0, 1)
        )
        # Gradient term that keeps a grade's lower and upper thresholds apart.
        gap_term = 1 / np.expm1(np.minimum(cutpoints[rank + 1] - cutpoints[rank], 50))
        gradient = np.bincount(rank, cdf_lower + gap_term, len(cutpoints))[1:-1]
        gradient -= np.bincount(rank + 1, 1 - cdf_upper + gap_term, len(cutpoints))[
            1:-1
        ]
        grad_sq_sum[:] += gradient**2
        updated = thresholds - optimiser.rate * gradient / (
            optimiser.smoothing + np.sqrt(grad_sq_sum)
        )
        gaps = _MIN_THRESHOLD_GAP * np.arange(len(updated))
        thresholds[:] = np.maximum.accumulate(updated - gaps) + gaps
        return (1 - cdf_upper - cdf_lower)[:, None]

    columns, scales = _feature_scales(sample.rows, ranks > 0)
    scaled = replace(
        sample.rows, values=scales[np.searchsorted(columns, sample.rows.columns)]
    )
    fitted = optimiser.fit(scaled, FEATURE_BITS, 1, compute_loss_gradient)
    weights = fitted.weights * scales[np.searchsorted(columns, fitted.columns)]
    model_grades = grades if len(grades) else np.zeros(1, np.int64)
    return SeverityModel(model_grades, thresholds, replace(fitted, weights=weights))


def _feature_scales(rows: SparseRows, is_toxic: np.ndarray) -> SparseVector:
    """Compute each feature's absolute smoothed log odds ratio between toxic and harmless texts.

    Scaling by it lets rare toxic words survive regularisation while rare harmless words do not.
    """
    columns, total_counts = np.unique(rows.columns, return_counts=True)
    toxic_indices = np.searchsorted(columns, rows.columns[rows.per_entry(is_toxic)])
    toxic_counts = np.bincount(toxic_indices, minlength=len(columns))
    toxic_fraction = (len(toxic_indices) + 1) / (len(rows.columns) + 2)
    odds_ratio = (toxic_counts / toxic_fraction + _SMOOTHING_DOCUMENTS) / (
        (total_counts - toxic_counts) / (1 - toxic_fraction) + _SMOOTHING_DOCUMENTS
    )
    return columns, np.abs(np.log(odds_ratio)).astype(np.float32)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
