"""Quality filtering with two heuristic rules and a calibrated logistic regression.

The rules reject very short or highly repetitive texts. The remaining texts are scored by a model
over hashed word and character n-grams, and kept if they meet a fixed probability threshold.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import DoubleType

from tillhouse.llm.features import (
    EMPTY_VECTOR,
    SparseRows,
    SparseVector,
    SparseWeights,
    character_grams,
    count_hash_buckets,
    word_hashes,
)
from tillhouse.llm.training import Ftrl, Sample, SampleBounds, labelled_sample, sigmoid
from tillhouse.llm.workers import map_texts
from tillhouse.schemas import BOOLEAN, LONG, build_schema

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
SYMBOLS = b"#*$%&|<>"

MAX_CHAR_NGRAM_LENGTH = 3
FEATURE_BITS = 20
SAMPLE_BOUNDS = SampleBounds(rows=5_000)
OPTIMISER = Ftrl(rate=2.0, l1=0.05, l2=0.01, epochs=6)

_WHITE_SPACE = b" \t\n\v\f\r"


class TextStatistics(NamedTuple):
    """Statistics for one text, with words split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a repeated n-gram of `REPEAT_WINDOW` words, including its first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool


QUALITY_SCHEMA = build_schema(
    **dict.fromkeys(TextStatistics._fields[:-1], LONG),
    base_failed=BOOLEAN,
    kept=BOOLEAN,
    quality=DoubleType(),
)


@dataclass(frozen=True)
class QualityModel:
    """P(good) = sigmoid(`scale` * margin + `shift`), with the margin computed from `weights`."""

    weights: SparseWeights
    scale: float
    shift: float
    min_probability: float = MIN_PROBABILITY

    def judge(self, texts: list[str]) -> dict[str, Sequence]:
        """Score a batch of texts and return the columns of `QUALITY_SCHEMA`."""
        statistics, vectors = zip(*map(examine, texts))
        columns = dict(zip(TextStatistics._fields, map(np.array, zip(*statistics))))
        margins = self.weights.margins(SparseRows.of(vectors))[:, 0]
        passes_rules = ~columns["base_failed"]
        quality = sigmoid(self.scale * margins + self.shift) * passes_rules
        return columns | {
            "kept": passes_rules & (quality >= self.min_probability),
            "quality": quality,
        }


def train_quality_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SAMPLE_BOUNDS
) -> QualityModel:
    """Train on a sample limited by `bounds`. `label` is 1 for high quality and 0 for low quality.

    Training uses only texts that pass the rules, since the model applies only to those. Unless they
    include both classes, the model is constant and filtering depends on the rules alone.
    """
    return fit_quality_model(
        labelled_sample(docs, labels, lambda text: examine(text)[1], bounds)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, the `TextStatistics` fields, `kept` and the `quality` probability.

    Texts that fail the rules, including null and empty texts, score 0. The threshold is inclusive.
    Long texts are not truncated, and duplicate rows and null ids are processed normally. Other
    columns are ignored regardless of name. Empty input returns no rows.
    """
    return map_texts(docs, model.judge, QUALITY_SCHEMA)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass the quality filter, with all columns and without a shuffle."""
    packed_df = docs.select("text", struct("*").alias("row"))
    return (
        map_texts(packed_df, model.judge, QUALITY_SCHEMA, ["row"])
        .where("kept")
        .select("row.*")
    )


def examine(text: str) -> tuple[TextStatistics, SparseVector]:
    """Return a text's statistics and feature vector. The vector is empty if it fails the rules."""
    data = text.encode()
    words = data.split()
    hashes = word_hashes(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_repeated = _count_repeated_words(words, hashes)
    statistics = TextStatistics(
        n_words=len(words),
        word_chars=len(text) - len(data) + len(data.translate(None, _WHITE_SPACE)),
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeated,
        base_failed=len(words) < MIN_WORDS
        or 100 * n_repeated > MAX_REPEATED_PERCENT * len(words),
    )
    return statistics, (
        EMPTY_VECTOR if statistics.base_failed else _extract_features(text, hashes)
    )


def fit_quality_model(sample: Sample, optimiser: Ftrl = OPTIMISER) -> QualityModel:
    """Minimise the logistic loss on a training split and calibrate on the held-out split."""
    train, calibration = sample.split()
    is_positive = train.labels[:, None] > 0
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            SparseWeights(FEATURE_BITS, EMPTY_VECTOR[0], np.zeros((1, 0))), 1.0, 0.0
        )
    # Use the prior log-odds as the intercept so text with only unseen features gets the base rate.
    intercept = float(np.log(is_positive.sum() / (~is_positive).sum()))
    weights = optimiser.fit(
        train.rows,
        FEATURE_BITS,
        1,
        lambda margins, idx: sigmoid(margins + intercept) - is_positive[idx],
    )
    margins = weights.margins(calibration.rows)[:, 0] + intercept
    scale, shift = platt_scaling(margins, calibration.labels > 0)
    return QualityModel(weights, scale, scale * intercept + shift)


def platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that calibrate `margins`, using Platt's smoothed targets.

    A unit-variance prior regularises them towards 1 and 0, limiting the effect of small samples.
    """
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([1.0, 0.0])
    # Invert an upper bound on the Hessian, so each step is guaranteed to decrease the loss.
    step = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(2000):
        params = params - step @ (
            inputs.T @ (sigmoid(inputs @ params) - targets) + params - prior
        )
    return float(params[0]), float(params[1])


def _extract_features(text: str, hashes: np.ndarray) -> SparseVector:
    """Return square roots of relative n-gram frequencies.

    Character n-grams use the lower half of the feature space and word n-grams the upper half.
    """
    hash_bits = FEATURE_BITS - 1
    char_buckets, char_counts = character_grams(text, MAX_CHAR_NGRAM_LENGTH, hash_bits)
    # Hashing bigrams by difference maps every immediately repeated word to one repetition feature.
    word_buckets, word_counts = count_hash_buckets(
        np.concatenate([hashes, np.diff(hashes)]), hash_bits
    )
    frequencies = [counts / counts.sum() for counts in (char_counts, word_counts)]
    return np.concatenate([char_buckets, word_buckets + 2**hash_bits]), np.sqrt(
        np.concatenate(frequencies)
    )


def _count_repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Count words covered by repeated n-grams, prefiltering by hash sum before exact comparison."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hash_sums = np.convolve(
        hashes.astype(np.int64), np.ones(REPEAT_WINDOW, np.int64), "valid"
    )
    sorted_sums = np.sort(hash_sums)
    duplicate_sums = sorted_sums[1:][sorted_sums[1:] == sorted_sums[:-1]]
    if not len(duplicate_sums):
        return 0
    starts = np.flatnonzero(np.isin(hash_sums, duplicate_sums))
    ngrams = [
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in starts.tolist()
    ]
    ngram_counts = Counter(ngrams)
    repeat_starts = starts[[ngram_counts[ngram] > 1 for ngram in ngrams]]
    return int(
        np.minimum(np.diff(repeat_starts, append=len(words)), REPEAT_WINDOW).sum()
    )
