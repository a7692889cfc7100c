"""Secret scanning, with a random forest to filter out false positives.

High-recall patterns extract candidates: values assigned to names such as `password`, passwords in
URLs, private key blocks, and long tokens that mix letters with digits. Most are checksums,
placeholders or identifiers. A random forest trained on manually labelled findings classifies them
by length, character transitions, dictionary coverage, path and context words.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType

from tillhouse.llm.training import sample_rows
from tillhouse.llm.workers import map_texts
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.schemas import LONG, STRING, build_schema

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 48
MAX_TRAINING_FINDINGS = 20_000
MIN_PROBABILITY = 0.5

# Key lines are separated by whitespace or, inside a quoted string, by escaped line breaks. No
# character can start both a line and a separator, so matching is linear for any separator length.
_KEY_LINE = "[A-Za-z0-9+/=]+"
_KEY_GAP = r"(?:\s|\\[nr])+"

# Group 1 captures the candidate. When matches overlap, the pattern listed first takes precedence.
CANDIDATE_PATTERNS = {
    "private_key": (
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        f"{_KEY_GAP}({_KEY_LINE}(?:{_KEY_GAP}{_KEY_LINE})*)"
    ),
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": (
        r"(?i:passw(?:or)?d|pwd|secret|token|key|credentials?|auth)"
        r"""["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})"""
    ),
    "prefixed_token": r"\b((?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_live_|sk-)[\w-]{16,})",
    "mixed_token": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth build cache change client code config connection
    data database default demo dummy env environ example fake file get handler header here http
    input insert key lang local login manager message model module name none null output pass
    password path placeholder private project public read redacted release replace request
    response sample secret server service session set settings string test the this todo token
    true update user util value version with write xxx your
""".split()

CANDIDATE_SCHEMA = build_schema(
    kind=STRING, start=LONG, end=LONG, value=STRING, before=STRING, after=STRING
)
_SHAPE_FEATURES = (
    "length",
    "entropy",
    "digits",
    "capitals",
    "marks",
    "transitions",
    "steps",
    "coverage",
)

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in CANDIDATE_PATTERNS.items()
}
_LETTER_BESIDE_DIGIT = re.compile("[A-Za-z][0-9]|[0-9][A-Za-z]")
_TRAINING_TASKS = 4


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate with `doc_id`, `path` and the `CANDIDATE_SCHEMA` columns.

    The `path` argument names the input column to use as the path. Offsets are in code points, and
    `end` is exclusive. Add a `label` column to use the result as training data.
    """
    candidates_df = map_texts(
        docs.select("doc_id", "text", col(path).cast("string").alias("path")),
        lambda texts: {"found": _extract_batch_candidates(texts)},
        build_schema(found=ArrayType(CANDIDATE_SCHEMA)),
        ("doc_id", "path"),
    )
    return candidates_df.select("doc_id", "path", inline("found"))


def train_secret_model(
    findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS, seed: int = 0
) -> PipelineModel | None:
    """Train on at most `max_findings` rows with `value`, `path`, `before`, `after` and `label`.

    `label` is 1 for a secret and 0 for a false positive. Return None unless the sample contains
    both classes.
    """
    labelled_df = findings.select(
        "value", "path", "before", "after", col("label").cast("double")
    )
    sample_df = sample_rows(
        labelled_df.dropna(subset=["value", "label"]), max_findings, seed
    )
    classifier = RandomForestClassifier(
        numTrees=20,
        maxDepth=10,
        minInstancesPerNode=3,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="present", vocabSize=128, binary=True
        ),
        VectorAssembler(inputCols=[*_SHAPE_FEATURES, "present"], outputCol="features"),
        classifier,
    ]
    train_df = materialize_as_parquet(
        _with_features(sample_df.repartition(_TRAINING_TASKS))
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    return None if min_label == max_label else Pipeline(stages=stages).fit(train_df)


def classify_candidates(
    candidates: DataFrame,
    model: PipelineModel | None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `score` and `is_secret` columns. If `model` is None, every candidate scores 1.0."""
    if model is None:
        scored_df = candidates.withColumn("score", lit(1.0))
    else:
        score = vector_to_array(col("probability"))[1].alias("score")
        scored_df = model.transform(_with_features(candidates)).select(
            *candidates.columns, score
        )
    return scored_df.withColumn("is_secret", col("score") >= min_probability)


def scan_for_secrets(
    docs: DataFrame, model: PipelineModel | None, path: str = "source"
) -> DataFrame:
    """Return one row per secret with `doc_id`, `kind`, `start`, `end`, `score` and `secret_sha256`.

    Null, empty or secret-free text produces no rows, and a null path is treated as empty. The raw
    secret is omitted so the report cannot leak it. Long texts are not truncated, and duplicate rows
    and null ids are processed normally. Other columns are ignored regardless of name. Empty input
    returns no rows.
    """
    secrets_df = classify_candidates(find_candidates(docs, path), model).where(
        "is_secret"
    )
    digest = sha2("value", 256).alias("secret_sha256")
    return secrets_df.select("doc_id", "kind", "start", "end", "score", digest)


def shape_of(value: str) -> tuple[float, ...]:
    """Return a value's length, per-character entropy and length-normalised counts.

    The counts cover digits, uppercase letters, symbols, character class transitions, repeated or
    ascending consecutive code points, and characters covered by `DICTIONARY` words.
    """
    size = max(len(value), 1)
    char_classes = [(c.isdigit(), c.isupper(), not c.isalnum()) for c in value]
    covered_indices = {
        index
        for last_index, length in _build_dictionary_automaton().iter(value.lower())
        for index in range(last_index + 1 - length, last_index + 1)
    }
    counts = (
        *(sum(flags[i] for flags in char_classes) for i in range(3)),
        sum(a != b for a, b in pairwise(char_classes)),
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value)),
        len(covered_indices),
    )
    entropy = sum(n * math.log2(size / n) for n in Counter(value).values()) / size
    return len(value), entropy, *(count / size for count in counts)


def _extract_batch_candidates(texts: list[str]) -> list[list[tuple]]:
    """Extract candidates per text, prefiltering patterns with Arrow's linear-time regex engine."""
    column = pa.array(texts, pa.large_string())
    matches = (
        pc.match_substring_regex(column, p).to_pylist()
        for p in CANDIDATE_PATTERNS.values()
    )
    return [
        list(_iter_candidates(text, has_match))
        for text, *has_match in zip(texts, *matches)
    ]


def _iter_candidates(text: str, has_match: list[bool]) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for (kind, pattern), is_present in zip(_PATTERNS.items(), has_match):
        for match in pattern.finditer(text) if is_present else ():
            start, end = match.span(1)
            is_word = kind == "mixed_token" and not _LETTER_BESIDE_DIGIT.search(
                match[1]
            )
            if not is_word and not any(matched_mask[start:end]):
                matched_mask[start:end] = b"\x01" * (end - start)
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                yield kind, start, end, match[1], before, text[
                    end : end + CONTEXT_CHARS
                ]


def _with_features(candidates: DataFrame) -> DataFrame:
    """Add shape features and `words`, the context and path tokens prefixed with their location."""

    def extract_words(column: str) -> Column:
        return regexp_extract_all(lower(coalesce(column, lit(""))), lit("[a-z]+"), 0)

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    context_tokens = concat(
        add_prefix("last", F.slice(extract_words("before"), -1, 1)),
        add_prefix("joined", array(right(rtrim(coalesce("before", lit(""))), lit(1)))),
        add_prefix(
            "near", array_union(extract_words("before"), extract_words("after"))
        ),
        add_prefix("path", extract_words("path")),
    )
    features_df = map_texts(
        candidates.withColumn("text", col("value")),
        lambda values: dict(zip(_SHAPE_FEATURES, zip(*map(shape_of, values)))),
        build_schema(**dict.fromkeys(_SHAPE_FEATURES, DoubleType())),
        candidates.columns,
    )
    return features_df.withColumn("words", context_tokens)


@cache
def _build_dictionary_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in DICTIONARY:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton
