"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows, collect_sorted
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df
from tillhouse.llm import jobs
from tillhouse.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    redact_personal_data,
    spans_in,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(value)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}

TEXT_FRAGMENTS = [
    *"a@.+- ()0159é٣",
    *(
        "a@b.c",
        "255.",
        "256.",
        "1.2",
        "0000",
        "4111 1111 1111 1111",
        "+1 (555) ",
        "555-0100",
    ),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_full_regex_scan(text):
    assert [
        span for span in spans_in(text) if span.kind in PATTERN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "😀 ask robin [at] shop [dot] example!",
            "spelled_email",
            "robin [at] shop [dot] example",
        ),
        ("at postgres://robin:hunter2@db/x", "login", "robin:hunter2"),
        ("Phone: (030) 555-0100.", "local_phone", "(030) 555-0100"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("to account no. 00123456, please", "account", "00123456"),
        ("my SSN is 123-45-6789", "national_id", "123-45-6789"),
        ("lives at 7b Old Mill Lane, upstairs", "address", "7b Old Mill Lane"),
    ],
)
def test_detects_pii_from_context_cues(text, kind, value):
    assert [(span.kind, text[span.start : span.end]) for span in spans_in(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN: GB83 WEST 1234 5698 7654 32",
        "hotel 5550100 takes account of 3 Long Streets",
        "see https://shop.example/a@b or SSN 000-12-3456",
        "9" * 50_000 + ".1.1.1 " + "a" * 50_000 + "@" * 50_000,
    ],
    ids=["wrong checksum", "cues inside words", "no login", "long runs"],
)
def test_avoids_false_positives(text):
    assert spans_in(text) == []


def test_job_counts_and_hashes_spans(spark, shop_data):
    expected = []
    for row in pq.read_table(f"{shop_data}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert collect_sorted(jobs.personal_data_spans(spark, shop_data)) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row["spans"] for row in rows(find_personal_data(odd_docs))] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_personal_data(no_docs).collect() == []


def test_redaction_preserves_surrounding_text_and_other_columns(spark):
    docs = make_documents_df(
        spark, [(1, "é 1.2.3.4@shop.example, +1 (555) 555-0100!", "en", "a")]
    )
    assert collect_sorted(redact_personal_data(docs)) == [
        (1, "é [EMAIL], [PHONE]!", "en", "a", None)
    ]
