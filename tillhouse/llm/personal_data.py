"""PII detection by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URI schemes and keywords
such as "IBAN" or "Street". A small deterministic parser then expands each anchor to the boundaries
of the value and validates it. Text without anchors needs no further processing.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tillhouse.llm.workers import map_texts
from tillhouse.schemas import LONG, STRING, build_schema

# PII kinds detected by format alone, and kinds that require a URI scheme or context keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")
CONTEXT_KINDS = (
    "spelled_email",
    "login",
    "local_phone",
    "iban",
    "account",
    "national_id",
    "address",
)
KINDS = PATTERN_KINDS + CONTEXT_KINDS

SPAN_SCHEMA = build_schema(kind=STRING, start=LONG, end=LONG)

SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)
OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
ACCOUNT_KEYWORDS = ("account", "acct", "routing")
NATIONAL_ID_KEYWORDS = ("ssn", "social security", "passport")
STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "Court",
    "Place",
)

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"([^\s/?#@]++)@[\w\[]")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.+-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]*){1,3} $"
)
_MAX_STREET_NAME_LENGTH = 80

# Optional label and separator between a keyword and its value, as in "account no.: 123456".
_LABEL = r"(?i:\.? ?(?:number|no\.?|nr\.?)?(?: is)?) ?[:#=]? ?"
_LOCAL_PHONE = re.compile(_LABEL + r"(\(?[0-9][ ().0-9-]{5,18}[0-9])(?!\w)")
_ACCOUNT = re.compile(_LABEL + r"([0-9](?:[ -]?[0-9]){5,16})(?![ -]?[0-9]|\w)")
_NATIONAL_ID = re.compile(
    _LABEL
    + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[A-Z]{0,2}[0-9]{7,9})(?!\w)"
)
_IBAN = re.compile(_LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. Scanning for its kind resumes at `end`, even if it is invalid."""

    start: int
    end: int
    is_valid: bool = True


# Arguments: the text, the anchor's start and end offsets, and the lowest offset it may consume.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans`, the array of PII matches from `spans_in`, for each document.

    The array is empty for null, empty or PII-free text. Long texts are not truncated, and duplicate
    rows and null ids are processed normally. Other columns are ignored regardless of name. Empty
    input returns no rows.
    """
    return map_texts(
        docs,
        lambda texts: {"spans": list(map(spans_in, texts))},
        build_schema(spans=ArrayType(SPAN_SCHEMA)),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Null text becomes empty."""
    redacted_df = map_texts(
        docs,
        lambda texts: {"text": list(map(redact, texts))},
        build_schema(text=STRING),
        docs.columns,
    )
    return redacted_df.to(docs.schema.toNullable())


def spans_in(text: str) -> list[Span]:
    """Return all PII spans in `text`, sorted by start offset and then by `KINDS` order.

    Spans of the same kind are matched left to right and never overlap; different kinds may overlap.
    A value that fails validation is skipped entirely.
    """
    spans, cursors = [], dict.fromkeys(KINDS, 0)
    for last_index, (length, parsers) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for kind, parse in parsers:
            if start >= cursors[kind] and (
                result := parse(text, start, last_index + 1, cursors[kind])
            ):
                cursors[kind] = result.end
                if result.is_valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def redact(text: str) -> str:
    """Replace PII with placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in spans_in(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = {}
    for kind, parse, anchors in _anchors():
        for anchor in {
            variant
            for a in anchors
            for variant in (a, a.capitalize(), a.title(), a.upper())
        }:
            parsers_by_anchor.setdefault(anchor, []).append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _anchors() -> Iterator[tuple[str, _Parser, tuple[str, ...]]]:
    yield "email", _parse_email, ("@",)
    yield "ip", _parse_ip_address, tuple(string.digits)
    yield "card", _parse_card, tuple(string.digits)
    yield "phone", _parse_phone, ("+",)
    yield "spelled_email", _parse_obfuscated_email, OBFUSCATED_AT_SIGNS
    yield "login", _make_keyword_parser(_USER_INFO), tuple(
        f"{scheme}://" for scheme in SCHEMES
    )
    yield "local_phone", _make_keyword_parser(
        _LOCAL_PHONE, lambda v: 7 <= len(_extract_digits(v)) <= 15
    ), PHONE_KEYWORDS
    yield "iban", _parse_iban, ("iban",)
    yield "account", _make_keyword_parser(_ACCOUNT), ACCOUNT_KEYWORDS
    yield "national_id", _make_keyword_parser(_NATIONAL_ID), NATIONAL_ID_KEYWORDS
    yield "address", _parse_street_address, STREET_SUFFIXES


def _parse_email(
    text: str, start: int, end: int, floor: int, domain=_DOMAIN
) -> _ParseResult | None:
    mailbox_start = start
    while mailbox_start > floor and text[mailbox_start - 1] in _MAILBOX_CHARACTERS:
        mailbox_start -= 1
    domain_match = domain.match(text, end)
    return (
        _ParseResult(mailbox_start, domain_match.end())
        if domain_match and mailbox_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    return _parse_email(
        text, start - text.endswith(" ", floor, start), end, floor, _OBFUSCATED_DOMAIN
    )


def _parse_ip_address(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return _ParseResult(start, match.end(), is_valid)


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return _ParseResult(
        start, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and _ParseResult(
        start, match.end(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _make_keyword_parser(
    pattern: re.Pattern, validator: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser that extracts group 1 of `pattern` after a keyword at the start of a word."""

    def parse(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and _ParseResult(*match.span(1), validator(match[1]))

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    """Parse an IBAN, using the checksum to find its end because uppercase text may follow it."""
    if match := _IBAN.match(text, end):
        iban_start = match.start(1)
        for iban_end in range(match.end(1), iban_start + 14, -1):
            at_boundary = (
                text[iban_end - 1] != " "
                and not text[iban_end : iban_end + 1].isalnum()
            )
            if at_boundary and _passes_mod_97(
                text[iban_start:iban_end].replace(" ", "")
            ):
                return _ParseResult(iban_start, iban_end)
    return None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and _ParseResult(match.start(), end, not text[end : end + 1].isalnum())


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
