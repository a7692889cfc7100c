"""The JSON wire format: serialization options and parsers for records from any producer.

Parsing never raises. Input that is not exactly one well-formed JSON value yields null, as does any
individual field that does not match its column type:

- Strings must be JSON strings; integers are converted to strings.
- Counts must be JSON integers that fit in 32 bits.
- Monetary amounts must be JSON numbers or plain decimal strings, and are rounded half-up to cents.
- Timestamps must be `YYYY-MM-DD` with optional `hh:mm:ss`, fraction and zone (UTC by default).
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get_json_object,
    length,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from tillhouse.functions.times import utc_day
from tillhouse.schemas import DATE, TIMESTAMP, INT, MONEY, STRING, build_schema

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

# Marks the end of the envelope around the input. Randomized so that a message cannot spoof it.
_END_MARKER = f"end_{secrets.token_hex(6)}"

_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# These types are cast after parsing. Spark's JSON reader would parse "12,50" as 1250.
_RAW_TYPES = {TIMESTAMP: STRING, DATE: STRING, INT: VariantType(), MONEY: VariantType()}


def parse_json_text(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value of `data_type`, returning null for any other input.

    `from_json` ignores trailing content, so the input is wrapped in an envelope whose end marker
    is reached only if the value is complete and nothing follows it. `from_json` also flags type
    mismatches and syntax errors alike, so the few corrupt records are reparsed to distinguish them.

    The result is a single-row generator and must be selected as a top-level column. Filters cannot
    be pushed down past a generator, so Catalyst does not repeat the parse for every filtered field.
    """
    wrapped = concat(
        lit('{"entries":{"value":'), text, lit(f',"{_END_MARKER}":null}}}}')
    )
    envelope_schema = build_schema(entries=MapType(STRING, data_type), doubtful=STRING)

    def unwrap_value(envelope: Column) -> Column:
        is_complete = map_keys(envelope["entries"]) == lit(["value", _END_MARKER])
        is_valid = (
            envelope["doubtful"].isNull()
            | try_parse_json(envelope["doubtful"]).isNotNull()
        )
        return when(is_complete & is_valid, envelope["entries"]["value"])

    envelopes = array(from_json(wrapped, envelope_schema, _STRICT_OPTIONS))
    return explode(transform(envelopes, unwrap_value))


def escape_json_scalars(text: Column) -> Column:
    """Escape JSON numbers and strings: `1.50` becomes `"1.50|"` and `"a"` becomes `"|a"`.

    Spark converts numbers to doubles when extracting a JSON fragment. Extracting from escaped JSON
    and then calling `unescape_json_scalars` preserves full precision and any duplicate keys.
    """
    return regexp_replace(text, rf'"({_STRING_BODY})"|({_NUMBER})(?!\s*+:)', '"$2|$1"')


def unescape_json_scalars(text: Column) -> Column:
    """Reverse `escape_json_scalars`."""
    return regexp_replace(text, rf'(")\|({_STRING_BODY}")|"({_NUMBER})\|"', "$1$2$3")


def extract_json_field(text: Column, key: str) -> Column:
    """Extract the object or array at `key` as a JSON string, preserving its values exactly."""
    return unescape_json_scalars(
        get_json_object(escape_json_scalars(text), f"$['|{key}']")
    )


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value)


def parse_time(text: Column) -> Column:
    """Parse a wire-format timestamp, returning null for other formats and invalid dates."""
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = when(length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    return when(text.rlike(_TIME_PATTERN), concat(text, suffix).try_cast(TIMESTAMP))


def parse_money(value: Column) -> Column:
    """Cast a variant holding a number or plain decimal string to `MONEY`; otherwise return null."""
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(
        is_number | value.cast(STRING).rlike(_DECIMAL_PATTERN), value.try_cast(MONEY)
    )


def parse_count(value: Column) -> Column:
    """Cast a variant holding a JSON integer to `INT`. Values like `"2"` and `2.0` yield null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(INT))


def raw_schema(schema: StructType) -> StructType:
    """Return the schema used to parse a record's JSON before `cast_fields` is applied."""
    return build_schema(
        **{f.name: _RAW_TYPES.get(f.dataType, f.dataType) for f in schema}
    )


def cast_fields(raw: Column, schema: StructType) -> list[Column]:
    """Cast the fields of a struct parsed with `raw_schema(schema)` to the types in `schema`."""
    return [
        _cast_value(raw[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _cast_value(value: Column, data_type: DataType) -> Column:
    if data_type == MONEY:
        return parse_money(value)
    if data_type == INT:
        return parse_count(value)
    if data_type == TIMESTAMP:
        return parse_time(value)
    if data_type == DATE:
        return utc_day(parse_time(value))
    return value
