"""Tests for message encoding and decoding. The malformed values are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    customer,
    make_df,
    make_message,
    get_physical_plan,
    purchase,
    rows,
    collect_sorted,
    utc,
)
from tillhouse.operators.envelopes import decode, encode
from tillhouse.operators.topic_health import field_drift, quarantined
from tillhouse.schemas import (
    CUSTOMER_RECORDS,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
)

PARSING_CASES = {
    "product_price": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "7": Decimal("7.00"),
        "1.25e2": Decimal("125.00"),
        '"12.50"': Decimal("12.50"),
        "99999999.99": Decimal("99999999.99"),
        "99999999.995": None,
        "123456789.0": None,
        "1e999": None,
        '"12,50"': None,
        '"1e2"': None,
        '" 1"': None,
        '""': None,
        "true": None,
        "[1]": None,
        '{"a": 1}': None,
    },
    "quantity": {
        "-2": -2,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "2.0": None,
        "2e0": None,
        '"2"': None,
        "true": None,
        "null": None,
    },
    "purchase_date": {
        '"2024-03-01"': utc(2024, 3, 1),
        '"2024-03-10 02:30:00"': utc(2024, 3, 10, 2, 30),
        '"2024-03-01T23:30:00.1234567"': utc(2024, 3, 1, 23, 30, 0, 123456),
        '"2024-03-01T23:30:00Z"': utc(2024, 3, 1, 23, 30),
        '"2024-03-01T23:30:00.5-05:00"': utc(2024, 3, 2, 4, 30, 0, 500000),
        '"1500-01-01"': utc(1500, 1, 1),
        '"2024-02-30"': None,
        '"2024-03-01T24:00:00"': None,
        '"2024-03-01\\n"': None,
        '"2024"': None,
        '"now"': None,
        '"03/01/2024"': None,
        "1709335800": None,
    },
    "product_name": {
        '" Caf\\u00e9 \\ud83d\\ude00 "': " Café 😀 ",
        '""': "",
        '"null"': "null",
        "7": "7",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "null": None,
    },
}

VALID_PAYLOAD = '{"data": {"customer_id": "c1"}}'

REJECTION_CASES = [
    (None, "empty_value"),
    ("", "empty_value"),
    (" ", "not_json_object"),
    ("null", "not_json_object"),
    ('""', "not_json_object"),
    ("[]", "not_json_object"),
    (f"[{VALID_PAYLOAD}]", "not_json_object"),
    (f"{VALID_PAYLOAD} and more", "not_json_object"),
    (f"{VALID_PAYLOAD}{VALID_PAYLOAD}", "not_json_object"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "not_json_object"),
    (VALID_PAYLOAD + "]}", "not_json_object"),
    (VALID_PAYLOAD + '],"closed":true}', "not_json_object"),
    (VALID_PAYLOAD + '],"more":[1', "not_json_object"),
    (VALID_PAYLOAD.replace('"', "'"), "not_json_object"),
    (VALID_PAYLOAD.encode().replace(b"c1", b"c\xff"), "not_json_object"),
    ('{"data": {"customer_id": "c1", "city": NaN}}', "not_json_object"),
    ('{"data": {"customer_id": "c1", "city": "a\tb"}}', "not_json_object"),
    ('{"data": {"customer_id": "c1"},}', "not_json_object"),
    ("{}", "no_payload"),
    ('{"data": ""}', "no_payload"),
    ('{"data": [{"customer_id": "c1"}]}', "no_payload"),
    (json.dumps({"data": '{"customer_id": "c1"}'}), "no_payload"),
    ('{"DATA": {"customer_id": "c1"}}', "no_payload"),
    ('{"data": {}}', "missing_id"),
    ('{"data": {"Customer_ID": "c1"}}', "missing_id"),
    ('{"data": {"customer_id": ""}}', "empty_id"),
    ('{"data": {"customer_id": " "}}', None),
    (f"\n {VALID_PAYLOAD}\t", None),
    (
        '{"event_type": [], "timestamp": {}, "data": {"x": [{}], "customer_id": 7}}',
        None,
    ),
]


def make_messages_df(spark, values):
    return make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )


@pytest.mark.parametrize("field", PARSING_CASES)
def test_invalid_field_decodes_to_null_without_dropping_row(spark, field):
    values = [
        f'{{"data": {{"{field}": {text}, "purchase_id": "p"}}}}'
        for text in PARSING_CASES[field]
    ]
    decoded_rows = rows(
        decode(make_messages_df(spark, values), PURCHASE_RECORDS), "msg_offset"
    )
    assert (
        dict(zip(PARSING_CASES[field], (row[field] for row in decoded_rows)))
        == PARSING_CASES[field]
    )


def test_payload_requires_single_well_formed_json_object(spark):
    messages_df = make_messages_df(spark, [value for value, _ in REJECTION_CASES])
    reasons_by_offset = dict(
        collect_sorted(
            quarantined(messages_df, CUSTOMER_RECORDS), "msg_offset", "reason"
        )
    )
    assert [
        (value, reasons_by_offset.get(offset))
        for offset, (value, _) in enumerate(REJECTION_CASES)
    ] == REJECTION_CASES


def test_rejects_truncated_messages(spark):
    full_value = make_message(0, purchase())["msg_value"]
    messages_df = make_messages_df(
        spark, [full_value[:length] for length in range(len(full_value) + 1)]
    )
    assert collect_sorted(decode(messages_df, PURCHASE_RECORDS), "msg_offset") == [
        (len(full_value),)
    ]


def test_birth_timestamp_decodes_to_utc_date(spark):
    messages_df = make_messages_df(
        spark, [customer(date_of_birth="1960-12-31T23:00:00-05:00")]
    )
    assert collect_sorted(decode(messages_df, CUSTOMER_RECORDS), "date_of_birth") == [
        (date(1961, 1, 1),)
    ]


def test_encode_preserves_nulls_cents_and_microseconds(spark):
    record = purchase(
        customer_id="", quantity=None, purchase_date=utc(2024, 3, 10, 2, 30, 0, 7)
    )
    (message,) = rows(
        encode(
            make_df(spark, [record], PURCHASE_SCHEMA), PURCHASE_RECORDS, utc(2025, 1, 2)
        )
    )
    assert message["msg_key"] is None
    assert json.loads(message["msg_value"], parse_float=Decimal) == {
        "event_type": "purchase_made",
        "timestamp": "2025-01-02T00:00:00.000000",
        "data": {
            **record,
            "purchase_date": "2024-03-10T02:30:00.000007",
            "created_at": "2024-03-02T00:10:00.000000",
        },
    }


def test_field_drift_reports_every_json_type(spark):
    fields = {
        "": 1e30,
        "a.b": "1",
        "City": None,
        "city": [1],
        "flag": False,
        "more": {"inner": 1},
    }
    drift_df = field_drift(make_messages_df(spark, [fields]), CUSTOMER_RECORDS)
    assert collect_sorted(drift_df, "field_name", "json_type", "in_schema") == [
        ("", "number", False),
        ("City", "null", False),
        ("a.b", "string", False),
        ("city", "array", True),
        ("flag", "boolean", False),
        ("more", "object", False),
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    decoded_df = decode(make_messages_df(spark, [purchase()]), PURCHASE_RECORDS)
    filtered_df = decoded_df.where("quantity > 1 AND product_category = 'Gadgets'")
    assert get_physical_plan(filtered_df).count("from_json") == 1
