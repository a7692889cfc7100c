"""Verify that streaming matches batch results for any arrival order, batch size, restart or replay.

All messages, including the malformed ones, are synthetic test data.
"""

import json
import random
import threading
import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import customer, purchase, rows, utc
from tillhouse.plans import ingestion, sql
from tillhouse.schemas import CUSTOMER_SCHEMA, RECORD_KINDS
from tillhouse.sources.dataset import get_input_topics
from tillhouse.sources.keyed_table import KeyedTable


def fail_once(monkeypatch, table_name):
    """Make the next upsert to the named table raise OSError."""
    original_upsert = KeyedTable.upsert
    has_failed = threading.Event()

    def flaky_upsert(table, *args):
        if table.spec.name == table_name and not has_failed.is_set():
            has_failed.set()
            raise OSError("the disk went away")
        return original_upsert(table, *args)

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)


def test_envelopes_with_event_type_and_timestamp_are_logged_exactly_once(
    spark, data_dir
):
    expected = {}
    for kind, topic in zip(RECORD_KINDS, get_input_topics(data_dir)):
        for message in pq.read_table(topic.path).to_pylist():
            try:
                envelope = json.loads(message["msg_value"], parse_float=Decimal)
                should_log = (
                    envelope["event_type"] and envelope["timestamp"][:4].isdigit()
                )
            except (TypeError, ValueError, KeyError):
                continue
            payload = envelope["data"] if isinstance(envelope["data"], dict) else None
            has_record_id = (payload or {}).get(kind.id_column) is not None
            if should_log:
                position = (kind.name, message["msg_partition"], message["msg_offset"])
                expected[position] = (
                    envelope["event_type"],
                    payload,
                    has_record_id,
                    message["msg_time"],
                )

    event_log = rows(ingestion.stream_event_log(spark, data_dir))
    assert (
        len({uuid.UUID(row["event_id"]) for row in event_log})
        == len(event_log)
        == len(expected)
    )
    for row in event_log:
        payload = row["event_data"] and json.loads(
            row["event_data"], parse_float=Decimal
        )
        position = (row["topic"], row["msg_partition"], row["msg_offset"])
        assert (
            row["event_type"],
            payload,
            row["processed"],
            row["created_at"],
        ) == expected[position]
