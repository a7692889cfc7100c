import json
import os
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.builders import NEW_YEAR, customer, make_df, purchase, rows, collect_sorted
from tests.comparison import assert_same_table
from tillhouse.operators.envelopes import decode
from tillhouse.operators.generate import generate_customers
from tillhouse.operators.producer import publish_records
from tillhouse.plans import publishing
from tillhouse.relational import frames
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_RECORDS,
    MESSAGE_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_RECORDS,
)
from tillhouse.sources.dataset import read_input
from tillhouse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    PublishCounts,
    kafka_records_to_messages,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic("sales", str(tmp_path))


@pytest.mark.parametrize(
    "job, kind",
    [
        (publishing.publish_customers, CUSTOMER_RECORDS),
        (publishing.publish_purchases, PURCHASE_RECORDS),
    ],
)
def test_published_records_round_trip(spark, data_dir, job, kind):
    published_df = job(spark, data_dir)
    source_df = read_input(spark, data_dir, f"stored_{kind.name}")
    assert_same_table(published_df.select(*kind.columns), source_df.toArrow())
    for row in rows(published_df):
        envelope = json.loads(row["msg_value"])
        assert list(envelope) == ["event_type", "timestamp", "data"]
        assert list(envelope["data"]) == kind.columns
        assert (row["msg_key"], row["event_type"]) == (
            row["customer_id"] or None,
            kind.event_type,
        )


def test_key_partitioning_is_stable_and_offsets_are_contiguous(spark, topic):
    purchases_df = make_df(
        spark,
        [purchase(f"p{n}", customer_id=f"c{n % 20}") for n in range(90)],
        PURCHASE_SCHEMA,
    )
    for _ in range(2):
        assert publish_records(topic, purchases_df, PURCHASE_RECORDS) == PublishCounts(
            sent=90, errors=0
        )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in rows(topic.read(spark), "msg_offset"):
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
        partitions_by_key[row["msg_key"]].add(row["msg_partition"])
    assert (
        sorted(offsets_by_partition) == [0, 1, 2]
        and sum(map(len, offsets_by_partition.values())) == 180
    )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_task_retries_publish_each_record_exactly_once(spark, topic):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    customers_df = generate_customers(spark.range(100, numPartitions=2), 1, NEW_YEAR)
    flaky_df = customers_df.mapInArrow(fail_at_end_of_first_attempt, CUSTOMER_SCHEMA)
    assert publish_records(topic, flaky_df, CUSTOMER_RECORDS) == PublishCounts(
        sent=100, errors=0
    )
    assert sum(topic.end_offsets(spark).values()) == 100
    assert collect_sorted(
        decode(topic.read(spark), CUSTOMER_RECORDS), *customers_df.columns
    ) == collect_sorted(customers_df)


def test_oversized_messages_are_quarantined_or_fail_job(spark, topic, tmp_path):
    customers_df = make_df(
        spark, [customer("c1"), customer("c2", address="x" * 2_000)], CUSTOMER_SCHEMA
    )
    with pytest.raises(PySparkException, match="too large"):
        publish_records(
            replace(topic, max_message_bytes=1_000), customers_df, CUSTOMER_RECORDS
        )
    limited_topic = replace(
        topic, max_message_bytes=1_000, rejects=str(tmp_path / "rejects")
    )
    assert publish_records(
        limited_topic, customers_df, CUSTOMER_RECORDS
    ) == PublishCounts(sent=1, errors=1)
    assert publish_records(
        limited_topic, customers_df.limit(0), CUSTOMER_RECORDS
    ) == PublishCounts(0, 0)
    assert collect_sorted(topic.read(spark), "msg_key") == [(b"c1",)]
    assert collect_sorted(spark.read.parquet(limited_topic.rejects), "msg_key") == [
        (b"c2",)
    ]


def test_publish_writes_one_file_per_input_partition_without_materializing(
    spark, topic, monkeypatch
):
    monkeypatch.delattr(frames, "materialize")
    for _ in range(3):
        messages_df = spark.range(400, numPartitions=40).selectExpr(
            "now() AS msg_time",
            "binary(string(nullif(id % 9, 0))) AS msg_key",
            "X'00' AS msg_value",
        )
        topic.publish(messages_df)
    assert len(topic.read(spark).inputFiles()) == 3 * 40
    end_offsets = topic.end_offsets(spark)
    expected_positions = [
        (partition, n)
        for partition in sorted(end_offsets)
        for n in range(end_offsets[partition])
    ]
    assert (
        collect_sorted(topic.read(spark), "msg_partition", "msg_offset")
        == expected_positions
    )


def test_end_offsets_does_not_read_old_files(spark, topic):
    purchases_df = make_df(spark, [purchase()], PURCHASE_SCHEMA)
    publish_records(topic, purchases_df, PURCHASE_RECORDS)
    oldest_files = list(Path(topic.path).glob("*.parquet"))
    for _ in range(2):
        publish_records(topic, purchases_df, PURCHASE_RECORDS)
    for file in oldest_files:
        file.write_bytes(b"spoiled for the test")
        os.utime(file, (1, 1))
    assert list(topic.end_offsets(spark).values()) == [3]


def test_publish_record_files_preserves_values(spark, data_dir):
    def parse_json(text):
        return json.loads(text, parse_float=Decimal, object_pairs_hook=tuple)

    expected = Counter()
    for file in rows(read_input(spark, data_dir, "dump_files")):
        with suppress(ValueError):
            content = parse_json(file["file_text"])
            if isinstance(content, list) and file["record_kind"] in (
                "customers",
                "purchases",
            ):
                publishable = (
                    e
                    for e in content
                    if isinstance(e, tuple) and "customer_id" in dict(e)
                )
                expected.update(
                    (file["record_kind"], repr(element)) for element in publishable
                )
    actual = Counter()
    for row in rows(publishing.publish_record_files(spark, data_dir)):
        envelope = dict(parse_json(row["msg_value"]))
        assert list(envelope) == ["event_type", "timestamp", "data"]
        customer_id = dict(envelope["data"])["customer_id"]
        assert row["msg_key"] == (
            None if customer_id in (None, "") else str(customer_id)
        )
        actual[row["topic"], repr(envelope["data"])] += 1
    assert actual == expected and actual


def test_kafka_options_default_to_latest_offsets_and_acks_all():
    topic = KafkaTopic(
        "sales", "broker.example:9092", sink_options={"kafka.retries": "9"}
    )
    reader_options = topic.reader_options(topic.starting_offsets, tasks=64)
    assert (reader_options["subscribe"], reader_options["minPartitions"]) == (
        "sales",
        "64",
    )
    assert (reader_options["startingOffsets"], reader_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert json.loads(topic.reader_options({0: 5}, 1)["startingOffsets"]) == {
        "sales": {"0": 5}
    }
    writer_options = topic.writer_options()
    assert (
        writer_options.items()
        >= {"topic": "sales", "kafka.acks": "all", "kafka.retries": "9"}.items()
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    assert (
        kafka_records_to_messages(spark.createDataFrame([], kafka_schema)).schema
        == MESSAGE_SCHEMA
    )
