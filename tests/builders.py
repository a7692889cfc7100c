"""Test data builders and helpers. All people, addresses and messages are synthetic."""

import json
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import MESSAGE_SCHEMA
from tillhouse.sources.topics import FolderTopic


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


NEW_YEAR = utc(2025, 1, 1)


def customer(customer_id="c1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Robin",
        "last_name": "Vale",
        "email": f"{customer_id}@shop.example",
        "phone": None,
        "address": "7 Mill Lane",
        "city": "Varnmouth",
        "state": "Fenland",
        "country": "USA",
        "zip_code": "01970",
        "date_of_birth": date(1988, 2, 29),
        "gender": "Other",
        "created_at": utc(2023, 4, 5, 6, 7, 8),
        "updated_at": utc(2024, 1, 2, 3, 4, 5, 678901),
    } | changes


def purchase(purchase_id="p1", **changes) -> dict:
    return {
        "customer_id": "c1",
        "purchase_id": purchase_id,
        "product_name": "Teal Planter",
        "product_category": "House & Yard",
        "product_price": Decimal("24.50"),
        "quantity": 2,
        "total_amount": Decimal("47.63"),
        "purchase_date": utc(2024, 3, 1, 23, 30),
        "payment_method": "Cash",
        "store_location": "Oakport, OA",
        "discount_amount": Decimal("4.90"),
        "tax_amount": Decimal("3.53"),
        "created_at": utc(2024, 3, 2, 0, 10),
    } | changes


def to_json_string(value, **options) -> str:
    def json_default(obj):
        return float(obj) if isinstance(obj, Decimal) else obj.isoformat()

    return json.dumps(value, default=json_default, **options)


def make_message(
    offset: int, payload, minute: float = 0, partition: int = 0, **envelope
) -> dict:
    """Build a message sent `minute` minutes into 2025. Only dict payloads get a JSON envelope."""
    sent_at = NEW_YEAR + timedelta(minutes=minute)
    if isinstance(payload, dict):
        payload = to_json_string(
            {"event_type": "any", "timestamp": sent_at, "data": payload} | envelope
        )
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": sent_at,
        "msg_key": None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_arrow_table(records: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, records: list[dict], schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by `sort_columns` if given."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls last."""
    columns = columns or df.columns
    return [tuple(row.values()) for row in rows(df.select(*columns), *columns)]


def publish_messages(topic: FolderTopic, messages: list[dict] | pa.Table) -> None:
    """Append messages to a topic as one Parquet file, preserving their offsets."""
    topic_dir = Path(topic.path)
    topic_dir.mkdir(parents=True, exist_ok=True)
    table = (
        messages
        if isinstance(messages, pa.Table)
        else make_arrow_table(messages, MESSAGE_SCHEMA)
    )
    pq.write_table(
        table, topic_dir / f"delivery-{len(list(topic_dir.iterdir()))}.parquet"
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_parquet_scans(df: DataFrame) -> int:
    """Count the Parquet scans in the physical plan. `df` must not have been executed yet."""
    return len(
        re.findall(r"^\(\d+\) Scan parquet", get_physical_plan(df), re.MULTILINE)
    )
