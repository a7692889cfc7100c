"""Helpers for comparing Spark and DuckDB query results, ignoring row order."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.dataset import INPUT_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with spilling disabled, exposing the tables in `data_dir` as views."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, comparing floats with a relative tolerance."""
    actual = actual_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts, expected_counts = (
        Counter(zip(*t.select(exact_columns).to_pydict().values()))
        for t in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    for name in float_columns:
        for a, b in zip(
            *(t.sort_by(sort_keys)[name].to_pylist() for t in (actual, expected))
        ):
            assert a == b or abs(a - b) <= 1e-9 * abs(b), name


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
