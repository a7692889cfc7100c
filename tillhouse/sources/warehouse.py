"""A namespace of keyed tables, backed by Parquet or a database connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, least, lit, unix_micros

from tillhouse.relational.versions import POSITION_COL, get_latest_by_key
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.statements import build_current_rows_sql
from tillhouse.tables import WAREHOUSE_TABLES, TableSpec

DEFAULT_NAMESPACE = "shop"

# Column that passes each row's write timestamp to the connector, in microseconds.
WRITE_TIME = "write_time"


class Warehouse:
    """The keyed tables under `<location>/<namespace>`.

    The table directories are the source of truth, so no catalog is required. After `create`, SQL
    and dashboard tools can also query each table's current rows through the view
    `<namespace>.<table>`. Every write from a session using that catalog refreshes the view.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = DEFAULT_NAMESPACE
    ):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(
                f"a namespace has only letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/")
        self.root = f"{self.location}/{namespace}"
        self._tables: dict[str, KeyedTable] = {}

    def table(self, spec: TableSpec) -> KeyedTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = KeyedTable(
                self.spark, self.root, spec, self._follow_commit
            )
        return self._tables[spec.name]

    def create(self) -> None:
        """Create the namespace and its six tables if missing, leaving existing data unchanged."""
        location = _quote_sql_string(self._full_path(self.root))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )
        for spec in WAREHOUSE_TABLES:
            if self._owns_view(spec) or not self.spark.catalog.tableExists(
                self._name(spec)
            ):
                self._declare(self.table(spec))

    def load(self, *table_data: tuple[TableSpec, DataFrame]) -> None:
        """Overwrite multiple tables in parallel."""
        run_in_parallel(
            self.spark, lambda pair: self.table(pair[0]).replace(pair[1]), table_data
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references the created tables as `{namespace}.<table>`."""
        return self.spark.sql(query.replace("{namespace}", self.namespace))

    def describe(self) -> DataFrame:
        """Return one row per table with its key and column count from the catalog, and row count."""
        return reduce(DataFrame.unionByName, map(self._description, WAREHOUSE_TABLES))

    def _description(self, spec: TableSpec) -> DataFrame:
        properties = self._properties(spec)
        columns = self.spark.table(self._name(spec)).columns
        df = self.table(spec).read()
        return df.agg(
            lit(spec.name).alias("table_name"),
            lit(properties["partition_key"]).alias("partition_key"),
            lit(properties["clustering_order"] or None)
            .cast("string")
            .alias("clustering_order"),
            lit(len(columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    def _declare(self, table: KeyedTable) -> None:
        spec = table.spec
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self._name(spec)}
            TBLPROPERTIES (
                warehouse_root = {_quote_sql_string(self._full_path(self.root))},
                partition_key = '{spec.partition_key}',
                clustering_order = '{", ".join(map(" ".join, spec.clustering))}'
            )
            AS {build_current_rows_sql(table)}
            """)

    def _follow_commit(self, table: KeyedTable) -> None:
        if self._owns_view(table.spec):
            self._declare(table)

    def _owns_view(self, spec: TableSpec) -> bool:
        if spec not in WAREHOUSE_TABLES or not self.spark.catalog.tableExists(
            self._name(spec)
        ):
            return False
        return self._properties(spec).get("warehouse_root") == self._full_path(
            self.root
        )

    def _properties(self, spec: TableSpec) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._name(spec)}").collect())

    def _name(self, spec: TableSpec) -> str:
        return f"{self.namespace}.{spec.name}"

    def _full_path(self, path: str) -> str:
        return Folder(self.spark, path).full_path()


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


@dataclass(frozen=True)
class ConnectorWarehouse:
    """An ingestion sink for a database that treats inserts as upserts by primary key.

    The tables must already exist, as defined by `statements.build_keyspace_cql`, and the connector
    must be on Spark's classpath. Values in `options` may use the placeholders `{namespace}`,
    `{table}` and `{host}`. The defaults target the Spark Cassandra Connector.
    """

    namespace: str = DEFAULT_NAMESPACE
    connector: str = "org.apache.spark.sql.cassandra"
    options: Mapping[str, str] = field(
        default_factory=lambda: {
            "keyspace": "{namespace}",
            "table": "{table}",
            "spark.cassandra.connection.host": "{host}",
            "writetime": WRITE_TIME,
        }
    )
    host: str = "localhost"

    def table(self, spec: TableSpec) -> "ConnectorTable":
        placeholders = {
            "namespace": self.namespace,
            "table": spec.name,
            "host": self.host,
        }
        options = {
            key: value.format_map(placeholders) for key, value in self.options.items()
        }
        return ConnectorTable(spec, self.connector, options)


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a `ConnectorWarehouse`."""

    spec: TableSpec
    connector: str
    options: Mapping[str, str]

    def upsert(self, df: DataFrame, write_id: str | None = None) -> None:
        """Upsert the latest row per key. The write is idempotent, so `write_id` is unused.

        `WRITE_TIME` is the message timestamp (millisecond precision) plus its partition number as a
        microsecond tiebreaker, so the database keeps the newest version despite out-of-order writes.
        """
        write_time = unix_micros(current_timestamp())
        if POSITION_COL in df.columns:
            df = get_latest_by_key(df, self.spec.key)
            position = col(POSITION_COL)
            tiebreaker = least(position["msg_partition"], lit(999))
            write_time = unix_micros(position["msg_time"]) + tiebreaker
        output_df = df.select(*self.spec.columns, write_time.alias(WRITE_TIME))
        writer = output_df.write.format(self.connector)
        writer.options(**self.options).mode("append").save()

    def compact_if_due(self) -> None:
        """Do nothing; the database handles its own compaction."""
