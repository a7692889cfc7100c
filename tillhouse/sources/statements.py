"""Generate Spark SQL view queries and CQL DDL for using the warehouse tables in other tools."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tillhouse.sources.keyed_table import DELETED_COL, PRECEDENCE_COLUMNS, KeyedTable
from tillhouse.tables import WAREHOUSE_TABLES, TableSpec

# Ids are opaque text, since producers do not always send UUIDs.
_CQL_TYPES = {
    StringType: "text",
    IntegerType: "int",
    LongType: "bigint",
    DecimalType: "decimal",
    BooleanType: "boolean",
    DateType: "date",
    TimestampType: "timestamp",
}


def build_current_rows_sql(table: KeyedTable) -> str:
    """Build a query equivalent to `KeyedTable.read` over the table's currently active commits.

    Small deltas are joined to the snapshot, which Spark can do without shuffling it. With large
    deltas, those joins would scan and shuffle it twice, so all versions are ranked in one pass.
    """
    spec = table.spec
    columns = ", ".join(spec.columns)
    key_columns = ", ".join(spec.key)
    order_by = ", ".join(f"{name} DESC" for name in PRECEDENCE_COLUMNS)

    def build_scan_sql(path_glob: str, *extra_columns: str) -> str:
        escaped_glob = path_glob.replace("`", "``")
        select_list = ", ".join(
            [columns, *PRECEDENCE_COLUMNS, DELETED_COL, *extra_columns]
        )
        return f"(SELECT {select_list} FROM parquet.`{escaped_glob}`)"

    def build_latest_sql(versions_sql: str) -> str:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {key_columns} ORDER BY {order_by})"
        )
        ranked_sql = f"SELECT *, {rank_expr} AS _rank FROM {versions_sql}"
        return f"SELECT {columns} FROM ({ranked_sql}) WHERE _rank = 1 AND NOT {DELETED_COL}"

    def build_single_pass_sql(snapshot_glob: str, delta_glob: str) -> str:
        # Snapshot duplicates remain until their key is updated, but delta rows are deduplicated.
        # The file row index breaks ties, so tasks can drop duplicate deltas before the shuffle.
        scans = build_scan_sql(snapshot_glob, "NULL AS _place"), build_scan_sql(
            delta_glob, "_metadata.row_index AS _place"
        )
        ranked_sql = (
            "SELECT *, rank() OVER versions AS _rank, row_number() OVER versions AS _copy "
            f"FROM ({' UNION ALL '.join(scans)}) "
            f"WINDOW versions AS (PARTITION BY {key_columns} ORDER BY {order_by}, _place)"
        )
        is_current = "_rank = 1 AND (_copy = 1 OR _place IS NULL)"
        return f"SELECT {columns} FROM ({ranked_sql}) WHERE {is_current} AND NOT {DELETED_COL}"

    snapshot_glob, delta_glob = table.path_patterns()
    if snapshot_glob and delta_glob and table.has_many_changes():
        return build_single_pass_sql(snapshot_glob, delta_glob)
    if snapshot_glob and delta_glob:
        join_condition = " AND ".join(
            f"stored.{name} <=> changed.{name}" for name in spec.key
        )
        unchanged_clause, matched_clause = (
            f"FROM {build_scan_sql(snapshot_glob)} stored {join_type} JOIN {build_scan_sql(delta_glob)} changed ON {join_condition}"
            for join_type in ("ANTI", "SEMI")
        )
        versions_sql = (
            f"(SELECT * {matched_clause} UNION ALL {build_scan_sql(delta_glob)})"
        )
        return f"SELECT {columns} {unchanged_clause} UNION ALL {build_latest_sql(versions_sql)}"
    if snapshot_glob or delta_glob:
        return (
            build_latest_sql(build_scan_sql(delta_glob))
            if delta_glob
            else f"SELECT {columns} FROM {build_scan_sql(snapshot_glob)}"
        )
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in spec.schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


def build_keyspace_cql(keyspace: str, replication_factor: int = 1) -> str:
    """Build CQL that creates the keyspace, warehouse tables and indexes if they do not exist."""
    replication = {"class": "SimpleStrategy", "replication_factor": replication_factor}
    statements = [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication}"
    ]
    for spec in WAREHOUSE_TABLES:
        table_name = f"{keyspace}.{spec.name}"
        statements.append(_build_table_cql(table_name, spec))
        statements += [
            f"CREATE INDEX IF NOT EXISTS ON {table_name} ({column})"
            for column in spec.indexed
        ]
    return "".join(f"{statement};\n" for statement in statements)


def _build_table_cql(table_name: str, spec: TableSpec) -> str:
    column_defs = [
        f"{field.name} {_CQL_TYPES[type(field.dataType)]}" for field in spec.schema
    ]
    body = ",\n  ".join([*column_defs, f"PRIMARY KEY ({', '.join(spec.key)})"])
    clustering_order = ", ".join(map(" ".join, spec.clustering))
    options = (
        f" WITH CLUSTERING ORDER BY ({clustering_order})" if clustering_order else ""
    )
    return f"CREATE TABLE IF NOT EXISTS {table_name} (\n  {body}\n){options}"
