"""Warehouse deployment: create tables, load historical data and start both ingestion streams."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.copies import TARGET_TABLES_BY_KIND
from tillhouse.operators.upkeep import backfill_copy
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Folder
from tillhouse.sources.statements import build_keyspace_cql
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import ConnectorWarehouse, Warehouse
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.runner import StreamRunner, all_or_none
from tillhouse.tables import CUSTOMERS, PURCHASES, TableSpec

CQL_FILE = "keyspace.cql"

# A dashboard query for `Warehouse.sql`.
SALES_BY_STATE_SQL = """
SELECT
    buyer.customer_id IS NOT NULL AS known_customer,
    state,
    product_category,
    count(*) AS buyers,
    sum(purchases) AS purchases,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT customer_id, product_category, count(*) AS purchases, sum(total_amount) AS revenue
    FROM {namespace}.purchases
    GROUP BY customer_id, product_category
) AS sales
LEFT JOIN {namespace}.customers AS buyer ON buyer.customer_id = sales.customer_id
GROUP BY ALL
"""


def deploy_pipeline(
    runner: StreamRunner,
    customer_topic: Topic,
    purchase_topic: Topic,
    warehouse: Warehouse,
    customers: DataFrame,
    purchases: DataFrame,
    external_host: str | None = None,
) -> list[StreamingQuery]:
    """Create the warehouse, backfill tables that have no commits, and start ingestion.

    Safe to call on every startup. The tables' CQL is written to `CQL_FILE` in the warehouse root.
    If `external_host` is set, also ingest into that database; the CQL must be run there first.
    """
    warehouse.create()
    root = Folder(warehouse.spark, warehouse.root)
    if not root.exists(CQL_FILE):
        root.write(CQL_FILE, build_keyspace_cql(warehouse.namespace).encode())

    def backfill_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if table.commits():
            return
        if spec in (CUSTOMERS, PURCHASES):
            table.replace(customers if spec is CUSTOMERS else purchases)
        else:
            backfill_copy(table, purchases)

    run_in_parallel(
        runner.spark,
        backfill_table,
        [spec for targets in TARGET_TABLES_BY_KIND.values() for spec in targets],
    )
    with all_or_none() as queries:
        queries += start_ingest(runner, customer_topic, purchase_topic, warehouse)
        if external_host:
            external_warehouse = ConnectorWarehouse(
                warehouse.namespace, host=external_host
            )
            external_runner = replace(
                runner, checkpoint_root=runner.checkpoint("external")
            )
            queries += start_ingest(
                external_runner, customer_topic, purchase_topic, external_warehouse
            )
    return queries
