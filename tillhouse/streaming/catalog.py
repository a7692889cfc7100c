"""Registry of live tables, configured to use a warehouse's customer and purchase tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.upkeep import ErasureResult, erase_customers
from tillhouse.schemas import STRING, build_schema
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import conversion, monitors, relays, sessions, totals
from tillhouse.streaming.runner import StreamRunner
from tillhouse.tables import (
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PURCHASES,
    WAREHOUSE_TABLES,
    TableSpec,
)

LIVE_TABLES = (
    CUSTOMER_SUMMARY,
    totals.DAILY_CATEGORY_REVENUE,
    monitors.TOPIC_THROUGHPUT,
    monitors.VELOCITY_ALERTS,
    relays.MESSAGE_ARCHIVE,
    relays.PURCHASE_VERSIONS,
    relays.ENRICHED_PURCHASES,
    sessions.PURCHASE_SESSIONS,
    conversion.SIGNUP_CONVERSION,
)

_EXISTING_CUSTOMERS = TableSpec(
    "signup_conversion_known", build_schema(customer_id=STRING), "customer_id"
)

# All tables that may contain customers' personal data.
PERSONAL_DATA_TABLES = (
    *WAREHOUSE_TABLES,
    *(
        spec
        for spec in LIVE_TABLES
        if "customer_id" in spec.columns and spec not in WAREHOUSE_TABLES
    ),
    *(
        spec
        for module in (totals, monitors, sessions, conversion)
        for spec in module.WORKING_TABLES
    ),
    relays.MESSAGE_ARCHIVE,
    _EXISTING_CUSTOMERS,
)


def start_live_table(
    name: str,
    runner: StreamRunner,
    customer_topic: Topic,
    purchase_topic: Topic,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Start the streaming query that populates the named table in `LIVE_TABLES`.

    Totals are bootstrapped from the purchases in the warehouse when the query first starts.
    Customers that already exist at that point do not count as sign-ups.
    """
    match name:
        case CUSTOMER_SUMMARY.name:
            history = warehouse.table(PURCHASES).read(bookkeeping=True)
            return totals.start_customer_summary(
                runner, purchase_topic, warehouse, history
            )
        case totals.DAILY_CATEGORY_REVENUE.name:
            history = warehouse.table(PURCHASES).read(bookkeeping=True)
            return totals.start_daily_revenue(
                runner, purchase_topic, warehouse, history
            )
        case monitors.TOPIC_THROUGHPUT.name:
            return monitors.start_throughput(
                runner, customer_topic, purchase_topic, warehouse
            )
        case monitors.VELOCITY_ALERTS.name:
            return monitors.start_velocity_alerts(runner, purchase_topic, warehouse)
        case relays.MESSAGE_ARCHIVE.name:
            return relays.start_archive(runner, purchase_topic, warehouse)
        case relays.PURCHASE_VERSIONS.name:
            return relays.start_deduplication(runner, purchase_topic, warehouse)
        case relays.ENRICHED_PURCHASES.name:
            read_customers = warehouse.table(CUSTOMERS).read
            return relays.start_enrichment(
                runner, purchase_topic, read_customers, warehouse
            )
        case sessions.PURCHASE_SESSIONS.name:
            return sessions.start_sessions(runner, purchase_topic, warehouse)
        case conversion.SIGNUP_CONVERSION.name:
            existing_customers = _get_or_create_customer_snapshot(warehouse)
            return conversion.start_signup_conversion(
                runner, customer_topic, purchase_topic, existing_customers, warehouse
            )
    raise ValueError(f"no live table is called {name!r}")


def erase_customers_from_all_tables(
    warehouse: Warehouse, customer_ids: DataFrame
) -> list[ErasureResult]:
    """Erase customers from all `PERSONAL_DATA_TABLES` in use, then recompute daily revenue."""
    tables = [
        table for table in map(warehouse.table, PERSONAL_DATA_TABLES) if table.commits()
    ]
    erasure_results = erase_customers(tables, customer_ids)
    totals.recompute_daily_revenue(warehouse)
    return erasure_results


def _get_or_create_customer_snapshot(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of customer IDs, taken once because ingestion keeps adding customers."""
    snapshot_table = warehouse.table(_EXISTING_CUSTOMERS)
    if not snapshot_table.commits():
        snapshot_table.replace(warehouse.table(CUSTOMERS).read())
    return snapshot_table.read()
