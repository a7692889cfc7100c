"""Jobs that run a streaming application over the archived topics and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import PURCHASE_RECORDS
from tillhouse.sources.dataset import get_input_topic, get_input_topics, read_input
from tillhouse.streaming import conversion, monitors, relays, sessions, totals
from tillhouse.streaming.runner import await_streams, stream_workspace
from tillhouse.tables import CUSTOMER_SUMMARY


def stream_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per category, handling late-arriving and corrected purchases."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    with stream_workspace(spark, "daily-revenue") as (runner, warehouse):
        await_streams(totals.start_daily_revenue(runner, topic, warehouse))
        return warehouse.table(totals.DAILY_CATEGORY_REVENUE).read()


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-customer summary from the purchase topic."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    with stream_workspace(spark, "live-summary") as (runner, warehouse):
        await_streams(totals.start_customer_summary(runner, topic, warehouse))
        return warehouse.table(CUSTOMER_SUMMARY).read()


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries, rejections and bytes for both topics in one-minute windows."""
    with stream_workspace(spark, "throughput") as (runner, warehouse):
        await_streams(
            monitors.start_throughput(runner, *get_input_topics(data_dir), warehouse)
        )
        return warehouse.table(monitors.TOPIC_THROUGHPUT).read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers who send at least five distinct purchases within ten minutes."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    with stream_workspace(spark, "velocity") as (runner, warehouse):
        await_streams(monitors.start_velocity_alerts(runner, topic, warehouse))
        return warehouse.table(monitors.VELOCITY_ALERTS).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so append-only consumers get each purchase version exactly once."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    with stream_workspace(spark, "resends") as (runner, warehouse):
        await_streams(relays.start_deduplication(runner, topic, warehouse))
        purchase_versions = warehouse.table(relays.PURCHASE_VERSIONS).versions()
        return purchase_versions.select(*PURCHASE_RECORDS.columns)


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed purchases with the stored customer's city, state and gender."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)

    def load_customers() -> DataFrame:
        return read_input(spark, data_dir, "stored_customers")

    with stream_workspace(spark, "enrichment") as (runner, warehouse):
        await_streams(relays.start_enrichment(runner, topic, load_customers, warehouse))
        return warehouse.table(relays.ENRICHED_PURCHASES).read()


def stream_signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each new customer's purchases within one day of signup."""
    stored_customers = read_input(spark, data_dir, "stored_customers")
    topics = get_input_topics(data_dir)
    with stream_workspace(spark, "conversion") as (runner, warehouse):
        await_streams(
            conversion.start_signup_conversion(
                runner, *topics, stored_customers, warehouse
            )
        )
        return warehouse.table(conversion.SIGNUP_CONVERSION).read()


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases, splitting on inactivity gaps over 30 minutes."""
    topic = get_input_topic(data_dir, PURCHASE_RECORDS)
    with stream_workspace(spark, "sessions") as (runner, warehouse):
        await_streams(sessions.start_sessions(runner, topic, warehouse))
        return warehouse.table(sessions.PURCHASE_SESSIONS).read()
