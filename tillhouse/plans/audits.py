"""Data quality audit jobs for the topics and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import quality, topic_health
from tillhouse.operators.envelopes import transform_and_union_topics
from tillhouse.operators.identities import resolve_identities
from tillhouse.operators.reconcile import find_mismatches, build_purchase_tables
from tillhouse.plans import AS_OF
from tillhouse.relational.frames import write_table
from tillhouse.schemas import PURCHASE_RECORDS, RECORD_KINDS
from tillhouse.session import workspace
from tillhouse.sources.dataset import read_input, read_messages


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts per topic, the error count and messages per minute."""
    return topic_health.compute_ingest_statistics(*_read_all_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by any target table, with the reason and raw bytes."""
    rejected_df = transform_and_union_topics(
        *_read_all_messages(spark, data_dir), topic_health.quarantined
    )
    with workspace(spark, "quarantine") as output_dir:
        return write_table(rejected_df, f"{output_dir}/quarantine")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields and JSON types to detect schema drift."""
    return transform_and_union_topics(
        *_read_all_messages(spark, data_dir), topic_health.field_drift
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets, redeliveries and out-of-order timestamps."""
    return transform_and_union_topics(
        *_read_all_messages(spark, data_dir), topic_health.offset_audit
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile purchase arrival lag and the number of purchase days each day's messages affect."""
    return topic_health.profile_late_arrivals(
        read_messages(spark, data_dir, PURCHASE_RECORDS)
    )


def reconcile_purchase_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that differ across the three tables built from the purchase topic."""
    return find_mismatches(
        *build_purchase_tables(read_messages(spark, data_dir, PURCHASE_RECORDS))
    )


def customer_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality rule violations for each stored customer."""
    customers = read_input(spark, data_dir, "stored_customers")
    return quality.find_customer_violations(customers, AS_OF.date())


def purchase_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, category, range and amount rule violations for each stored purchase."""
    return quality.find_purchase_violations(
        read_input(spark, data_dir, "stored_purchases"),
        read_input(spark, data_dir, "stored_customers"),
        read_input(spark, data_dir, "category_rules"),
    )


def find_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales repeated under a new ID within a minute, which key-based deduplication misses."""
    return quality.find_duplicate_charges(
        read_input(spark, data_dir, "stored_purchases")
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    return resolve_identities(read_input(spark, data_dir, "stored_customers"))


def _read_all_messages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_messages(spark, data_dir, kind) for kind in RECORD_KINDS]
