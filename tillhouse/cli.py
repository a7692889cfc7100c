"""Command-line interface for the warehouse's producers, streams, maintenance tasks and jobs."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators import event_log, producer, reports, serving, summary, upkeep
from tillhouse.plans.catalog import discover_jobs
from tillhouse.schemas import CUSTOMER_RECORDS, PURCHASE_RECORDS, RECORD_KINDS
from tillhouse.session import build_session, new_scratch_path
from tillhouse.sources import json_files
from tillhouse.sources.dataset import read_stored_tables
from tillhouse.sources.statements import build_keyspace_cql
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.sources.warehouse import DEFAULT_NAMESPACE, ConnectorWarehouse, Warehouse
from tillhouse.streaming import ingest
from tillhouse.streaming.catalog import (
    LIVE_TABLES,
    erase_customers_from_all_tables,
    start_live_table,
)
from tillhouse.streaming.progress import ingest_status
from tillhouse.streaming.runner import StreamRunner, all_or_none, await_streams
from tillhouse.tables import (
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    WAREHOUSE_TABLES,
)

_REPORTS = ((CUSTOMERS, reports.customer_report), (PURCHASES, reports.purchase_report))

_VALUE_PARSERS = {
    **{value_type: value_type for value_type in (str, int, float, Decimal)},
    **{value_type: value_type.fromisoformat for value_type in (date, datetime)},
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.command(spark or build_session(options.master, spark_conf), options)


def create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the namespace and its tables if they do not exist, then describe them."""
    warehouse = _get_warehouse(spark, options)
    warehouse.create()
    _write_or_print(warehouse.describe())


def cql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the CQL that creates the keyspace, its tables and their indexes."""
    print(build_keyspace_cql(options.namespace, options.replicas), end="")


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite customers, purchases and events with the tables in a data folder."""
    _get_warehouse(spark, options).load(*read_stored_tables(spark, options.data))


def produce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish synthetic customers, followed by their purchases."""
    counts = (options.customers, options.purchases)
    producer.seed_topics(
        spark, *_get_topics(options), *counts, options.seed, options.as_of
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish records unchanged from folders of JSON array files and report unreadable files."""
    folders = (options.customer_files, options.purchase_files)
    files = [
        folder and json_files.read_dump_folder(spark, folder) for folder in folders
    ]
    for name, (counts, unreadable) in producer.publish_files(
        *_get_topics(options), *files
    ).items():
        print(f"{name}: {counts.sent} sent, {counts.errors} errors")
        _write_or_print(unreadable, options.output and f"{options.output}/{name}")


def consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream both topics into the tables. Runs until interrupted if --interval is set."""
    runner = StreamRunner(spark, options.checkpoints, options.interval)
    if options.cassandra:
        sink = ConnectorWarehouse(options.namespace, host=options.cassandra)
    else:
        sink = _get_warehouse(spark, options)
    with all_or_none() as streams:
        streams += ingest.start_ingest(runner, *_get_topics(options), sink)
        if options.log_events:
            streams.append(ingest.start_event_log(runner, *_get_topics(options), sink))
    await_streams(*streams, stop=_stop_on_signal() if options.interval else None)


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show accepted, rejected and pending message counts for a running or stopped ingest."""
    status_df = ingest_status(_get_warehouse(spark, options), *_get_topics(options))
    _write_or_print(status_df.orderBy("topic", "msg_partition"), options.output)


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up current customers or purchases by one criterion or from a table of requests."""
    kwargs = _extract_kwargs(options, serving.look_up)
    kwargs["requests"] = options.requests and spark.read.parquet(options.requests)
    _write_or_print(
        serving.look_up(_get_warehouse(spark, options), **kwargs), options.output
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the current rows of the tables."""
    warehouse = _get_warehouse(spark, options)
    warehouse.create()
    _write_or_print(warehouse.sql(options.query), options.output)


def live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep live tables up to date from the topics, until interrupted if an interval is given."""
    runner = StreamRunner(spark, options.checkpoints, options.interval)
    warehouse = _get_warehouse(spark, options)
    with all_or_none() as streams:
        for name in options.tables:
            streams.append(
                start_live_table(name, runner, *_get_topics(options), warehouse)
            )
    await_streams(*streams, stop=_stop_on_signal() if options.interval else None)


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert records from a folder of JSON array dumps and report unreadable files."""
    kind = (
        CUSTOMER_RECORDS if options.kind == CUSTOMER_RECORDS.name else PURCHASE_RECORDS
    )
    files = json_files.read_dump_folder(spark, options.dumps)
    imported = json_files.import_dumps(files, kind, new_scratch_path(spark, "import"))
    upkeep.upsert_records(_get_warehouse(spark, options), imported.records, kind)
    _write_or_print(imported.unreadable_files, options.output)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild both denormalized purchase tables and the customer summary from purchases."""
    warehouse = _get_warehouse(spark, options)
    purchases_df = warehouse.table(PURCHASES).read(bookkeeping=True)
    for spec in (PURCHASES_BY_DATE, PURCHASES_BY_CATEGORY):
        upkeep.backfill_copy(warehouse.table(spec), purchases_df)
    warehouse.table(CUSTOMER_SUMMARY).replace(
        summary.summarize(purchases_df, options.as_of)
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each table's changes into a snapshot and list the superseded folders."""
    for table in map(_get_warehouse(spark, options).table, WAREHOUSE_TABLES):
        table.compact()
        for folder in table.remove_superseded():
            print(folder)


def replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay unprocessed events from the event log and count them by type and outcome."""
    outcomes_df = event_log.replay_unprocessed(_get_warehouse(spark, options))
    _write_or_print(outcomes_df.groupBy("event_type", "outcome").count())


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase customers from all tables. Exits with an error until the listed folders are removed."""
    ids_df = spark.read.text(options.ids).toDF("customer_id")
    erasures = erase_customers_from_all_tables(_get_warehouse(spark, options), ids_df)
    for erasure in erasures:
        print(
            f"{erasure.table_name}: {erasure.rows_removed} of {erasure.rows_before} rows erased"
        )
        for folder in erasure.old_folders:
            print(f"  still to remove: {folder}")
    if any(erasure.old_folders for erasure in erasures):
        raise SystemExit(
            "the erasure is incomplete: remove the folders above, then run it again"
        )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the current customers and purchases as JSON Lines."""
    warehouse = _get_warehouse(spark, options)
    for spec, kind in ((CUSTOMERS, CUSTOMER_RECORDS), (PURCHASES, PURCHASE_RECORDS)):
        print(
            json_files.export_json(warehouse.table(spec).read(), kind, options.output)
        )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show statistics for the current customers and purchases."""
    warehouse = _get_warehouse(spark, options)
    customer_report_df, purchase_report_df = (
        build_report(warehouse.table(spec).read()).select(
            lit(spec.name).alias("report"), "*"
        )
        for spec, build_report in _REPORTS
    )
    report_df = customer_report_df.unionByName(
        purchase_report_df, allowMissingColumns=True
    )
    _write_or_print(
        report_df.orderBy("report", "section", "rank_no", "label"), options.output
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a data folder. The job's parameters are exposed as command-line options."""
    job = discover_jobs()[options.job]
    _write_or_print(
        job(spark, options.data, **_extract_kwargs(options, job)), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as key=value"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *option_groups: Callable[[argparse.ArgumentParser], None]
    ):
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    for command in (create, compact, replay):
        add(command, _warehouse_options)
    add(cql, _keyspace_options)
    add(report, _warehouse_options, _output_option)
    add(sql, _warehouse_options, _output_option).add_argument("query")
    add(lookup, _warehouse_options, _lookup_options, _output_option)
    add(status, _warehouse_options, _topic_options, _output_option)
    add(publish, _topic_options, _record_file_options, _output_option)
    add(load, _warehouse_options).add_argument(
        "--data", required=True, help="data folder"
    )
    add(rebuild, _warehouse_options, _as_of_option)
    add(erase, _warehouse_options).add_argument(
        "--ids", required=True, help="one id per line"
    )
    add(export, _warehouse_options).add_argument(
        "--output", required=True, help="export folder"
    )
    add(produce, _topic_options, _as_of_option, _producer_options)
    add(consume, _topic_options, _stream_options, _consumer_options)
    add(live, _topic_options, _stream_options, _warehouse_options, _live_options)
    add(restore, _warehouse_options, _dump_options, _output_option)
    add(run, _job_options)
    return parser


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)


def _keyspace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument("--replicas", type=int, default=1)


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder for the result; else it is printed"
    )


def _lookup_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--requests", help="Parquet table of lookup requests")
    parser.add_argument(
        "--period", nargs=2, type=datetime.fromisoformat, metavar=("START", "END")
    )
    _add_parameter_options(parser, serving.look_up)


def _record_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--customer-files", help="folder of .json files")
    parser.add_argument("--purchase-files", help="folder of .json files")


def _as_of_option(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="default: now"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--bootstrap-servers", help="Kafka brokers, as host:port"
    )
    backend_group.add_argument(
        "--topic-folder", help="folder that stands in for the brokers"
    )
    parser.add_argument("--customer-topic", default=CUSTOMER_RECORDS.name)
    parser.add_argument("--purchase-topic", default=PURCHASE_RECORDS.name)
    parser.add_argument(
        "--rejects", help="Parquet folder for messages too large to publish"
    )
    parser.add_argument(
        "--starting-offsets",
        choices=["earliest", "latest"],
        help="where a new consumer joins; by default latest on Kafka and earliest in a folder",
    )


def _producer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--customers", type=int, required=True)
    parser.add_argument("--purchases", type=int, required=True)
    parser.add_argument(
        "--seed", type=int, required=True, help="the same seed gives the same ids"
    )


def _consumer_options(parser: argparse.ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--warehouse", help="folder of the warehouse")
    sink_group.add_argument(
        "--cassandra", metavar="HOST", help="write through its Spark connector"
    )
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument(
        "--log-events", action="store_true", help="also fill the event log"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", required=True, help="shared folder for the streams"
    )
    parser.add_argument("--interval", help='time between batches, such as "30 seconds"')


def _live_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "tables", nargs="+", choices=[spec.name for spec in LIVE_TABLES]
    )


def _dump_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=[kind.name for kind in RECORD_KINDS])
    parser.add_argument("--dumps", required=True, help="folder of .json files")


def _job_options(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        subparser = jobs.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("--data", required=True, help="data folder")
        _output_option(subparser)
        _add_parameter_options(subparser, job)


def _add_parameter_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add an option for each optional parameter of `func` that has a supported type."""
    for name, parameter in inspect.signature(func).parameters.items():
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is not parameter.empty and value_type in _VALUE_PARSERS:
            flag = f"--{name.replace('_', '-')}"
            help_text = f"default: {parameter.default}"
            parser.add_argument(flag, type=_VALUE_PARSERS[value_type], help=help_text)


def _extract_kwargs(options: argparse.Namespace, func: Callable) -> dict[str, object]:
    """Return the options that are set and match optional parameters of `func`."""
    parameters = inspect.signature(func).parameters.values()
    values = {
        p.name: getattr(options, p.name, None)
        for p in parameters
        if p.default != p.empty
    }
    return {name: value for name, value in values.items() if value is not None}


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _get_topics(options: argparse.Namespace) -> list[Topic]:
    names = (options.customer_topic, options.purchase_topic)
    if options.bootstrap_servers:
        topic_cls, location = KafkaTopic, options.bootstrap_servers
    else:
        topic_cls, location = FolderTopic, options.topic_folder
    starting_offsets = options.starting_offsets or topic_cls.starting_offsets
    return [
        topic_cls(name, location, starting_offsets, rejects=options.rejects)
        for name in names
    ]


def _stop_on_signal() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _write_or_print(df: DataFrame, output_path: str | None = None) -> None:
    """Write `df` to a new Parquet folder, or print it untruncated, one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    print(*df.columns, sep="|")
    for row in df.select(
        *(df[name].cast("string") for name in df.columns)
    ).toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="|")
