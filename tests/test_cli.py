import re
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    to_json_string,
    customer,
    publish_messages,
    make_message,
    purchase,
    collect_sorted,
)
from tillhouse.cli import main
from tillhouse.plans.catalog import discover_jobs
from tillhouse.schemas import PURCHASE_RECORDS
from tillhouse.sources.json_files import read_export
from tillhouse.sources.topics import FolderTopic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.catalog import LIVE_TABLES
from tillhouse.streaming.totals import DAILY_CATEGORY_REVENUE
from tillhouse.tables import CUSTOMER_SUMMARY, WAREHOUSE_TABLES


def find_files_containing(customer_id, warehouse) -> list[Path]:
    files = Path(warehouse.root).rglob("*.parquet")
    return [
        file for file in files if customer_id in str(pq.read_table(file).to_pylist())
    ]


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that adds the warehouse, topic and checkpoint arguments as needed."""
    topic_args = ["--topic-folder", str(tmp_path / "topics")]
    stream_args = [*topic_args, "--checkpoints", str(tmp_path / "checkpoints")]
    required_args = {"live": stream_args, "consume": stream_args, "status": topic_args}
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    return lambda name, *args: main(
        [name, *args, *warehouse_args, *required_args.get(name, [])], spark
    )


@pytest.fixture
def topics(tmp_path):
    folder_topics = [
        FolderTopic(name, str(tmp_path / "topics"))
        for name in ("customers", "purchases")
    ]
    for topic in folder_topics:
        publish_messages(topic, [])
    return folder_topics


def test_end_to_end_workflow(spark, tmp_path, capsys, start_new_run):
    topic_args = ["--topic-folder", str(tmp_path / "topics")]
    warehouse_args = ["--warehouse", str(tmp_path), "--namespace", "command_line"]
    warehouse = Warehouse(spark, str(tmp_path), "command_line")

    main(
        [
            "produce",
            *topic_args,
            "--customers",
            "20",
            "--purchases",
            "300",
            "--seed",
            "1",
        ],
        spark,
    )
    main(
        [
            "consume",
            *topic_args,
            *warehouse_args,
            "--checkpoints",
            str(tmp_path),
            "--log-events",
        ],
        spark,
    )
    main(["rebuild", *warehouse_args], spark)
    main(["compact", *warehouse_args], spark)
    main(["create", *warehouse_args], spark)
    main(["report", *warehouse_args], spark)
    row_counts = [
        spark.table(f"command_line.{spec.name}").count() for spec in WAREHOUSE_TABLES
    ]
    assert row_counts == [20, 300, 300, 300, 20, 320]
    assert re.search(r"total_purchases\|.*300\.00", capsys.readouterr().out)

    erased_customer = warehouse.table(CUSTOMER_SUMMARY).read().first()
    (tmp_path / "ids.txt").write_text(f"{erased_customer.customer_id}\n")
    start_new_run()
    erase_args = ["erase", *warehouse_args, "--ids", str(tmp_path / "ids.txt")]
    with pytest.raises(SystemExit, match="incomplete"):
        main(erase_args, spark)
    for directory in re.findall("still to remove: (.*)", capsys.readouterr().out):
        shutil.rmtree(tmp_path / Path(directory).relative_to(tmp_path))
    assert not find_files_containing(erased_customer.customer_id, warehouse)
    main(["export", *warehouse_args, "--output", str(tmp_path / "export")], spark)
    exported_df = read_export(spark, PURCHASE_RECORDS, str(tmp_path / "export"))
    assert exported_df.count() == 300 - erased_customer.total_purchases


def test_live_totals_are_initialized_from_restored_dumps(spark, tmp_path, capsys):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    (dump_dir / "good.json").write_text(
        to_json_string([purchase("p1"), purchase("p2")], indent=2)
    )
    # Simulate a truncated JSON file.
    (dump_dir / "cut.json").write_text("[{")
    correction = make_message(0, purchase("p2", total_amount=2.37))
    publish_messages(FolderTopic("purchases", str(tmp_path)), [correction])
    warehouse_args = ["--warehouse", str(tmp_path)]
    stream_args = [
        "--topic-folder",
        str(tmp_path),
        "--checkpoints",
        str(tmp_path / "checkpoints"),
    ]

    main(["restore", "purchases", *warehouse_args, "--dumps", str(dump_dir)], spark)
    main(["live", "daily_category_revenue", *warehouse_args, *stream_args], spark)
    assert "cut.json" in capsys.readouterr().out
    totals_df = Warehouse(spark, str(tmp_path)).table(DAILY_CATEGORY_REVENUE).read()
    assert collect_sorted(totals_df, "purchases", "revenue") == [(2, 50)]


def test_live_summary_stays_correct_after_rebuild(command, topics, warehouse):
    publish_messages(topics[1], [make_message(0, purchase("p1"))])
    command("live", "customer_summary")
    publish_messages(topics[1], [make_message(1, purchase("p2"))])
    for args in (["consume"], ["rebuild"], ["live", "customer_summary"]):
        command(*args)
    summary_df = warehouse.table(CUSTOMER_SUMMARY).read()
    assert collect_sorted(summary_df, "total_purchases", "total_spent") == [
        (2, Decimal("95.26"))
    ]


def test_erase_removes_customer_from_live_tables_and_streams_resume(
    command, topics, warehouse, tmp_path
):
    publish_messages(topics[0], [make_message(0, customer("leaver"))])
    purchases = [
        purchase(f"p{n}", customer_id="leaver" if n else "stays") for n in range(7)
    ]
    malformed_message = make_message(7, "not json") | {"msg_key": b"leaver"}
    publish_messages(
        topics[1],
        [
            *(make_message(n, row, 1) for n, row in enumerate(purchases)),
            malformed_message,
        ],
    )
    command("live", *(spec.name for spec in LIVE_TABLES))
    (tmp_path / "ids.txt").write_text("leaver\n")
    command("erase", "--ids", str(tmp_path / "ids.txt"))
    assert not find_files_containing("leaver", warehouse) and find_files_containing(
        "stays", warehouse
    )

    publish_messages(
        topics[1],
        [make_message(8, purchase("p1", customer_id="leaver", total_amount=5), 2)],
    )
    command("live", CUSTOMER_SUMMARY.name, DAILY_CATEGORY_REVENUE.name)
    summary_df, daily_df = (
        warehouse.table(s).read() for s in (CUSTOMER_SUMMARY, DAILY_CATEGORY_REVENUE)
    )
    assert collect_sorted(summary_df, "total_purchases", "total_spent") == [
        (1, 5),
        (1, Decimal("47.63")),
    ]
    assert collect_sorted(daily_df, "purchases", "revenue") == [(2, Decimal("52.63"))]


def test_user_files_can_be_published_tracked_and_queried(
    spark, command, topics, tmp_path, capsys
):
    (tmp_path / "people.json").write_text(
        to_json_string([customer(f"c{n}") for n in range(250)] + [7])
    )
    (tmp_path / "empty.json").touch()
    main(
        [
            "publish",
            "--topic-folder",
            topics[0].root,
            "--customer-files",
            str(tmp_path),
        ],
        spark,
    )
    assert (
        capsys.readouterr().out
        == "customers: 250 sent, 1 errors\nfile_name\nempty.json\n"
    )

    command("consume")
    publish_messages(topics[1], [make_message(0, purchase())] * 2)
    command("status", "--output", str(tmp_path / "status"))
    status = spark.read.parquet(str(tmp_path / "status")).groupBy("topic")
    assert collect_sorted(status.sum("accepted", "waiting")) == [
        ("customers", 250, 0),
        ("purchases", 0, 1),
    ]
    command("lookup", "--city", "Varnmouth")
    assert len(capsys.readouterr().out.splitlines()) == 1 + 250
    command(
        "sql",
        "SELECT count(*) AS n FROM {namespace}.purchases",
        "--namespace",
        "unused",
    )
    assert capsys.readouterr().out == "n\n0\n"


def test_run_accepts_job_specific_parameters(spark, odd_data, capsys):
    main(["run", "purchases_in_date_range", "--data", odd_data, "--limit", "3"], spark)
    _, *lines = capsys.readouterr().out.splitlines()
    assert sorted(line[:2] for line in lines) == ["1|", "2|", "3|"]


def test_run_executes_job_by_name(spark, odd_data, tmp_path):
    main(
        ["run", "top_states", "--data", odd_data, "--output", str(tmp_path / "result")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
