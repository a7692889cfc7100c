import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.builders import (
    to_json_string,
    customer,
    make_df,
    purchase,
    rows,
    collect_sorted,
)
from tillhouse.schemas import CUSTOMER_SCHEMA, CUSTOMER_RECORDS, PURCHASE_RECORDS
from tillhouse.sources import json_files


def test_export_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    edge_case = customer(address='a "b"\r\n \\ \x00 😀 ', city="", state=None)
    for customers in ([customer("earlier")], [edge_case]):
        json_files.export_json(
            make_df(spark, customers, CUSTOMER_SCHEMA), CUSTOMER_RECORDS, str(tmp_path)
        )

    assert rows(json_files.read_export(spark, CUSTOMER_RECORDS, str(tmp_path))) == [
        edge_case
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep"
    files = tmp_path.rglob("*.json")
    (line,) = [line for file in files for line in file.read_bytes().splitlines()]
    assert json.loads(line) == edge_case | {
        "date_of_birth": "1988-02-29",
        "created_at": "2023-04-05T06:07:08.000000",
        "updated_at": "2024-01-02T03:04:05.678901",
    }


def test_export_is_atomic(spark, tmp_path, start_new_run):
    def export_customers(df):
        return json_files.export_json(df, CUSTOMER_RECORDS, str(tmp_path))

    def read_exported_ids():
        return collect_sorted(
            json_files.read_export(spark, CUSTOMER_RECORDS, str(tmp_path)),
            "customer_id",
        )

    with pytest.raises(FileNotFoundError):
        read_exported_ids()
    path = export_customers(make_df(spark, [customer("old")], CUSTOMER_SCHEMA))
    customers_df = make_df(spark, [customer("new")], CUSTOMER_SCHEMA)
    with pytest.raises(PySparkException):
        export_customers(
            customers_df.repartition(1).withColumn(
                "city", raise_error(lit("x")).cast("string")
            )
        )
    assert read_exported_ids() == [("old",)]
    export_customers(customers_df)
    assert read_exported_ids() == [("new",)]

    start_new_run()
    with pytest.raises(FileExistsError, match="earlier run"):
        export_customers(customers_df)
    for exported_df in (
        spark.read.json(path),
        spark.read.json(str(tmp_path), recursiveFileLookup=True),
    ):
        assert collect_sorted(exported_df, "customer_id") == [("new",)]


def test_import_dumps_quarantines_malformed_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    valid_json = to_json_string(
        [purchase("p1"), 7, purchase(None), purchase("p1", quantity="2")], indent=2
    )
    contents = {
        "whole": valid_json,
        "cut": valid_json[:-3],
        "none": "[]",
        "object": to_json_string(purchase()),
    }
    contents |= {
        "empty": "",
        "numeric name": "[{1: 2}]",
        "quoted": to_json_string([to_json_string(purchase())]),
    }
    contents["repeated field"] = (
        f'[{{"x": 1, "x": 1e400}}, {to_json_string(purchase("p2"))}]'
    )
    for name, text in contents.items():
        (tmp_path / f"{name}.json").write_text(text)
    (tmp_path / "latin.json").write_bytes(
        valid_json.replace("Teal", "Téal").encode("latin-1")
    )

    files_df = json_files.read_dump_folder(spark, str(tmp_path))
    imported = json_files.import_dumps(
        files_df, PURCHASE_RECORDS, str(tmp_path / "imported")
    )
    assert rows(imported.records, "record_no") == [
        {"file_name": "whole.json", "record_no": 1, **purchase("p1")},
        {"file_name": "repeated field.json", "record_no": 2, **purchase("p2")},
        {"file_name": "whole.json", "record_no": 4, **purchase("p1", quantity=None)},
    ]
    unreadable = ["cut", "empty", "latin", "numeric name", "object"]
    assert collect_sorted(imported.unreadable_files) == [
        (f"{name}.json",) for name in unreadable
    ]
