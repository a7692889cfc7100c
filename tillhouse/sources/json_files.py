"""Export records as JSON Lines and import them from JSON array dump files."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode_outer,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions import wire
from tillhouse.relational.frames import write_table
from tillhouse.schemas import STRING, RecordKind
from tillhouse.sources.folders import Folder


class DumpImportResult(NamedTuple):
    """Imported records, with `file_name` and 1-based `record_no`, and the unreadable files."""

    records: DataFrame
    unreadable_files: DataFrame


def export_json(records_df: DataFrame, kind: RecordKind, export_dir: str) -> str:
    """Write records as JSON Lines to `<export_dir>/<kind>`, using the message wire format.

    Unlike a pretty-printed array, JSON Lines can be written and read in parallel. The export is
    staged and replaces the previous one only when complete, so records are never duplicated.
    Fails if an export from an earlier run exists, since the library never deletes another run's data.
    """
    export_folder = Folder(records_df.sparkSession, export_dir)
    path = export_folder.child(kind.name)
    if not export_folder.is_replaceable(kind.name):
        raise FileExistsError(
            f"{path} is from an earlier run; remove it or choose another folder"
        )
    staging_name = f"_draft-{uuid.uuid4().hex}"
    writer = records_df.select(*kind.columns).write.options(**wire.WRITE_OPTIONS)
    try:
        writer.json(export_folder.new_child(staging_name))
        export_folder.promote(staging_name, kind.name)
    finally:
        export_folder.discard([staging_name])
    return path


def read_export(spark: SparkSession, kind: RecordKind, export_dir: str) -> DataFrame:
    """Read exported records exactly as written, failing on any malformed line."""
    export_folder = Folder(spark, export_dir)
    if not export_folder.exists(kind.name):
        raise FileNotFoundError(f"no export of {kind.name} in {export_folder.path}")
    reader = spark.read.schema(kind.schema).options(
        **wire.WRITE_OPTIONS, mode="FAILFAST"
    )
    return reader.json(export_folder.child(kind.name))


def read_dump_folder(
    spark: SparkSession, dump_dir: str, pattern: str = "*.json"
) -> DataFrame:
    """Return `file_name` and `file_text` for each dump in a directory, including empty files."""
    raw_df = spark.read.text(dump_dir, wholetext=True, pathGlobFilter=pattern)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    files_df = raw_df.select(
        file_name.alias("file_name"), col("value").alias("file_text")
    )
    # Spark's readers skip zero-byte files, so list them separately.
    empty_file_name = explode(
        lit(Folder(spark, dump_dir).empty_files(pattern)).cast(ArrayType(STRING))
    )
    return files_df.union(
        spark.range(1, numPartitions=1).select(empty_file_name, lit(""))
    )


def explode_dump_files(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per array element, or a single row if it has no elements.

    `is_readable` is true if the whole file is one well-formed JSON array. `record_no` is 1-based.
    `element` holds the JSON text of an object with its values unchanged, or null for non-objects.
    """
    escaped_json = wire.escape_json_scalars(wire.decode_utf8("file_text"))
    element = col("element")
    return (
        files_df.withColumn(
            "elements", wire.parse_json_text(escaped_json, ArrayType(STRING))
        )
        .withColumn("is_readable", col("elements").isNotNull())
        .select(
            "file_name",
            "is_readable",
            posexplode_outer("elements").alias("at", "element"),
        )
        .select(
            "file_name",
            "is_readable",
            (col("at") + 1).alias("record_no"),
            when(element.startswith("{"), wire.unescape_json_scalars(element)).alias(
                "element"
            ),
        )
    )


def import_dumps(
    files_df: DataFrame, kind: RecordKind, output_dir: str
) -> DumpImportResult:
    """Parse dumps in one pass, writing records and unreadable file names to a new directory.

    Elements are parsed independently, so a malformed one does not affect the others. Elements
    that are not objects with an id are skipped but still count towards `record_no`.
    """
    is_unreadable = col("part") == "unreadable"
    parsed_df = (
        explode_dump_files(files_df)
        .withColumn(
            "record", wire.parse_json_text(col("element"), wire.raw_schema(kind.schema))
        )
        .select(
            "file_name",
            "record_no",
            *wire.cast_fields(col("record"), kind.schema),
            when(col("is_readable"), "records").otherwise("unreadable").alias("part"),
        )
        .where(is_unreadable | col(kind.id_column).isNotNull())
    )
    written_df = write_table(parsed_df, output_dir, partition_by=["part"])
    return DumpImportResult(
        written_df.where(~is_unreadable).drop("part"),
        written_df.where(is_unreadable).select("file_name"),
    )
