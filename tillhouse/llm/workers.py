"""Apply Python functions to a DataFrame's text column in Arrow batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_bytes
from tillhouse.session import get_checkpoint_dir
from tillhouse.sources.folders import Folder

CHUNK_BYTES = 2**20

# Assumed per-row overhead, so that empty texts also count towards the chunk size.
_ROW_BYTES = 64

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size if none is set."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder = Folder(spark, get_checkpoint_dir(spark))
    folder.write(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.full_path()}/{archive_name}")
    _prepared_contexts.add(spark.sparkContext)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Mapping[str, Sequence]],
    schema: StructType,
    keep_columns: Sequence[str] = ("doc_id",),
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the texts and return `keep_columns` followed by the columns in `schema`.

    `func` receives about `slab_bytes` of text per call, so worker memory depends on that size and
    on the longest text, not on the partition size. An output column replaces a passthrough column
    of the same name.
    """
    prepare_workers(docs.sparkSession)
    passthrough_fields = [
        docs.schema[name] for name in keep_columns if name.lower() not in schema.names
    ]
    output_schema = StructType([*passthrough_fields, *schema])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, slab_bytes):
            results = pa.table(dict(func(decode_texts(chunk))), arrow_schema)
            yield from pa.table(
                [*chunk.columns[1:], *results.columns], output_schema.names
            ).to_batches()

    passthrough_cols = [
        docs[f"`{field.name}`"].alias(f"kept_{i}")
        for i, field in enumerate(passthrough_fields)
    ]
    return docs.select(text_bytes().alias("text"), *passthrough_cols).mapInArrow(
        process_batches, output_schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into tables, each ending at the row where `text` reaches `chunk_bytes`."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + np.int64(_ROW_BYTES)
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def decode_texts(chunk: pa.Table) -> list[str]:
    """Decode the binary `text` column to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the `lists` between each pair of adjacent `offsets` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
