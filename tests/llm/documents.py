"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.llm.corpus import DOCUMENT_COLUMNS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "kept keep_id count fingerprint component_id locator row label ids n_tokens epoch draw weight "
    "score start offset shard spans path value quality first _metadata _salt"
).split()

_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())


def generate_text(seed, num_words: int = 60, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text, lang, source)` rows, padding short ones with nulls."""
    schema = pa.schema(zip(DOCUMENT_COLUMNS, _TYPES))
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows], schema
    )


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def labels(spark, labels_by_id: dict) -> DataFrame:
    columns = {"doc_id": list(labels_by_id), "label": list(labels_by_id.values())}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "two words", None, "b"),
    (5, generate_text("copied"), "en", "a"),
    (6, generate_text("copied"), "en", None),
    (7, generate_text("repeated row"), "en", "b"),
    (7, generate_text("repeated row"), "en", "b"),
    (8, generate_text("one id"), "en", "b"),
    (8, generate_text("two texts"), "en", ""),
    (None, generate_text("no id"), "en", "a"),
    (None, generate_text("copied"), "en", "a"),
    (
        -9,
        "Ünï çödé İß 😀 \x00 \x1c \x85   漢字 it's <|endoftext|>\r\n\v\f"
        + generate_text(9),
        "xx",
        "a",
    ),
    (2**63 - 1, generate_text("very long", 150_000), "en", "c"),
    (11, "z" * 100_000, "en", "c"),
]
