import hashlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import get_physical_plan, rows, collect_sorted
from tests.comparison import assert_same_table
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_document_table,
    make_documents_df,
    sorted_rows,
)
from tillhouse.llm import exact_dedup, jobs
from tillhouse.llm.corpus import StoredCorpus
from tillhouse.llm.exact_dedup import DuplicateIndex


def assert_duplicate_groups(actual_df, input_rows):
    """Assert that `actual_df` matches `input_rows` grouped by text, with one row kept per group."""
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in input_rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (
            doc_id,
            max((i for i in doc_ids if i is not None), default=None),
            len(doc_ids),
            digest,
        )
        for digest, doc_ids in ids_by_digest.items()
        for doc_id in doc_ids
    ]
    actual = rows(actual_df)
    columns = ("doc_id", "keep_id", "group_size", "text_sha256")
    assert sorted_rows(map(row.get, columns) for row in actual) == sorted_rows(expected)
    retained_rows = [row for row in actual if row["kept"]]
    assert Counter(row["text_sha256"] for row in retained_rows) == dict.fromkeys(
        ids_by_digest, 1
    )
    assert all(row["doc_id"] == row["keep_id"] for row in retained_rows)


@pytest.fixture
def growing(spark, tmp_path):
    """Return an empty corpus and a function that appends a Parquet file to it."""
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()

    def add_file(name, new_rows):
        pq.write_table(make_document_table(new_rows), corpus_dir / f"{name}.parquet")

    return (
        StoredCorpus(spark, str(corpus_dir), make_documents_df(spark, []).schema),
        add_file,
    )


def test_job_matches_reference_sql_without_python_udfs(spark, shop_data):
    actual_df = jobs.exact_duplicates(spark, shop_data)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{shop_data}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            actual_df, pa.table(connection.sql(exact_dedup.DUPLICATE_GROUPS_SQL))
        )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_physical_plan(actual_df)
    ]


def test_handles_edge_case_rows(odd_docs):
    assert_duplicate_groups(exact_dedup.duplicate_groups(odd_docs), EDGE_CASE_ROWS)


def test_handles_empty_input(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_index_handles_restarts_replays_and_hash_collisions(spark, growing, tmp_path):
    corpus, add_file = growing
    input_rows = [
        (n * 7 % 900, "hot" if n % 3 == 0 else f"text {n % 400}") for n in range(900)
    ]

    def open_and_update_index():
        index = DuplicateIndex(corpus, str(tmp_path / "index"), digest_bytes=1)
        index.catch_up()
        return index

    add_file("first", input_rows[:450])
    open_and_update_index()
    for commit in (tmp_path / "index/checkpoints/state/commits").iterdir():
        commit.unlink()
    add_file("second", input_rows[450:])
    assert_duplicate_groups(open_and_update_index().groups(), input_rows)

    state_df = spark.read.format("statestore").load(
        str(tmp_path / "index/checkpoints/state")
    )
    assert state_df.count() <= 256
    assert (
        "locator" in state_df.schema.simpleString()
        and "text" not in state_df.schema.simpleString()
    )


def test_hash_match_raises_when_original_document_is_missing(growing, tmp_path):
    corpus, add_file = growing
    index = DuplicateIndex(corpus, str(tmp_path / "index"))
    add_file("first", [(1, "same")])
    index.catch_up()
    (tmp_path / "corpus/first.parquet").unlink()
    add_file("second", [(2, "same")])
    with pytest.raises(StreamingQueryException, match="has changed or gone"):
        index.catch_up()


def test_stored_corpus_materializes_only_transformed_input(odd_docs):
    assert StoredCorpus.of(odd_docs).path.endswith("/documents.parquet")
    filtered_corpus = StoredCorpus.of(odd_docs.where("doc_id = 7"))
    assert collect_sorted(filtered_corpus.texts(), "doc_id") == [(7,), (7,)]
    assert filtered_corpus.texts().select("locator").distinct().count() == 2
