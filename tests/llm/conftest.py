import os

import pytest

from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with nulls, empty and very long texts, duplicate rows/IDs and colliding columns."""
    path = str(tmp_path_factory.mktemp("odd docs") / "documents.parquet")
    with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
