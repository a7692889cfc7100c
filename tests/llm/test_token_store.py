import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.builders import get_physical_plan, rows, collect_sorted
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from tillhouse.llm import jobs, token_store
from tillhouse.llm.token_store import DocumentEncoder, read_tokens, write_tokens


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.WORD_TOKENIZER}"


@pytest.fixture(scope="module")
def encoder(word_file):
    return DocumentEncoder.from_file(word_file, 2, by_word=True)


def reference_token_ids(path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_stored_token_ids_match_reference_tokenizer(spark, shop_data, word_file):
    table = pq.read_table(f"{shop_data}/documents.parquet").sort_by("doc_id")
    token_ids = reference_token_ids(word_file, table["text"].to_pylist())
    starts = accumulate(map(len, token_ids), initial=0)
    assert collect_sorted(jobs.stored_token_ids(spark, shop_data)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in zip(table["doc_id"].to_pylist(), starts, token_ids)
    ]


def test_case_and_punctuation_handling_preserves_token_ids(encoder, word_file):
    rng = random.Random(0)
    characters = "aJISs.,!?' -1ÉİßΣЖ×漢\n\u0307\u030c\u00a0"
    fragments = [*characters, "<|endoftext|>", "<|ENDOFTEXT|>", "The"]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(20_000)),
        *(f"A{c}. {c}B, {c}?!" for c in map(chr, range(0x600))),
    ]
    expected = reference_token_ids(word_file, texts)
    for subset in (slice(5_000), slice(None), slice(0)):
        assert encoder.encode(texts[subset]).to_pylist() == expected[subset]


def test_round_trips_edge_case_rows(spark, odd_docs, encoder, word_file, tmp_path):
    write_tokens(odd_docs, encoder, str(tmp_path))
    stored = rows(read_tokens(spark, str(tmp_path)), "start")
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, reference_token_ids(word_file, texts))
    assert sorted_rows((row["doc_id"], row["ids"]) for row in stored) == sorted_rows(
        expected
    )
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    ends = accumulate(row["n_tokens"] for row in stored[:-1])
    assert [row["start"] for row in stored] == [0, *ends]


def test_round_trips_empty_input(spark, no_docs, encoder, tmp_path):
    write_tokens(no_docs, encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []


@pytest.mark.usefixtures("as_on_a_cluster")
def test_orc_files_are_sorted_run_length_encoded_and_indexed(spark, encoder, tmp_path):
    docs_df = make_documents_df(
        spark, [(n * 7919 % 4000 * 2, generate_text(n, 20)) for n in range(4000)]
    )
    write_tokens(docs_df, encoder, str(tmp_path))
    paths = sorted(Path(tmp_path, "shards").glob("*.orc"))
    files = list(map(orc.ORCFile, paths))
    assert len(files) > 1 and all(file.row_index_stride == 1000 for file in files)
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        *range(0, 8000, 2)
    ]

    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(paths[0]))
    reader = orc_file_cls.createReader(
        hadoop_path, orc_file_cls.readerOptions(hadoop_conf)
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(
        kind in footer for kind in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )

    filtered_df = read_tokens(spark, str(tmp_path)).where("doc_id = 5000")
    assert filtered_df.count() == 1 and "EqualTo(doc_id,5000)" in get_physical_plan(
        filtered_df
    )


def test_word_cache_eviction_preserves_token_ids(encoder, word_file, monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 20)
    for seed in range(4):
        texts = [generate_text(seed), "", "é ́x y ΟΔΟΣ 'S", generate_text(seed + 1)]
        assert encoder.encode(texts).to_pylist() == reference_token_ids(
            word_file, texts
        )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = ["a  b\n", "", generate_text(1)]
    assert DocumentEncoder.from_file(path, 2).encode(
        texts
    ).to_pylist() == reference_token_ids(path, texts)
    with pytest.raises(ValueError, match="white space"):
        DocumentEncoder.from_file(path, 2, by_word=True)
