import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.builders import rows, collect_sorted
from tests.llm.documents import EDGE_CASE_ROWS, sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)


def load_reference_encoder(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary, ranks


@pytest.fixture(scope="module")
def codec():
    return jobs.byte_pair_codec()


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    return load_reference_encoder(f"{tokenizer_dir}/{jobs.BYTE_PAIR_RANKS}")[0]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips(tokenizer_dir, name):
    reference_encode, ranks = load_reference_encoder(f"{tokenizer_dir}/{name}")
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in ranks]
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(5000)),
        *("".join(rng.choices("aab 's.\n\t0=é", k=30)) for _ in range(2000)),
        *(f"a{char}1 {char} .{char}'s" for char in assigned_chars),
        *(
            fragment * repeats
            for fragment in ("a", "-", "0", " ", "\n", "ha")
            for repeats in range(140)
        ),
    ]
    codec = BytePairCodec.from_rank_file(f"{tokenizer_dir}/{name}")
    ids = codec.encode(texts)
    assert [
        t
        for t, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != reference_encode(t)
    ] == []
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_job_hashes_token_ids_and_original_bytes(spark, shop_data, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in pq.read_table(f"{shop_data}/documents.parquet").to_pylist()
        for ids in [expected_ids(row["text"])]
    ]
    assert collect_sorted(jobs.byte_pair_round_trip(spark, shop_data)) == sorted(
        expected
    )


def test_edge_case_rows_round_trip_in_small_batches(odd_docs, codec, expected_ids):
    actual = rows(
        decode_documents(encode_documents(odd_docs, codec, replay_bytes=500), codec)
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted_rows(row.values() for row in actual) == sorted_rows(expected)


def test_handles_empty_input_and_empty_strings(no_docs, codec):
    assert encode_documents(no_docs, codec, decode=True).collect() == []
    assert codec.decode(codec.encode(["", ""])).to_pylist() == [b"", b""]


def test_invalid_token_ids_decode_to_null(codec):
    ids = pa.array(
        [[0], [64], [64, 50256], [-1], [None], None, []], pa.list_(pa.int32())
    )
    assert codec.decode(ids[1:]).to_pylist() == [b"a", None, None, None, None, b""]
