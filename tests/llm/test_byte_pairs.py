from __future__ import annotations

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from llm.rows import documents

from presswork.llm import byte_pairs


@pytest.fixture(scope="module")
def lines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_rank_merges_on_random_text(lines, reference):
    own, draw = byte_pairs.BytePairs(lines), random.Random(5)
    alphabets = ["ab", "etaoin shrdlu", "ÄÖüß ñé", "0123456789", " \n\t\r ", "#$%&*!", "漢字かな🙂👍🏽", "\x00\x1c\x85"]
    for _ in range(3000):
        chars = "".join(draw.choices(alphabets, k=2))
        text = "".join(draw.choices(chars, k=draw.randrange(60)))
        assert own.encode(text) == reference.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 20_000, " " * 20_000, "the" * 9_000 + "<|endoftext|>", "", "  it's\n\n 'll"])
def test_long_pieces_and_edges(lines, reference, text):
    own = byte_pairs.BytePairs(lines)
    assert own.encode(text) == reference.encode_ordinary(text)
    assert own.decode(pa.array([own.encode(text), None, [0]], pa.list_(pa.int32()))).to_pylist() == [text.encode(), b"", own.tokens[0]]


def test_documents_round_trip(spark, reference, odd):
    got = byte_pairs.document_tokens(spark, odd).collect()
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()

    def digests(text):
        ids = reference.encode_ordinary(text)
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    assert sorted(tuple(r) for r in got) == sorted((r.doc_id, *digests(r.text or "")) for r in rows)


def test_each_text_is_encoded_once(spark, odd):
    plan = byte_pairs.document_tokens(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("digests(text") == 1 and plan.count("EvalPython") == 1


def test_nulls_and_empty_table(spark):
    vocabulary = byte_pairs.share_vocabulary(spark)
    rows = byte_pairs.encode_documents(documents(spark, [None, "", "a"], ids=[None, 2, 2]), vocabulary).collect()
    assert [len(r.ids) for r in rows] == [0, 0, 1]
    assert byte_pairs.encode_documents(documents(spark, []), vocabulary).count() == 0


def test_ids_leave_a_worker_in_small_batches(lines, reference):
    own, size = byte_pairs.BytePairs(lines), byte_pairs.AT_ONCE
    texts = pa.array(["it's one", None] * size + ["two"])
    made = list(own.encode_batches(iter([texts, texts[:0]])))
    assert [len(batch) for batch in made] == [size, size, 1]
    assert [ids for batch in made for ids in batch.to_pylist()] == [reference.encode_ordinary(t or "") for t in texts.to_pylist()]


def test_a_worker_keeps_no_pieces_after_its_last_batch(lines):
    own = byte_pairs.BytePairs(lines)
    made = own.encode_batches(iter([pa.array([f"unusual{i}words" for i in range(50)])]))
    assert next(made) and len(own.encoded) > 50
    assert not list(made) and not own.encoded and not own.compatible and not own.encoded.older
