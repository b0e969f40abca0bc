from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.rows import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presswork.llm import packing
from presswork.llm.packing import cut_into_pieces, join_sequences, pack_pieces, packed_documents, plan_patterns


def tokenizer():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    own.encode_special_tokens = True
    return own


def used_up(patterns, counts, capacity):
    """Check that a plan uses each length as often as it occurs; the number of its sequences."""
    used = Counter()
    for pattern, times in patterns:
        assert times > 0 and sum(pattern) <= capacity
        for length in pattern:
            used[length] += times
    assert used == Counter(counts)
    return sum(times for _, times in patterns)


def fewest(pieces, capacity):
    """The fewest sequences that can hold the pieces, by trying every arrangement."""
    best = len(pieces)

    def place(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(pieces):
            best = len(room)
            return
        for gap in {g for g in room if g >= pieces[i]}:
            at = room.index(gap)
            place(i + 1, [*room[:at], gap - pieces[i], *room[at + 1 :]])
        place(i + 1, [*room, capacity - pieces[i]])

    place(0, [])
    return best


def test_few_pieces_need_hardly_more_sequences_than_any_arrangement():
    draw = random.Random(2)
    more = 0
    for _ in range(150):
        pieces = sorted((draw.randint(1, 12) for _ in range(draw.randint(0, 9))), reverse=True)
        got = used_up(plan_patterns(Counter(pieces), 12), Counter(pieces), 12)
        more += got - fewest(pieces, 12)
        assert got <= fewest(pieces, 12) + 1
    assert more <= 5


def test_plan_fills_sequences_at_any_number_of_rows():
    draw = random.Random(1)
    counts = Counter(min(2048, int(draw.lognormvariate(5.5, 1.3)) + 1) for _ in range(20_000))
    for factor in (1, 10**6):
        many = {length: n * factor for length, n in counts.items()}
        patterns = plan_patterns(many)
        tokens = sum(length * n for length, n in many.items())
        assert used_up(patterns, many, 2048) <= 1.0001 * tokens / 2048 + 1
        assert len(patterns) < 2 * 2048
    # Nothing fits together: each sequence holds one piece.
    assert used_up(plan_patterns({1500: 7, 1100: 5}), {1500: 7, 1100: 5}, 2048) == 12
    assert used_up(plan_patterns({2048: 3, 1024: 5, 1: 5000}), {2048: 3, 1024: 5, 1: 5000}, 2048) == 8


def test_sequences_hold_the_ids_of_whole_texts(spark):
    texts = [None, "", "  ", "Don't stop, it's 1999.", "<|endoftext|> is text", "J̌ İI ΣσΣ.", "a b c\x1cd\x85e", "x" * 3000]
    texts += ["word " * 5000, "Éa.b,, c.. 中文, 12,5 ½.", "tab\tnew\nline\r\n ", "same", "same", "é. ́."]
    docs = documents(spark, texts).withColumns({"ids": F.lit(1), "length": F.lit("x")})
    own = tokenizer()
    expected = {i + 1: [*own.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    packed = pack_pieces(cut_into_pieces(docs)).persist()
    found, in_sequences = defaultdict(list), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert (r.start, r.piece) == (len(found[r.doc_id]), r.start // 2048)
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 2048
        found[r.doc_id] += ids
        in_sequences[r.sequence_id, r.offset] = bytes(r.ids)
    assert found == expected
    for r in join_sequences(packed).collect():
        own = sorted((at, ids) for (sequence, at), ids in in_sequences.items() if sequence == r.sequence_id)
        assert bytes(r.ids) == b"".join(ids for _, ids in own) and len(r.ids) <= 4 * 2048
        assert [at for at, _ in own] == np.cumsum([0, *(len(ids) // 4 for _, ids in own)])[:-1].tolist()


def test_memory_of_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(packing, "MEMORY", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    draw = random.Random(3)
    text = " ".join(draw.choice(["Alpha", "alpha.", "beta,", "Gamma", "d.", "Été,", "ßtraßeñ", "été", "ÿŉǆ", "µm", "ªº", ".", ",", ""]) for _ in range(500))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    rows = packed_documents(spark, str(data_root / folder)).orderBy("sequence_id", "offset").collect()
    texts = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    own, pieces = tokenizer(), Counter()
    for doc_id, text in texts:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            pieces[doc_id, at // 2048, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    ends = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= sum(ends.values()) // 2048 + 2


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = documents(spark, ["a b"] * 4 + ["c"], ids=[1, 1, None, None, 2])
    rows = pack_pieces(cut_into_pieces(docs)).collect()
    assert sorted(r.offset for r in rows if r.length == 3) == [0, 3, 6, 9] and {r.sequence_id for r in rows} == {0}
    assert pack_pieces(cut_into_pieces(documents(spark, []))).count() == 0
