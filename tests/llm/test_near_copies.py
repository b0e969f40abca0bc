from __future__ import annotations

import random

import pyarrow as pa
import pytest
from llm.rows import documents, words
from pyspark.sql import functions as F

from presswork.llm import near_copies
from presswork.llm.near_copies import link_near_copies, near_copy_groups


def shingle_set(text):
    own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def by_brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[root(i)]) for i, (doc_id, _) in enumerate(rows))


def test_copies_with_more_and_more_changes(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "one two", "One TWO", "one two three", "É a b c d", "é a b c d", "same " * 400]
    for size in (5, 9, 12, 30, 47, 66, 130, 400, 1500):
        for _ in range(3):
            base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
            chain = list(base)
            for step in range(10):
                texts.append(" ".join(chain))
                texts.append(" ".join(base[: size - step * size // 30]))
                for _ in range(max(1, size // 60)):
                    chain[draw.randrange(size)] = f"x{draw.randrange(10**6)}"
    docs = documents(spark, texts).withColumns({"class": F.lit("c"), "keys": F.lit(0)})
    got = sorted(map(tuple, link_near_copies(docs).collect()))
    assert got == by_brute_force([(i + 1, t) for i, t in enumerate(texts)])


def test_large_groups_of_differing_copies_lose_no_link(spark):
    draw = random.Random(1)
    texts = []
    for size, copies, most in ((300, 400, 12), (40, 150, 3)):
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for i in draw.sample(range(size), draw.randint(most // 4 + 1, most)):
                copy[i] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    got = sorted(map(tuple, link_near_copies(documents(spark, texts)).collect()))
    assert got == by_brute_force([(i + 1, t) for i, t in enumerate(texts)])


def test_pairs_compared_grow_with_a_partly_linked_group(spark, monkeypatch):
    draw = random.Random(7)
    base = [f"w{draw.randrange(10**6)}" for _ in range(100)]
    compared = []
    similar = near_copies._similar
    monkeypatch.setattr(near_copies, "_similar", lambda pairs, *tables: (compared.append(pairs.count()), similar(pairs, *tables))[1])
    counts = []
    for copies in (250, 500):
        texts = []
        for _ in range(copies):
            copy = list(base)
            for i in draw.sample(range(100), draw.randint(1, 5)):
                copy[i] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
        compared.clear()
        got = sorted(map(tuple, link_near_copies(documents(spark, texts)).collect()))
        assert got == by_brute_force([(i + 1, t) for i, t in enumerate(texts)])
        counts.append(sum(compared))
    assert counts[1] <= 3 * max(counts[0], 200)  # all pairs would be 31,125 and 124,750


def test_a_large_group_hands_on_no_more_pairs_than_connect_it(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(100)]
    texts = []
    for _ in range(240):
        copy = list(base)
        for i in draw.sample(range(100), draw.randint(2, 5)):
            copy[i] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_copies, "PART", 50)  # the group is dealt into several parts
    rows, stored = [], near_copies.stored

    def counted(df):
        table = stored(df)
        if table.columns in (["a", "b"], ["group", "class"]):
            rows.append(table.count())
        return table

    monkeypatch.setattr(near_copies, "stored", counted)
    got = sorted(map(tuple, link_near_copies(documents(spark, texts)).collect()))
    assert got == by_brute_force([(i + 1, t) for i, t in enumerate(texts)])
    assert max(rows[1:]) <= 15 * len(texts)  # the first are the blocks themselves; all pairs are 28,680


def test_parts_of_a_large_group_are_joined_before_all_of_them_meet(spark, monkeypatch):
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    texts = []
    for _ in range(300):
        copy = list(base)
        copy[draw.randrange(200)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_copies, "PART", 40)
    met, pairs_in_large = [], near_copies._pairs_in_large

    def counted(blocks, sketches, every, across=True):
        met.append((across, blocks.count()))
        return pairs_in_large(blocks, sketches, every, across)

    monkeypatch.setattr(near_copies, "_pairs_in_large", counted)
    got = sorted(map(tuple, link_near_copies(documents(spark, texts)).collect()))
    assert got == by_brute_force([(i + 1, t) for i, t in enumerate(texts)])
    assert met[0][0] is False and met[0][1] > 0
    assert all(rows == 0 for across, rows in met if across)


def test_one_id_with_two_texts_keeps_both_links(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    texts = [one, two, one + " more", two + " more", one + " else"]
    got = link_near_copies(documents(spark, texts, ids=[1, 1, 2, 3, None])).collect()
    assert sorted((r.component_id, r.n_shingles) for r in got) == [(1, 56), (1, 56), (1, 57), (1, 57), (1, 57)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, near_copy_groups(spark, str(data_root / folder)).collect())) == by_brute_force([tuple(r) for r in rows])


def test_repeated_rows_missing_ids_and_empty_table(spark):
    got = link_near_copies(documents(spark, ["a b"] * 3 + ["c d"], ids=[4, 4, 2, None])).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 1, 2), (4, 1, 2), (4, 1, 2), (None, 1, None)]
    assert link_near_copies(documents(spark, [])).count() == 0


def test_blocks_of_one_text_are_dropped_and_shared_ones_kept_across_batches():
    rows = [(1, 5), (2, 3), (2, 3), (3, 1), (3, 4), (3, 4), (4, 9), (5, 1), (5, 2), (6, 6), (7, 7)]
    shared = {(3, 1), (3, 4), (5, 1), (5, 2)}
    for size in range(1, len(rows) + 1):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["group", "class"]) for part in parts]
        kept = {tuple(row.values()) for batch in near_copies._repeated(iter(batches)) for row in batch.to_pylist()}
        assert shared <= kept <= set(rows)
    assert kept == shared | {(1, 5), (7, 7)}
