from __future__ import annotations

import pytest
from llm.rows import documents, words
from pyspark.sql import functions as F

from presswork.llm.mixing import mix_documents, mixed_words, plan_mix, source_targets


def filled_by_hand(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Share the budget by weight; stop full sources and share their excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), {}
    while rest := [s for s in names if s not in full]:
        level = (budget - sum(full.values())) / sum(weight[s] for s in rest)
        above = [s for s in rest if level * weight[s] > cap * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in rest}
        full |= {s: cap * sizes[s] for s in above}
    return full


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 10, "b": 5000, "Z": 40, "é": 700, None: 90},
        {"a": 0, "b": 3},
        {"only": 7},
        {f"s{i}": (i * 37) % 101 for i in range(40)},
    ],
)
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(filled_by_hand(sizes))


def test_each_document_is_taken_at_its_rate(spark):
    texts = ["one two three"] * 3000 + ["one"] * 3000 + [None, "", "  "]
    docs = documents(spark, texts, ["big"] * 3000 + ["small"] * 3000 + [None] * 3)
    rows = plan_mix(docs).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(rows) == len(texts)
    for source in ("big", "small"):
        own = [r for r in rows if r.source == source]
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1}
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, rel=0.05)
    assert [r.target for r in rows if r.source is None] == [0.0] * 3
    assert [(r.doc_id, r.copies) for r in rows] == [(r.doc_id, r.copies) for r in plan_mix(docs).select("doc.doc_id", "copies").collect()]


def test_copies_keep_all_columns_even_those_named_like_the_plan(spark):
    docs = documents(spark, ["a b c"] * 50, ["x", "y"] * 25).withColumns({"size": F.lit("mine"), "copies": F.lit(9), "doc": F.lit(1)})
    mixed = mix_documents(docs)
    taken = plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert mixed.columns == docs.columns
    assert mixed.count() == taken
    assert {r["size"] for r in mixed.collect()} == {"mine"}


def test_empty_table(spark):
    assert plan_mix(documents(spark, [])).count() == 0


def test_every_document_is_counted(spark, odd):
    got = mixed_words(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(got) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    assert all(r["size"] in (0, len(words(texts[r.doc_id]))) or r["size"] > 0 for r in got)
