"""Toxicity and quality scores: held-out accuracy on the tables, and odd rows."""

from __future__ import annotations

import random
import zlib

import pytest
from llm.rows import documents
from pyspark.sql import functions as F

from presswork.llm import compression, toxicity

# Made-up sentences; the made-up insult stands for a toxic word.
CLEAN = ["the river runs past the old mill", "we met them at the station", "bread and butter were on the table"]
TOXIC = ["you grobnik, go away", "what a grobnik they are"]


def sample(size=60):
    draw = random.Random(1)
    rows = []
    for i in range(size):
        text = ". ".join(draw.choices(CLEAN, k=4))
        rows.append((text + ". " + draw.choice(TOXIC) if i % 2 else text, i % 2))
    draw.shuffle(rows)
    return rows


def test_insults_are_found_with_gaps_and_inserted_letters():
    machine = toxicity.fit(sample())
    plain, spelt, stuffed, doubled, clean, empty = machine.scores(
        ["They said grobnik to us", "They said g r o b n i k to us", "They said g-r-o-b-n-i-k to us", "They said grobbnik to us", "We met at the old table", ""]
    )
    assert min(plain, spelt, stuffed, doubled) > 0.5 > max(clean, empty)


def test_long_texts_and_long_words_are_read_to_the_end():
    machine = toxicity.fit(sample())
    assert machine.scores([" ".join(CLEAN * 3000)])[0] < 0.5 < machine.scores([" ".join(CLEAN * 3000) + " grobnik"])[0]
    assert machine.scores(["x" * 200_000])[0] < 0.5


def test_without_examples_all_texts_score_alike_and_none_is_toxic():
    one, other = toxicity.fit([]).scores(["a", ""])
    assert one == other < toxicity.THRESHOLD
    assert compression.fit([]).score("a") == compression.fit([("a", 1)]).score("") == 0.5


def test_a_long_text_scores_like_its_parts():
    draw = random.Random(2)
    syllables = "mi ri ve stoo peo ple wen the re flou bu an by to".split()

    def text(words, mark=""):
        return " ".join("".join(draw.choices(syllables, k=3)) + mark for _ in range(words))

    model = compression.fit([(text(80), 1) for _ in range(80)] + [(text(80, "$$$").upper(), 0) for _ in range(80)])
    for words in (80, 8000):
        assert model.score(text(words)) > 0.7 > 0.3 > model.score(text(words, "$$$").upper())


@pytest.mark.parametrize(
    "job, label, folds, held_out, threshold, least",
    [
        # Few labels here: the insults of three of the four languages are too rare among them to be learnt.
        (toxicity.document_toxicity, "toxic", 5, 0, 0.5, {0: 0.98, 1: 0.6}),
        (compression.document_quality, "quality", 4, 2, 0.7, {0: 0.85, 1: 0.95}),
    ],
)
def test_held_out_accuracy(spark, data_root, job, label, folds, held_out, threshold, least):
    folder = str(data_root / "sf0.1")
    rows = job(spark, folder).collect()
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in rows)
    for value in (0, 1):
        own = [r.predicted == value for r in rows if r.held_out and known.get(r.doc_id) == value]
        assert sum(own) >= least[value] * len(own)


def test_odd_rows(spark, odd):
    for job in (toxicity.document_toxicity, compression.document_quality):
        rows = job(spark, odd).collect()
        assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
        assert all(0 <= r.score <= 1 for r in rows)


def test_null_texts_empty_tables_and_clashing_names(spark):
    docs = documents(spark, [None, "", "grobnik"]).withColumns({"score": F.lit("own"), "label": F.lit(3)})
    for fitted, column in ((toxicity.fit(sample()), toxicity.toxicity_score), (compression.fit(sample()), compression.quality_score)):
        assert [type(r[0]) for r in docs.select(column(spark, F.col("text"), fitted)).collect()] == [float] * 3
        assert documents(spark, []).select(column(spark, F.col("text"), fitted)).count() == 0
