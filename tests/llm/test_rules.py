from __future__ import annotations

import random
from collections import Counter

import pytest
from llm.rows import documents, words
from pyspark.sql import functions as F

from presswork.llm.rules import document_verdicts, judge_documents, order_rules


def counts(text):
    text = text or ""
    own = words(text)
    windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [line for line in text.split("\n") if words(line)]
    failed = len(own) < 10 or 100 * len(covered) > 20 * len(own)
    return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_counts_of_odd_texts(spark):
    text = "one two three four five six seven eight nine ten"
    texts = [None, "", " \n\t ", text, f"{text} {text}", "a a a a a a a a", "é 漢字 🙂", f"{text}\n{text}\n \n{text} ", "a b c d", "x " * 20000]
    texts += [f"{text} x {' '.join(text.split()[2:8])} y " + " ".join(f"w{i}" for i in range(40))]
    docs = documents(spark, texts).withColumns({"words": F.lit("w"), "kept": F.lit(1), "n_words": F.lit("n")})
    got = {r.doc_id: tuple(r[n] for n in NAMES) for r in judge_documents(docs).collect()}
    assert got == {i + 1: counts(t) for i, t in enumerate(texts)}


def test_order_changes_no_verdict(spark):
    texts = ["clean words stand here in a row and say little else today"] * 3 + ["WE SHOUT!! AT!! YOU!! ALL!! DAY!! LONG!! AND!! NIGHT!! TOO!! HA!!"] * 2
    rules = {"never": "n_words < 0", "capitals": r"regexp_count(text, '\\p{Lu}') > 20"}
    docs = documents(spark, texts)
    assert [r.kept for r in judge_documents(docs, rules).orderBy("doc_id").collect()] == [True] * 3 + [False] * 2
    assert order_rules(judge_documents(docs, {}), rules) == ["capitals", "never"]


def test_few_different_words_are_rejected_at_any_length(spark):
    draw = random.Random(2)
    texts = [" ".join(f"word{draw.randrange(most)}" for _ in range(n)) for n in (999, 5000) for most in (40, 4000)]
    got = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, False), (False, True)] * 2


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = document_verdicts(spark, str(data_root / folder)).collect()
    assert sorted((r.doc_id or 0, *(r[n] for n in NAMES)) for r in got) == sorted((r.doc_id or 0, *counts(r.text)) for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/{folder}/labels.parquet").collect()}
    good = [r.kept for r in got if labels.get(r.doc_id) == 1 and not r.base_failed]
    bad = [r.kept for r in got if labels.get(r.doc_id) == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_empty_table(spark):
    assert judge_documents(documents(spark, [])).count() == 0
