from __future__ import annotations

import hashlib
import re

import pytest
from llm.rows import documents
from pyspark.sql import functions as F

from presswork.llm.personal_data import KINDS, find_personal_data, personal_data_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return True


def strict(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if passes(k, m[0])]


# Made-up addresses and numbers.
ODD = [
    None, "", "x", "a@b.c+d@e.f @g.h i@j", "é🙂 a.b@c-d.example, z", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1..2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (648) 555-1250. +12 +1 () 2 +++49 30 1234567", "1" * 30_000, "a" * 50_000 + "@",
    "a@" * 2000 + "b.c", "+" + "1 " * 20_000, "99999999999999999999.1.1.1", "4111111111111111" * 2, "漢 +49 (30) 1234.5678-9",
    " ".join("4111111111111111"), "-".join("4111111111111111"),
]


def test_strict_matches_of_odd_texts(spark):
    docs = documents(spark, ODD).withColumns({"strict": F.lit(1), "c": F.lit(2)})
    rows = find_personal_data(docs).select("doc.doc_id", "strict").collect()
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.strict] for r in rows}
    assert got == {i + 1: strict(t) for i, t in enumerate(ODD)}


def test_numbers_without_country_code_are_learnt_from_those_with_one(spark):
    texts = [f"call +1 (5{i % 10}1) 555-0{i:03d} now or see 12/{i % 28 + 1:02d}/2015 and 20.{i:03d}.11" for i in range(400)] + ["call (501) 555-0123 now"]
    row = find_personal_data(documents(spark, texts)).filter("doc.doc_id = 401").first()
    assert row.strict == [] and [(s.start, s.end) for s in row.added] == [(5, 19)]


def test_numbers_are_found_where_most_lack_a_country_code(spark):
    # Made-up numbers.
    texts = [f"call {'' if i % 4 else '+1 '}(5{i % 10}1) 555-0{i:03d} now or see 12/{i % 28 + 1:02d}/2015 and 20.{i:03d}.11" for i in range(400)]
    rows = find_personal_data(documents(spark, texts)).select("doc.doc_id", "added").collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.added] for r in rows} == {i + 1: [(5, 19)] if i % 4 else [] for i in range(400)}


def test_examples_come_from_the_whole_table(spark):
    # Made-up numbers, all behind many texts without any.
    texts = [f"seen 12/{i % 28 + 1:02d}/2015 and 20.{i % 900 + 100}.11" for i in range(4500)]
    texts += [f"call +1 (5{i % 10}1) 555-0{i:03d} now" for i in range(300)] + ["call (501) 555-0123 now"]
    rows = find_personal_data(documents(spark, texts).coalesce(1)).filter("size(added) > 0").select("doc.doc_id", "added").collect()
    assert [(r.doc_id, [(s.start, s.end) for s in r.added]) for r in rows] == [(4801, [(5, 19)])]


def test_redaction(spark):
    docs = documents(spark, ["é a@b.example, +1 (648) 555-1250!", "nothing here", ""])
    found = find_personal_data(docs).select(redact(F.col("text"), F.concat("strict", "added")).alias("text")).collect()
    assert [r.text for r in found] == ["é [EMAIL], [PHONE]!", "nothing here", ""]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = personal_data_spans(spark, str(data_root / folder)).collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/{folder}/documents.parquet").count()
    for r in rows:
        own = strict(texts[r.doc_id])
        written = [f"{k}:{a}:{b}" for k, a, b in own]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [sum(x[0] == k for x in own) for k in KINDS]
        assert set(written) <= set(r.spans.split(",") if r.spans else [])


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
