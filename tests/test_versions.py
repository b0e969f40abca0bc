"""Histories of refetched articles against a plain pass over the same records."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from presswork.operators.extract import extract_articles, parse_pages, successful_fetches
from presswork.operators.versions import version_history
from presswork.plans import crawl
from presswork.sources.tables import read_pages

FIELDS = "link string, fetched_at timestamp, page_id long, title string, author string, date string, article array<string>"


def by_plain_pass(records):
    """``records`` are tuples of the columns in FIELDS."""
    out = []
    for link, own in groupby(sorted(records, key=lambda r: r[:3]), key=lambda r: r[0]):
        versions = []
        for _, at, _, *content in own:
            if not versions or versions[-1][2] != content:
                versions.append([at, 0, content])
            versions[-1][1] += 1
        ends = [v[0] for v in versions[1:]] + [None]
        out += [(link, i, at, end, n, *content) for i, ((at, n, content), end) in enumerate(zip(versions, ends), 1)]
    return sorted(out, key=lambda r: r[:2])


def history(records):
    return sorted(map(tuple, version_history(records).collect()), key=lambda r: r[:2])


def test_texts_that_return_and_changes_across_days(spark):
    start = dt.datetime(2015, 6, 30, 22)
    texts = [["a"], ["a"], ["b"], ["a"], [], [], [""], ["a", ""], ["a"], ["a"]]
    rows = [("x", start + dt.timedelta(hours=i), 100 - i, "t", "By A", "d", text) for i, text in enumerate(texts)]
    rows += [("X", start, 200 + i, "t", "By A", "d" if i else "", ["same time"]) for i in range(3)]
    rows += [("y", start + dt.timedelta(days=9 * i), 300 + i, "t", "By A", "d", ["unchanged"]) for i in range(5)]
    got = history(spark.createDataFrame(rows, FIELDS))
    assert got == by_plain_pass(rows)
    assert [r[4] for r in got if r[0] == "x"] == [2, 1, 1, 2, 1, 1, 2] and len([r for r in got if r[0] == "y"]) == 1
    assert history(spark.createDataFrame([], FIELDS)) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    tables = str(data_root / folder)
    parsed = parse_pages(successful_fetches(read_pages(spark, tables)), keep=("page_id", "url", "fetched_at"))
    records = extract_articles(parsed, keep=("fetched_at",)).select("link", "fetched_at", "page_id", "title", "author", "date", "article")
    got = crawl.article_version_history(spark, tables)
    assert got.columns == ["link", "version", "valid_from", "valid_to", "n_fetches", "title", "author", "date", "article"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == by_plain_pass(map(tuple, records.collect()))
