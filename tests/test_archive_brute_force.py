"""Archive jobs against a brute-force walk in plain Python over the page table.

The brute force reads links and meta tags with regular expressions, which is
enough for the regular markup of the archive tables (not for HTML in
general), and follows the walk rules directly.
"""

from __future__ import annotations

import html as entities
import os
import re

import pyarrow.parquet as pq
import pytest

from presswork.config import DEFAULT_ALLOWED_DOMAIN, DEFAULT_BASE_URL, DEFAULT_SEED_PATTERN
from presswork.functions.html import parse_page
from presswork.plans import crawl


def _strip(h: str) -> str:
    return re.sub(r"<!--.*?-->", "", re.sub(r"<script.*?</script>", "", h, flags=re.S), flags=re.S)


def _links(h: str, block: str) -> list[str]:
    out = []
    for inner in re.findall(block, _strip(h), flags=re.S):
        out += [entities.unescape(x) for x in re.findall(r'<li><a href="([^"]*)"', inner)]
    return out


def index_hrefs(h):
    return _links(h, r'<div class="articlesMonth"><ul>(.*?)</ul></div>')


def headline_hrefs(h):
    return _links(h, r'<ul id="headlines">(.*?)</ul>')


def meta(h):
    found = {}
    for m in re.finditer(r"<meta\s+([^>]*)>", _strip(h)):
        attrs = dict(re.findall(r'(\w+)="([^"]*)"', m.group(1)))
        name = attrs.get("name")
        if name in ("hdl", "byl", "dat") and name not in found:
            found[name] = entities.unescape(attrs["content"]) if "content" in attrs else None
    return found.get("hdl"), found.get("byl"), found.get("dat")


def allowed(url: str, domain: str = DEFAULT_ALLOWED_DOMAIN) -> bool:
    if "://" not in url or " " in url:
        return False
    host = re.split(r"[/?#:]", url.split("://", 1)[1], maxsplit=1)[0].lower()
    return host != "" and (host == domain or host.endswith("." + domain))


class Archive:
    def __init__(self, folder: str):
        rows = pq.read_table(os.path.join(folder, "site_pages.parquet")).to_pylist()
        self.rows = rows
        self.latest = {}
        self.last_any = {}
        for r in rows:
            key = (r["fetched_at"], r["page_id"])
            if r["url"] not in self.last_any or key > self.last_any[r["url"]][0]:
                self.last_any[r["url"]] = (key, r)
            if r["http_status"] == 200 and r["html"] is not None:
                if r["url"] not in self.latest or key > self.latest[r["url"]][0]:
                    self.latest[r["url"]] = (key, r)

    def page(self, url):
        return self.latest[url][1] if url in self.latest else None

    def seeds(self):
        return {r["url"] for r in self.rows if re.search(DEFAULT_SEED_PATTERN, r["url"])}

    def hop(self, urls, extract, base=None):
        out = set()
        for u in urls:
            p = self.page(u)
            if p is None:
                continue
            for href in extract(p["html"]):
                url = (base or "") + href
                if allowed(url):
                    out.add(url)
        return out

    def walk(self):
        hop1 = self.hop(self.seeds(), index_hrefs, DEFAULT_BASE_URL)
        hop2 = self.hop(hop1, headline_hrefs)
        reached = {u: 2 for u in hop2}
        reached.update({u: 1 for u in hop1})
        return {u: (h, u in self.latest) for u, h in reached.items()}

    def reachability(self):
        depth = {u: 0 for u in self.seeds()}
        frontier = set(depth)
        d = 0
        while frontier:
            d += 1
            links = self.hop(frontier, index_hrefs, DEFAULT_BASE_URL) | self.hop(frontier, headline_hrefs)
            frontier = {u for u in links if u not in depth}
            depth.update({u: d for u in frontier})
        return {u: (dd, u in self.latest) for u, dd in depth.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = str(data_root / request.param)
    return folder, Archive(folder)


def test_walk_and_reachability(spark, case):
    folder, arch = case
    got = {r.url: (r.hop, r.has_page) for r in crawl.walk_archive(spark, folder).collect()}
    assert got == arch.walk()
    reach = {r.url: (r.depth, r.has_page) for r in crawl.archive_reachability(spark, folder).collect()}
    assert reach == arch.reachability()


def test_frontier(spark, case):
    folder, arch = case
    expected = {
        u: (h, arch.last_any[u][1]["http_status"] if u in arch.last_any else None)
        for u, (h, has) in arch.walk().items()
        if not has
    }
    got = {r.url: (r.hop, r.last_status) for r in crawl.crawl_frontier(spark, folder).collect()}
    assert got == expected


def test_link_tables(spark, case):
    folder, arch = case
    ok = [r for r in arch.rows if r["http_status"] == 200 and r["html"] is not None]
    idx = sorted((r["page_id"], i, DEFAULT_BASE_URL + h) for r in ok for i, h in enumerate(index_hrefs(r["html"])))
    assert sorted(tuple(r) for r in crawl.index_links(spark, folder).collect()) == idx
    hl = sorted((r["page_id"], i, h) for r in ok for i, h in enumerate(headline_hrefs(r["html"])))
    assert sorted(tuple(r) for r in crawl.headline_links(spark, folder).collect()) == hl
    kept = [(p, "index", i, u) for p, i, u in idx if allowed(u)] + [(p, "headline", i, u) for p, i, u in hl if allowed(u)]
    assert sorted(tuple(r) for r in crawl.filter_domains(spark, folder).collect()) == sorted(kept)
    counts = {}
    for *_, u in kept:
        counts[u] = counts.get(u, 0) + 1
    assert {r.url: r.n_mentions for r in crawl.distinct_links(spark, folder).collect()} == counts
    metas = sorted((r["page_id"], *meta(r["html"])) for r in ok)
    assert sorted(tuple(r) for r in crawl.meta_fields(spark, folder).collect()) == metas


def test_repeated_listing_links(spark, case):
    folder, arch = case
    listed, pages = {}, {}
    for _, p in arch.latest.values():
        for h in headline_hrefs(p["html"]):
            if allowed(h):
                listed[h] = listed.get(h, 0) + 1
                pages.setdefault(h, set()).add(p["page_id"])
    expected = {u: (n, len(pages[u])) for u, n in listed.items() if n >= 2}
    got = {r.url: (r.n_listed, r.n_pages) for r in crawl.repeated_listing_links(spark, folder).collect()}
    assert got == expected


def test_extraction_failures_and_store(spark, case, workdir):
    folder, arch = case
    failures, stored = {}, {}
    for u, (h, has) in arch.walk().items():
        if h != 2 or not has:
            continue
        p = arch.page(u)
        tags = meta(p["html"])
        missing = [n for n, v in zip(("hdl", "byl", "dat"), tags) if v is None]
        empty = [n for n, v in zip(("hdl", "byl", "dat"), tags) if v == ""]
        if missing or empty:
            failures[p["page_id"]] = (u, missing, empty)
        if not missing:
            category = u.split("/")[-2] if len(u.split("/")) >= 2 else None
            article = parse_page(p["html"])["paragraphs"]
            record = (u, category, *tags, article)
            if all(v not in (None, "") for v in record[:5]) and article:
                stored[u] = record
    got = {r.page_id: (r.url, r.missing, r.empty) for r in crawl.extraction_failures(spark, folder).collect()}
    assert got == failures
    rows = crawl.crawl_archive_to_store(spark, folder, target=workdir).collect()
    assert {r.link: (r.link, r.category, r.title, r.author, r.date, r.article) for r in rows} == stored
    assert len(rows) == len(stored)


def _records(arch):
    """Unvalidated records of reached article pages that carry all three tags."""
    out = {}
    for u, (h, has) in arch.walk().items():
        if h == 2 and has:
            p = arch.page(u)
            tags = meta(p["html"])
            if None not in tags:
                parts = u.split("/")
                out[u] = (u, parts[-2] if len(parts) >= 2 else None, *tags, parse_page(p["html"])["paragraphs"])
    return out


def test_crawl_to_topic_and_incremental_append(spark, case, workdir):
    import json

    folder, arch = case
    records = _records(arch)
    published = crawl.crawl_archive_to_topic(spark, folder, location=workdir + "/topic").collect()
    decoded = {}
    for r in published:
        assert r.msg_key is None
        v = json.loads(r.msg_value)
        assert set(v) == {"link", "category", "title", "author", "date", "article", "spider"} and v["spider"] == "ledgerbot"
        decoded[r.link] = (v["link"], v["category"], v["title"], v["author"], v["date"], v["article"])
    assert decoded == records
    stored_links = set(pq.read_table(os.path.join(folder, "article_store.parquet"), columns=["link"]).column("link").to_pylist())
    valid = {u: r for u, r in records.items() if all(x not in (None, "") for x in r[:5]) and r[5]}
    expected = {u for u in valid if u not in stored_links}
    got = {r.link for r in crawl.incremental_crawl_append(spark, folder, target=workdir + "/inc").collect()}
    assert got == expected
