"""Physical-plan properties the jobs are designed around."""

from __future__ import annotations

import re

import pytest

from presswork.operators import links
from presswork.plans import analysis, crawl, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_filter_reaches_the_scan(spark, sf001):
    plan = _plan(store.read_articles(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(category,asia\)", plan)


def test_centre_assignment_is_narrow(spark, sf001):
    plan = _plan(analysis.assign_clusters(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan


def test_vocabulary_needs_one_shuffle(spark, sf001):
    plan = _plan(analysis.corpus_vocabulary(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_top_terms_limit_before_the_shuffle(spark, sf001):
    plan = _plan(analysis.top_terms_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [crawl.walk_archive, crawl.repeated_listing_links, crawl.extraction_failures])
def test_page_bodies_are_never_shuffled(spark, sf001, job, monkeypatch):
    plans = []
    latest_parsed = links.latest_parsed
    monkeypatch.setattr(links, "latest_parsed", lambda *a: plans.append(latest_parsed(*a)) or plans[-1])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans.append(job(spark, sf001))
        for plan in plans:
            tree = plan._jdf.queryExecution().executedPlan().toString()
            below = [line for line in tree.splitlines() if "html#" in line]
            assert all("Scan" in line or "Filter" in line or "Project" in line or "ArrowEvalPython" in line for line in below)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
