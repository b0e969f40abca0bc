"""The command-line entry."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from presswork.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, sf001, workdir):
    out = os.path.join(workdir, "counts")
    assert main(["category_article_counts", sf001, out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["category", "n_rows", "n_links"]
    assert sum(table.column("n_rows").to_pylist()) == pq.read_table(os.path.join(sf001, "article_store.parquet")).num_rows
