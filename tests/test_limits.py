"""Results don't depend on the size of lists, and broadcasts do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presswork.functions.text import normalize_text
from presswork.operators.joins import broadcast_if_small
from presswork.sources.messages import _kafka_frame
from presswork.sources.tables import stop_word_list


def test_long_stop_lists_are_used_whole(spark):
    words = spark.range(100_001).select(F.concat(F.lit("w"), "id").alias("word"))
    assert len(stop_word_list(words)) == 100_001


def test_broadcasts_are_checked_by_rows_and_bytes(spark):
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(broadcast_if_small(wide))
    assert not hinted(broadcast_if_small(wide, max_bytes=5000))
    assert not hinted(broadcast_if_small(wide, max_rows=5))


def test_capital_sigma_is_lowered_like_any_letter(spark):
    assert spark.range(1).select(normalize_text(F.lit("ΟΣ. Σ"))).first()[0] == "οσ  σ"


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_ids_go_into_topic_headers_as_text(spark, kind):
    row = spark.sql(f"select null msg_key, 'v' msg_value, cast(12 as {kind}) id").transform(lambda d: _kafka_frame(d, "id")).first()
    assert bytes(row.headers[0].value) == b"12"
