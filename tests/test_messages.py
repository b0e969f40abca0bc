"""Message encoding, decoding, quarantine and first-occurrence rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presswork.operators import messages
from presswork.schemas import ARTICLE_SCHEMA, MESSAGE_LOG_SCHEMA

FIELDS = ["link", "category", "title", "author", "date"]


def _log(spark, values):
    rows = [(i, 0, dt.datetime(2015, 1, 1) + dt.timedelta(hours=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def test_decode_flags_malformed_values(spark):
    # Deliberately malformed message values, made up for the test.
    values = [
        "{bad",
        '{"title":"t","article":"s"}',
        '{"title":"t","extra":1}',
        None,
        "[1,2]",
        '{"link":"\\u00e9","article":["a",null]}',
    ]
    got = messages.decode_messages(_log(spark, values)).orderBy("msg_offset").collect()
    assert [r.corrupt for r in got] == [True, True, False, False, True, False]
    assert got[1].title == "t" and got[1].article is None
    assert got[2].title == "t" and got[2].link is None
    assert got[5].link == "é" and got[5].article == ["a", None]


def test_quarantine_reasons_in_order(spark):
    # Made-up unusable messages, one per reason.
    values = [None, "{bad", '{"link":""}', '{"title":"x"}', '{"link":"http://x/a/b.html"}']
    got = [(r.msg_offset, r.reason) for r in messages.quarantine_messages(_log(spark, values)).orderBy("msg_offset").collect()]
    assert got == [(0, "null_value"), (1, "corrupt"), (2, "no_link"), (3, "no_link")]


text = st.one_of(st.none(), st.text(max_size=12))
records = st.lists(
    st.tuples(text, text, text, text, text, st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=4))),
    min_size=1,
    max_size=8,
)


@settings(max_examples=15, deadline=None)
@given(records)
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    encoded = messages.encode_messages(df.withColumn("rid", F.monotonically_increasing_id()), keep=("rid",))
    for r in encoded.collect():
        assert r.msg_key is None
        parsed = json.loads(r.msg_value)
        assert set(parsed) == set(FIELDS + ["article", "spider"])
    log = encoded.select(F.col("rid").alias("msg_offset"), F.lit(0).alias("topic_partition"), F.current_timestamp().alias("msg_timestamp"), "msg_key", "msg_value")
    back = messages.decode_messages(log).orderBy("msg_offset").collect()
    assert [tuple(getattr(b, f) for f in FIELDS + ["article"]) for b in back] == [tuple(r) for r in rows]
    assert not any(b.corrupt for b in back)


def test_first_occurrence_and_latest_update(spark):
    # Made-up article messages: a value, a newer version, and a redelivery.
    v1 = json.dumps({"link": "L", "category": "c", "title": "t", "author": "a", "date": "d", "article": ["x"]})
    v2 = json.dumps({"link": "L", "category": "c", "title": "t2", "author": "a", "date": "d", "article": ["y"]})
    log = _log(spark, [v1, v2, v1, None])
    firsts = {r.msg_value: r.msg_offset for r in messages.first_occurrences(log).collect()}
    assert firsts == {v1: 0, v2: 1}
    latest = messages.latest_update_per_link(messages.good_updates(log)).collect()
    assert [(r.link, r.title, r.msg_offset) for r in latest] == [("L", "t2", 1)]


def test_most_updated_links_ranks_by_count_then_link(spark):
    vals = [json.dumps({"link": link, "article": [str(i)]}) for i, link in enumerate(["b", "a", "b", "a", "c"])]
    vals.append(vals[0])
    got = [(r.rank, r.link, r.n_messages, r.n_versions) for r in messages.most_updated_links(_log(spark, vals), 2).collect()]
    assert got == [(1, "b", 3, 2), (2, "a", 2, 2)]


def test_non_string_values_in_string_fields_are_corrupt(spark):
    # Made-up values with a number, a boolean and an object where strings belong.
    values = ['{"title":5,"link":"a"}', '{"author":true}', '{"date":{"d":1}}', '{"title":null,"link":"b"}']
    got = messages.decode_messages(_log(spark, values)).orderBy("msg_offset").collect()
    assert [r.corrupt for r in got] == [True, True, True, False]
    assert got[0].title is None and got[0].link == "a"
    assert got[3].link == "b"


def test_only_one_strict_json_object_is_valid(spark):
    # Deliberately malformed message values, made up for the test.
    bad = [
        "{'link':'a'}",
        '{"link":"a"} trailing',
        '{"link":"a"}{"link":"b"}',
        '{"link":"a"},{"link":"b"}',
        '{"link":"a"}] trailing',
        '{"link":"a","x":NaN}',
        '{"link":"a","article":[1,2]}',
        '{"link":5,"title":"t"}',
        '{"link":"a"',
        "",
        "null",
        '"a"',
    ]
    good = ['{"link":"a","article":[]}', ' {"link":"a","article":[null]} ', '{"link":null,"article":null}', "{}"]
    got = messages.decode_messages(_log(spark, bad + good)).orderBy("msg_offset").collect()
    assert [r.corrupt for r in got] == [True] * len(bad) + [False] * len(good)
    assert (got[6].link, got[6].article) == ("a", None)
    assert (got[7].link, got[7].title) == (None, "t")
    assert [r.article for r in got[-4:]] == [[], [None], None, None]


def test_each_value_is_parsed_once(spark):
    plan = messages.quarantine_messages(_log(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
