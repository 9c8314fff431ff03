"""Jobs on a few made-up feed lines with fixed expected rows."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postflow.functions.json import json_object, tag_text
from postflow.functions.text import mentions
from postflow.plans import feed_jobs, post_analytics
from postflow.sources.keyed_table import KeyedPostTable


def line(post_id, text, ms="1772323200000", reply=None, lang="en"):
    return json.dumps({"id": int(post_id), "id_str": post_id, "text": text, "in_reply_to_status_id": reply,
                       "entities": {"hashtags": []}, "user": {"screen_name": "ann"}, "timestamp_ms": ms, "lang": lang})


@pytest.fixture()
def folder(spark, scratch_dir):
    def write(lines, terms=(), name="data"):
        path = os.path.join(scratch_dir, name)
        rows = [(i, value, datetime(2026, 3, 1)) for i, value in enumerate(lines, 1 if name == "data" else 100)]
        spark.createDataFrame(rows, "seq long, value string, received_at timestamp").write.parquet(f"{path}/feed.parquet")
        spark.createDataFrame([(i, t, True, datetime(2026, 3, 1)) for i, t in enumerate(terms)],
                              "term_id long, term string, active boolean, added_at timestamp").write.parquet(
                                  f"{path}/track_terms.parquet")
        return path
    return write


def test_text_after_an_object_is_malformed(spark):
    values = ['{"a":1}', ' {"a":1} \n', '{"a":1},0] more', '{"a":1} {}', '{"a":1}}', '[1]', '', '{"a":1},"b":2']
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert [r.i for r in frame.where(json_object(F.col("v")).isNotNull()).orderBy("i").collect()] == [0, 1]
    tags = spark.createDataFrame([('{"text":"a"}',), ('{"text":"a"} junk',), ("b",)], "t string")
    assert [r[0] for r in tags.select(tag_text(F.col("t"))).collect()] == ["a", '{"text":"a"} junk', "b"]


def test_names_behind_a_retweet_prefix(spark):
    frame = spark.createDataFrame([("RT @ann@bob hi @cy",), ("RT @ann: @bob",)], "t string")
    assert [r[0] for r in frame.select(mentions(F.col("t"))).collect()] == [["cy"], ["bob"]]


def test_times_in_other_units_do_not_stop_jobs(spark, folder):
    times = ["1772323200000", "1772323200000000", "1772323200000000000", "soon", ""]
    path = folder([line(str(i + 1), "covid", ms) for i, ms in enumerate(times)])
    got = {r[0]: r[1] for r in post_analytics.posts_per_hour(spark, path).collect()}
    assert got[datetime(2026, 3, 1)] == 1


def test_reply_latency(spark, folder):
    start = 1772323200000
    lines = [line("1", "x", str(start))] + [line(str(i + 2), "x", str(start + d), reply=1) for i, d in enumerate((100, 300, 1000))]
    got = post_analytics.reply_latency_by_hour(spark, folder([*lines, line("9", "x", "never", reply=1)])).collect()
    assert [tuple(r) for r in got] == [(datetime(2026, 3, 1), 3, 300.0, 860.0)]


def test_terms_of_signs_and_with_tabs(spark, folder):
    path = folder([line("1", "so \U0001F637 today"), line("2", "Covid")], terms=["\U0001F637", "\tcovid ", "pcr"])
    got = {r.term: r.n_posts for r in post_analytics.term_mentions(spark, path).collect()}
    assert got == {"\U0001F637": 1, "covid": 1, "pcr": 0}


def test_two_feeds_stay_in_one_table(spark, folder, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    feed_jobs.feed_to_table(spark, folder([line("1", "covid")]), table_path=table)
    second = folder([line("2", "covid")], name="next")
    for _ in range(2):
        assert sorted(r.id for r in feed_jobs.feed_to_table(spark, second, table_path=table).collect()) == ["1", "2"]


def test_an_empty_feed_gives_no_rows(spark, folder):
    path = folder([])
    assert feed_jobs.feed_to_table(spark, path).count() == post_analytics.export_posts_by_day(spark, path).count() == 0


def test_deletes_outlive_compaction(spark, folder, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    feed_jobs.feed_to_table(spark, folder([line("1", "covid"), line("2", "covid")]), table_path=table)
    full = KeyedPostTable(spark, table)
    full.delete(spark.createDataFrame([("1",)], "id string"), "gone")
    compacted = full.compact(os.path.join(scratch_dir, "compacted"))
    feed_jobs.feed_to_table(spark, folder([line("1", "covid again")], name="next"), table_path=compacted.path)
    assert [r.id for r in compacted.read().collect()] == ["2"]
