import os

from pyspark.sql import functions as F

from postflow.operators import feed as FD
from postflow.sources.tables import read_feed
from tests import reference_python as R

# Lines made up for the test: valid posts and the kinds of broken lines a feed carries.
GOLDEN = [
    '{"id":101,"id_str":"101","text":"covid update","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"ann"},"timestamp_ms":"1640995201000","lang":"en"}',
    '{"id":102,"id_str":"102","text":"RT @ann: covid update","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"bob"},"timestamp_ms":"1640995202000","lang":"en"}',
    '{"id":103,"id_str":"103","text":"#Vaccine and #PCR news","in_reply_to_status_id":101,"entities":{"hashtags":[{"text":"Vaccine","indices":[0,8]},{"text":"PCR","indices":[13,17]}]},"user":{"screen_name":"ann"},"timestamp_ms":"1640995203000","lang":"en"}',
    '{"id":104,"id_str":"104","text":"covid hoy","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"cat"},"timestamp_ms":"1640995204000","lang":"es"}',
    '{"id":105,"id_str":"105","text":"rt @ann COVID-19 <ok> é 😷","in_reply_to_status_id":101,"entities":{"hashtags":[]},"user":{"screen_name":"cat"},"timestamp_ms":"1640995205000","lang":"en"}',
    '{"id":106,"id_str":"106","text":"vaccines only","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"dan"},"timestamp_ms":"1640995206000","lang":"en"}',
    '{"id":101,"id_str":"101","text":"covid update v2","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"ann"},"timestamp_ms":"1640995200000","lang":"en"}',
    '{"id":1500000000000000001,"id_str":"1500000000000000001","text":"pcr.","in_reply_to_status_id":1400000000000000001,"entities":{"hashtags":[]},"user":{"screen_name":"Ann"},"timestamp_ms":"1640995208000","lang":"en"}',
    '{"id":109,"id_str":"109","text":"covid","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"bob"},"timestamp_ms":"1640995209000","lang":"EN"}',
    '{"limit":{"track":5}}',
    '{"id":111,"id_str":"111","text":"covid","entities":{"hashtags":[]},"user":{"screen_name":"eve"},"timestamp_ms":"1640995211000","lang":"en"}',
    '{"id":112,"id_str":"112","text":"covid","in_reply_to_status_id":null,"entities":{"hashtags":[]},"user":{"screen_name":"eve"},"timestamp_ms":1640995212000,"lang":"en"}',
    '{"id":113,"id_str":"113","text":"cov',
    '{"id":103,"id_str":"103","text":"#Vaccine and #PCR news v2","in_reply_to_status_id":null,"entities":{"hashtags":[{"text":"Vaccine","indices":[0,8]},{"text":"PCR","indices":[13,17]}]},"user":{"screen_name":"ann"},"timestamp_ms":"1640995214000","lang":"en"}',
]

ODD_LINES = [
    "", "   ", "﻿{\"a\":1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}',
    '{"a":1,"a":2}', "[1,2]", '"text"', "{'a':1}", '{"a":NaN}', ' {"id_str":"1"}\t',
]


def golden_feed(spark, lines=GOLDEN):
    rows = [(i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "seq BIGINT, value STRING").withColumn(
        "received_at", F.timestamp_millis(F.lit(1640995200000) + F.col("seq") * 1000)
    )


def test_golden_reasons(spark):
    got = {r.seq: r.reason for r in FD.validate(golden_feed(spark)).collect()}
    assert got[10] == "id_str"
    assert got[11] == "in_reply_to_status_id"
    assert got[12] == "timestamp_ms"
    assert got[13] == "malformed_json"
    assert all(got[s] is None for s in [1, 2, 3, 4, 5, 6, 7, 8, 9, 14])


def test_odd_lines_match_python_rules(spark):
    got = {r.seq: r.reason for r in FD.validate(golden_feed(spark, ODD_LINES)).collect()}
    for i, line in enumerate(ODD_LINES):
        assert got[i + 1] == R.reason(line), line


def test_reasons_match_python_on_dirty_feed(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    got = {r.seq: r.reason for r in FD.validate(feed).collect()}
    lines = {r.seq: r.value for r in feed.select("seq", "value").collect()}
    bad = [(s, got[s], R.reason(v)) for s, v in lines.items() if got[s] != R.reason(v)]
    assert not bad, bad[:5]


def test_flatten_matches_python_on_dirty_feed(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    lines = {r.seq: r.value for r in feed.select("seq", "value").collect()}
    got = {r.seq: r.asDict() for r in FD.flatten(feed).collect()}
    expected = {s: R.flatten(v) for s, v in lines.items() if R.reason(v) is None}
    assert set(got) == set(expected)
    for s, row in expected.items():
        g = dict(got[s])
        g.pop("seq")
        assert g == row, (s, g, row)


def test_golden_flatten_fields(spark):
    rows = {r.seq: r for r in FD.flatten(golden_feed(spark)).collect()}
    assert rows[2].retweet is True and rows[5].retweet is False
    assert rows[3].hashTags == ["Vaccine", "PCR"] and rows[3].inReplyToStatusId == "101"
    assert rows[8].id == "1500000000000000001" and rows[8].inReplyToStatusId == "1400000000000000001"
    assert rows[1].inReplyToStatusId is None and rows[1].hashTags == []


def test_term_filter_whole_words(spark):
    kept = {r.seq for r in FD.tracked(FD.flatten(golden_feed(spark))).collect()}
    assert 6 not in kept
    assert {1, 2, 3, 5, 8} <= kept


def test_term_filter_matches_python_on_dirty_feed(spark, odd_dir):
    posts = FD.flatten(read_feed(spark, odd_dir))
    texts = {r.seq: r.text for r in posts.select("seq", "text").collect()}
    kept = {r.seq for r in FD.tracked(posts).select("seq").collect()}
    expected = {s for s, t in texts.items() if R.tracked(t)}
    assert kept == expected
