"""Erasure, repairs, retweet cascades and term suggestions against plain Python versions, on made-up feed lines."""

import json
import math
import os
import re
from datetime import datetime, timedelta

import pytest

from postflow import schemas
from postflow.plans.cascades import retweet_cascades
from postflow.plans.erasure import erase_deleted_posts
from postflow.plans.repairs import repair_rejected_lines
from postflow.plans.term_suggestions import suggest_tracked_terms
from postflow.sources.tables import read_feed, read_legacy_cells
from postflow.sources.workspace import list_paths, shared_dir

START = datetime(2026, 3, 1)


def line(post_id, text, username="ann", lang="en", **more):
    return json.dumps({"id": int(post_id), "id_str": post_id, "text": text, "in_reply_to_status_id": None,
                       "entities": {"hashtags": []}, "user": {"screen_name": username}, "timestamp_ms": "1772323200000",
                       "lang": lang, **more}, ensure_ascii=False)


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": int(post_id), "id_str": post_id}}})


@pytest.fixture()
def folder(spark, scratch_dir):
    def write(feed, feed_next=(), cells=(), terms=()):
        for name, lines in (("feed", feed), ("feed_next", feed_next)):
            rows = [(i, value, START + timedelta(minutes=i, days=name == "feed_next")) for i, value in enumerate(lines)]
            spark.createDataFrame(rows, schemas.FEED).write.parquet(f"{scratch_dir}/{name}.parquet")
        spark.createDataFrame(list(cells), schemas.POST_CELLS).write.parquet(f"{scratch_dir}/legacy_cells.parquet")
        spark.createDataFrame([(i, t, True, START) for i, t in enumerate(terms)], schemas.TRACK_TERMS).write.parquet(
            f"{scratch_dir}/track_terms.parquet")
        return scratch_dir
    return write


def test_deleted_posts_are_erased_everywhere(spark, folder):
    kept = [line("12", "a longer id"), line("3", "a reply", in_reply_to_status_id=1), None, "", notice("1"), notice("1")]
    gone = [line("1", "first"), line("1", "first"), '{"id" :\t1, "text": "cut o', '{"id_str":"1', '{"id":1} trailing']
    cells = [(key, "post", "text", b"x", v) for key in ("1", "12", "2") for v in (1, 2)]
    path = folder([*kept, *gone], [line("2", "later"), line("4", "stays"), notice("2"), notice("99")], cells)
    out = os.path.join(path, "out")
    assert {tuple(r) for r in erase_deleted_posts(spark, path, out).collect()} == {("1", 5, 2), ("2", 1, 2), ("99", 0, 0)}
    assert sorted(str(r.value) for r in read_feed(spark, out).collect()) == sorted(map(str, kept))
    assert not list_paths(spark, os.path.join(shared_dir(spark), "postflow", "erasure-staged-*"))
    assert read_feed(spark, out, "feed_next").count() == 3
    assert {r.row_key for r in read_legacy_cells(spark, out).collect()} == {"12"}
    again = erase_deleted_posts(spark, out, os.path.join(path, "again"))
    assert {tuple(r) for r in again.collect()} == {("1", 0, 0), ("2", 0, 0), ("99", 0, 0)}
    assert read_feed(spark, os.path.join(path, "again")).count() == len(kept)


def test_retweets_lead_to_their_originals(spark, folder):
    feed = [line("1", "Masks help a lot", "ann"), line("2", "RT @ann: Masks help a lot", "bob"),
            line("3", "RT @bob: RT @ann: Masks help…", "cy"), line("4", "RT @ann: Masks…", "bob"),
            line("5", "RT @ann: masks help a lot", "cy"), line("6", "RT @dan: not yet", "bob"), line("7", "…", "eve"),
            line("8", "RT @eve: …", "ann"), "cut off"]
    later = [line("9", "not yet", "dan"), line("10", "Masks help a lot", "ann"), line("11", "RT @ann: Masks help a lot", "fay"),
             line("2", "RT @ann: Masks help a lot", "bob")]
    got = {r.id: tuple(r)[1:] for r in retweet_cascades(spark, folder(feed, later)).collect()}
    minute = timedelta(minutes=1)
    assert got == {"1": ("ann", 4, 3, 2, START + minute, START + timedelta(days=1) + 2 * minute),
                   "7": ("eve", 1, 1, 1, START + 7 * minute, START + 7 * minute)}


def test_suggested_terms(spark, folder):
    texts = ["covid fever cough", "covid fever", "Covid: fever, fever!", "pcr cough today", "sunny today", "cough sunny", "sunny walk", "walk"]
    feed = [line(str(i + 1), t) for i, t in enumerate(texts)] + [line("50", "covid fiebre", lang="es"), line("1", "covid fever cough")]
    got = [tuple(r) for r in suggest_tracked_terms(spark, folder(feed, [line("8", "today walk")], terms=[" COVID", "pcr"])).collect()]
    texts[7] = "today walk"
    sets = [(set(re.findall("[a-z]+", t.lower())), bool(re.search(r"\b(covid|pcr)\b", t.lower()))) for t in texts]
    on, want = sum(o for _, o in sets), []
    for word in set().union(*(s for s, _ in sets)) - {"covid", "pcr"}:
        a, c = (sum(word in s and o is side for s, o in sets) for side in (True, False))
        off, n = len(sets) - on, len(sets)
        if a / on > c / off:
            cells = [(a, on * (a + c)), (c, off * (a + c)), (on - a, on * (n - a - c)), (off - c, off * (n - a - c))]
            want.append((-round(2 * sum(o * math.log(o * n / e) for o, e in cells if o), 6), word, a, c))
    assert got == [(i, w, a, c, -s) for i, (s, w, a, c) in enumerate(sorted(want), 1)]
    assert [r[1] for r in got] == ["fever", "cough"]


def test_jobs_on_odd_rows(spark, odd_dir):
    erased = erase_deleted_posts(spark, odd_dir)
    assert erased.count() == erased.select("id").distinct().count() > 0
    cascades = retweet_cascades(spark, odd_dir)
    assert cascades.where("n_authors > n_retweets or depth < 1 or first_at > last_at").count() == 0
    assert suggest_tracked_terms(spark, odd_dir, k=5).count() <= 5
    assert repair_rejected_lines(spark, odd_dir).where("change is null or lang != 'en'").count() == 0


def test_jobs_on_empty_feeds(spark, folder):
    path = folder([])
    for job in (erase_deleted_posts, repair_rejected_lines, retweet_cascades, suggest_tracked_terms):
        assert job(spark, path).count() == 0
