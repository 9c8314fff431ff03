import math
import os

from pyspark.sql import functions as F

from postflow.operators import feed as FD
from postflow.plans import approx
from postflow.plans.feed_jobs import latest_versions
from postflow.sources.tables import read_feed
from tests.conftest import data_root

MID = os.path.join(data_root(), "sf0.01")


def test_distinct_authors_within_bound(spark):
    got = {r.day: r.n_authors for r in approx.approx_distinct_authors_per_day(spark, MID).collect()}
    posts = latest_versions(read_feed(spark, MID))
    day = F.date_from_unix_date(F.floor(F.col("timeStamp").try_cast("bigint") / 86400000).cast("int"))
    exact = {r.day: r.n for r in posts.groupBy(day.alias("day")).agg(F.count_distinct("username").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_activity_quantiles_within_rank_bound(spark):
    got = approx.approx_author_activity_quantiles(spark, MID).collect()
    counts = sorted(r.c for r in latest_versions(read_feed(spark, MID)).groupBy("username")
                    .agg(F.count("*").alias("c")).collect())
    n = len(counts)
    for r in got:
        assert r.n_authors == n and r.max_posts == counts[-1]
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)


def test_top_hashtags_within_bound(spark):
    got = approx.approx_top_hashtags(spark, MID).collect()
    lines = FD.flatten(read_feed(spark, MID))
    total = lines.count()
    tags = lines.select(F.explode(F.array_distinct(F.transform("hashTags", F.lower))).alias("t"))
    exact = {r.t: r.n for r in tags.groupBy("t").agg(F.count("*").alias("n")).collect()}
    f20 = sorted(exact.values(), reverse=True)[19]
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert all(abs(r.est - exact[r.tag]) <= 0.001 * total for r in got)
    assert {t for t, f in exact.items() if f > f20 + 0.002 * total} <= {r.tag for r in got}


def test_sample_is_reproducible_and_near_fraction(spark):
    a = approx.sample_posts_by_language(spark, MID, fraction=0.1, seed=3)
    b = approx.sample_posts_by_language(spark, MID, fraction=0.1, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {r.lang: r.n for r in latest_versions(read_feed(spark, MID)).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    chosen = {r.lang: r.n for r in a.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    for lang, n in sizes.items():
        assert abs(chosen.get(lang, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_frequent_hashtag_sets_match_apriori(spark):
    import itertools
    from postflow.plans.text_mining import frequent_hashtag_sets
    baskets = [frozenset(t.lower() for t in r.hashTags if t is not None)
               for r in latest_versions(read_feed(spark, MID)).select("hashTags").collect()]
    floor = 0.001 * len(baskets)
    support = {}
    level = {frozenset([t]) for b in baskets for t in b}
    size = 1
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        frequent = {s: c for s, c in counts.items() if c >= floor}
        support.update(frequent)
        size += 1
        items = sorted({t for s in frequent for t in s})
        level = {frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in frequent for sub in itertools.combinations(c, size - 1))}
    got = {tuple(r["items"]): (r["size"], r.n_posts) for r in frequent_hashtag_sets(spark, MID).collect()}
    want = {tuple(sorted(s, key=lambda t: t.encode())): (len(s), c) for s, c in support.items()}
    assert got == want
