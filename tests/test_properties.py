"""Property tests over generated posts (all values are made up by hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from postflow import schemas
from postflow.plans.reports import report_lines

text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=30)
ids = st.from_regex(r"[0-9]{1,19}", fullmatch=True)
post = st.tuples(
    ids, text, st.booleans(), st.one_of(st.none(), ids), st.lists(st.text(min_size=1, max_size=8), max_size=3),
    st.one_of(st.none(), st.sampled_from(["ann", "Ann", "bob", ""])), st.from_regex(r"[0-9]{13}", fullmatch=True),
    st.one_of(st.none(), st.sampled_from(["en", "EN", "es", ""])),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(post, min_size=1, max_size=12, unique_by=lambda r: r[0]))
def test_report_counts_sum_to_row_count(spark, rows):
    posts = spark.createDataFrame(rows, schemas.POST)
    lines = report_lines(posts).collect()
    total = [r.n for r in lines if r.report == "row_count"]
    assert total == [len(rows)]
    for report in ("by_user", "by_reply", "by_language"):
        mine = sorted((r for r in lines if r.report == report), key=lambda r: r["rank"])
        assert sum(r.n for r in mine) == len(rows)
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [r.n for r in mine] == sorted((r.n for r in mine), reverse=True)


version = st.tuples(st.sampled_from(["1", "2", "3"]), st.text(max_size=5), st.one_of(st.none(), ids))


@SETTINGS
@given(st.lists(version, min_size=1, max_size=15), st.lists(st.integers(0, 15), max_size=3), st.randoms())
def test_upsert_matches_latest_rule_whatever_the_batches(spark, tmp_path_factory, rows, cuts, rnd):
    import os
    from postflow.sources.keyed_table import KeyedPostTable
    versions = [(seq, i, t, False, r, [], "u", "0", "en") for seq, (i, t, r) in enumerate(rows)]
    schema = T.StructType([T.StructField("seq", T.LongType())] + schemas.POST.fields)
    want = {}
    for seq, i, t, _, r, *_ in versions:
        old = want.get(i, {})
        want[i] = {"text": t, "reply": r if r is not None else old.get("reply")}
    bounds = sorted({0, len(versions), *[min(c, len(versions)) for c in cuts]})
    parts = [versions[a:b] for a, b in zip(bounds, bounds[1:]) if versions[a:b]]
    rnd.shuffle(parts)
    table = KeyedPostTable(spark, os.path.join(str(tmp_path_factory.mktemp("t")), "table"))
    for n, part in enumerate(parts):
        table.upsert(spark.createDataFrame(part, schema), f"b{n}")
    got = {r.id: {"text": r.text, "reply": r.inReplyToStatusId} for r in table.read().collect()}
    assert got == want
