import os

from pyspark.sql import functions as F

from postflow import schemas
from postflow.operators import cells as CL
from postflow.operators import feed as FD
from postflow.plans.feed_jobs import stored_posts
from postflow.sources.keyed_table import KeyedPostTable
from tests.test_feed_checks import golden_feed


def as_dict(df, key="id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_golden_table_rows(spark):
    rows = as_dict(stored_posts(golden_feed(spark)))
    assert set(rows) == {"101", "102", "103", "105", "1500000000000000001"}
    assert rows["101"]["text"] == "covid update v2"
    assert rows["103"]["text"].endswith("v2")
    assert rows["103"]["inReplyToStatusId"] == "101"
    assert rows["103"]["hashTags"] == ["Vaccine", "PCR"]


def test_upsert_is_idempotent_and_order_independent(spark, scratch_dir):
    kept = FD.kept_posts(golden_feed(spark))
    table = KeyedPostTable(spark, os.path.join(scratch_dir, "t")).create()
    table.upsert(kept.where("seq <= 6"), "1")
    assert {r.id for r in table.read().collect()} == {"101", "102", "103", "105"}
    table.upsert(kept.where("seq > 6"), "2")
    once = sorted(map(tuple, table.read().collect()))
    table.upsert(kept.where("seq > 6"), "2")
    assert sorted(map(tuple, table.read().collect())) == once
    other = KeyedPostTable(spark, os.path.join(scratch_dir, "u")).create()
    other.upsert(kept.where("seq > 6"), "a")
    other.upsert(kept.where("seq <= 6"), "b")
    assert sorted(map(tuple, other.read().collect())) == once
    assert sorted(map(tuple, stored_posts(golden_feed(spark)).collect())) == once


def test_replace_gives_empty_table_with_view_schema(spark, scratch_dir):
    kept = FD.kept_posts(golden_feed(spark))
    path = os.path.join(scratch_dir, "t")
    reader = KeyedPostTable(spark, path).create()
    reader.upsert(kept, "1")
    reader.delete(spark.createDataFrame([("101",)], "id string"), "1")
    assert reader.read().count() == 4
    KeyedPostTable(spark, path).create(replace=True)
    assert reader.read().count() == 0
    assert reader.read().schema == schemas.POST
    KeyedPostTable(spark, path).create().upsert(kept.where("seq <= 6"), "1")
    assert {r.id for r in reader.read().collect()} == {"101", "102", "103", "105"}


def test_new_collection_holds_only_the_next_feed(spark, small_dir, scratch_dir):
    from postflow.plans.feed_jobs import replace_post_table
    from postflow.sources.tables import read_feed
    path = os.path.join(scratch_dir, "t")
    got = as_dict(replace_post_table(spark, small_dir, table_path=path))
    assert got and got == as_dict(stored_posts(read_feed(spark, small_dir, "feed_next")))
    assert as_dict(KeyedPostTable(spark, path).read()) == got


def test_compaction_in_place_keeps_rows_and_deletes(spark, scratch_dir):
    kept = FD.kept_posts(golden_feed(spark))
    table = KeyedPostTable(spark, os.path.join(scratch_dir, "t")).create()
    table.upsert(kept.where("seq <= 6"), "1")
    table.delete(spark.createDataFrame([("103",)], "id string"), "1")
    before = as_dict(table.read())
    table.compact()
    assert as_dict(table.read()) == before and table.versions().count() == len(before)
    table.upsert(kept, "2")
    table.compact()
    assert {r.id for r in table.read().collect()} == {"101", "102", "105", "1500000000000000001"}


def test_deletes_win_whenever_they_arrive(spark, scratch_dir):
    kept = FD.kept_posts(golden_feed(spark))
    table = KeyedPostTable(spark, os.path.join(scratch_dir, "t")).create()
    table.delete(spark.createDataFrame([("103",), ("999",)], "id string"), "early")
    table.upsert(kept, "1")
    assert "103" not in {r.id for r in table.read().collect()}
    assert table.read().count() == 4


def test_cells_round_trip(spark):
    posts = stored_posts(golden_feed(spark))
    cells = CL.posts_to_cells(posts)
    assert cells.count() == 5 * 6 + 3
    versioned = cells.select(F.col("id").alias("row_key"), "family", "qualifier",
                             F.encode("value", "UTF-8").alias("value"), F.lit(1).cast("bigint").alias("version"))
    back = as_dict(CL.cells_to_posts(versioned))
    assert back == as_dict(posts)


def test_cells_newest_version_and_repair(spark):
    # Cell versions made up for the test, including Latin-1 bytes that are not UTF-8.
    rows = [
        ("1", "tweet-info", "text", b"old", 1), ("1", "tweet-info", "text", b"caf\xe9", 2),
        ("1", "tweet-info", "hashtags", b'{"indices":[0,3],"text":"Tag"}, b', 1),
        ("1", "tweet-info", "reply_to", b"null", 1), ("1", "general-info", "text", b"wrong family", 9),
        ("1", "general-info", "username", b"ann", 1), ("2", "tweet-info", "hashtags", b"", 1),
        ("2", "tweet-info", "is_retweet", b"true", 1), ("2", "tweet-info", "reply_to", b"7", 3),
    ]
    cells = spark.createDataFrame(rows, schemas.POST_CELLS)
    got = as_dict(CL.cells_to_posts(cells))
    assert got["1"]["text"] == "caf�"
    assert got["1"]["hashTags"] == ["Tag", "b"]
    assert got["1"]["inReplyToStatusId"] is None and got["1"]["retweet"] is False
    assert got["2"]["hashTags"] == [] and got["2"]["retweet"] is True and got["2"]["inReplyToStatusId"] == "7"
    assert got["2"]["username"] is None


def test_utf8_repair_matches_python(spark):
    from postflow.functions import cells as C
    # Byte strings made up for the test: Latin-1, overlong, lone continuation, cut and surrogate forms.
    cases = [b"gar\xe7on", b"\xc0\xaf", b"\x80abc", b"ab\xe2\x82", b"\xed\xa0\x80x", b"ok \xf0\x9f\x98\xb7",
             b"\xf4\x90\x80\x80", b"\xe2\x82\xe2\x82\xac", b"", b"\xff\xfe"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, v binary")
    for r in df.select("i", C.is_valid_utf8(F.col("v")).alias("ok"), C.decode_utf8(F.col("v")).alias("r")).collect():
        raw = cases[r.i]
        assert r.r == raw.decode("utf-8", "replace")
        assert r.ok == _strict_ok(raw)


def _strict_ok(raw):
    try:
        raw.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_cells_as_written_keep_the_inverted_reply_rule(spark):
    import json
    from postflow.plans.cell_jobs import stored_rows_as_written
    rows = as_dict(stored_rows_as_written(golden_feed(spark)))
    assert {k for k, r in rows.items() if r["inReplyToStatusId"] == "null"} == {"101", "102", "103"}
    assert rows["105"]["inReplyToStatusId"] is None and rows["1500000000000000001"]["inReplyToStatusId"] is None
    assert [json.loads(t) for t in rows["103"]["hashTags"]] == [
        {"text": "Vaccine", "indices": [0, 8]}, {"text": "PCR", "indices": [13, 17]}]
    cells = CL.posts_to_cells(stored_rows_as_written(golden_feed(spark)))
    assert cells.count() == 5 * 6 + 3


def test_compacted_table_resolves_like_full_history(spark, scratch_dir):
    kept = FD.kept_posts(golden_feed(spark))
    full = KeyedPostTable(spark, os.path.join(scratch_dir, "full")).create()
    full.upsert(kept.where("seq <= 3"), "1")
    full.upsert(kept.where("seq > 3 AND seq <= 8"), "2")
    small = full.compact(os.path.join(scratch_dir, "compacted"))
    assert small.versions().count() == small.read().count()
    later = kept.where("seq > 8")
    full.upsert(later, "3")
    small.upsert(later, "3")
    assert sorted(map(tuple, small.read().collect())) == sorted(map(tuple, full.read().collect()))


def test_feed_to_table_rerun_leaves_table_unchanged(spark, small_dir, scratch_dir):
    from postflow.plans.feed_jobs import feed_to_table
    path = os.path.join(scratch_dir, "table")
    first = sorted(map(tuple, feed_to_table(spark, small_dir, table_path=path).collect()), key=repr)
    second = sorted(map(tuple, feed_to_table(spark, small_dir, table_path=path).collect()), key=repr)
    assert first == second and first
    quarantine = spark.read.parquet(os.path.join(path, "quarantine"))
    assert quarantine.count() == quarantine.select("seq").distinct().count() > 0


def test_export_rerun_replaces_partitions(spark, small_dir, scratch_dir):
    from postflow.plans.post_analytics import export_posts_by_day
    out = os.path.join(scratch_dir, "by_day")
    first = sorted(map(tuple, export_posts_by_day(spark, small_dir, out_path=out).collect()))
    second = sorted(map(tuple, export_posts_by_day(spark, small_dir, out_path=out).collect()))
    assert first == second
    assert sum(n for _, n in first) == spark.read.parquet(out).count()


def test_row_with_only_stray_cells_is_still_a_post(spark):
    # Cells made up for the test: row 9 holds only a qualifier no reader knows.
    rows = [("8", "general-info", "username", b"ann", 1), ("9", "general-info", "source", b"web", 1)]
    cells = spark.createDataFrame(rows, schemas.POST_CELLS)
    got = as_dict(CL.cells_to_posts(cells))
    assert set(got) == {"8", "9"}
    assert got["9"]["username"] is None and got["9"]["hashTags"] == [] and got["9"]["retweet"] is False
    only_names = {r.id: r.username for r in CL.cells_to_posts(cells, ["username"]).collect()}
    assert only_names == {"8": "ann", "9": None}
