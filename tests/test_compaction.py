"""Compaction of the keyed table while others write to it, and reads that touch few files."""

import os
import threading

from pyspark.sql import functions as F

from postflow import schemas
from postflow.sources.keyed_table import KeyedPostTable
from postflow.sources.workspace import list_paths


def posts(spark, rows):
    """Posts made up for the test from (id, seq, text, reply id)."""
    return spark.createDataFrame(rows, "id string, seq long, text string, inReplyToStatusId string").select(
        "id", "seq", "text", F.lit(False).alias("retweet"), "inReplyToStatusId", F.array(F.lit("t")).alias("hashTags"),
        F.lit("ann").alias("username"), F.lit("1").alias("timeStamp"), F.lit("en").alias("lang"))


def texts(table):
    rows = [(r.id, r.text, r.inReplyToStatusId) for r in table.read().collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_post_written_during_a_compaction_remains(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    table, other = KeyedPostTable(spark, path).create(), KeyedPostTable(spark, path)
    table.upsert(posts(spark, [("1", 1, "a", "9"), ("2", 2, "b", None)]), "first")
    resolve = KeyedPostTable._resolve

    def late_writer(self, *args):
        # The compaction has read the table but not written it yet.
        monkeypatch.setattr(KeyedPostTable, "_resolve", resolve)
        other.upsert(posts(spark, [("1", 5, "a2", None), ("3", 3, "c", None)]), "second")
        return resolve(self, *args)

    monkeypatch.setattr(KeyedPostTable, "_resolve", late_writer)
    table.compact(keep_seconds=0)
    wanted = {"1": ("a2", "9"), "2": ("b", None), "3": ("c", None)}
    assert texts(table) == texts(other) == wanted
    table.compact(keep_seconds=0)
    assert texts(table) == wanted


def test_two_compactions_at_once_lose_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    tables = [KeyedPostTable(spark, path, buckets=3).create() for _ in range(2)]
    failures = []

    def work(table, start):
        try:
            for i in range(start, start + 6, 2):
                table.upsert(posts(spark, [(str(i), i, f"v{i}", None), ("hot", i, f"v{i}", None)]), str(i))
                table.compact()
        except Exception as error:
            failures.append(error)

    threads = [threading.Thread(target=work, args=(t, i)) for i, t in enumerate(tables)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not failures
    wanted = {str(i): (f"v{i}", None) for i in range(6)} | {"hot": ("v5", None)}
    assert texts(tables[0]) == wanted


def test_replaced_folders_go_once_no_reader_needs_them(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    table = KeyedPostTable(spark, path, buckets=2).create()
    rows = posts(spark, [(str(i), i, "a", None) for i in range(20)])
    table.upsert(rows, "1")
    reader = table.read()
    table.compact()
    assert reader.count() == 20
    table.upsert(rows, "1")
    assert texts(table).keys() == {str(i) for i in range(20)}
    table.compact(keep_seconds=0)
    assert not list_paths(spark, os.path.join(path, "batches", "batch=1"))
    assert len(texts(table)) == table.versions().count() == 20


def test_batch_written_again_with_more_rows_counts_again(spark, scratch_dir):
    table = KeyedPostTable(spark, os.path.join(scratch_dir, "t"), buckets=2).create()
    table.upsert(posts(spark, [("1", 1, "a", None)]), "day")
    table.compact()
    table.upsert(posts(spark, [("1", 1, "a", None), ("2", 2, "b", None)]), "day")
    assert texts(table) == {"1": ("a", None), "2": ("b", None)}


def test_only_touched_buckets_are_written_and_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    table = KeyedPostTable(spark, path, buckets=8).create()
    table.upsert(posts(spark, [(f"{i:05}", i, "a" * 50, None) for i in range(4000)]), "1")
    table.compact()
    before = set(list_paths(spark, os.path.join(path, "base", "*", "bucket=*")))
    table.upsert(posts(spark, [("00007", 9000, "new", None)]), "2")
    table.delete(spark.createDataFrame([("00008",)], "id string"), "2")
    table.compact()
    assert 1 <= len(set(list_paths(spark, os.path.join(path, "base", "*", "bucket=*"))) - before) <= 2
    found = table.get(["00007", "00008", "03999", "missing"])
    assert sorted((r.id, r.text) for r in found.collect()) == [("00007", "new"), ("03999", "a" * 50)]
    assert found.schema == schemas.POST
    assert len([f for f in found.inputFiles() if "/base/" in f]) <= 4
