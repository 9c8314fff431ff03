"""Stages of the corpus pipeline on small made-up texts."""

import os
import random
import zlib

import pytest

import corpus_pipeline
from postflow.llm import byte_bpe


@pytest.fixture(scope="module")
def corpus():
    """Sentences as good texts, signs and repeats as bad ones, and odd rows; addresses are made up."""
    rnd = random.Random(3)
    words = ["river", "stone", "evening", "teacher", "garden", "slowly", "letter", "between", "winter", "market", "honest", "the", "of", "and"]
    sentence = lambda: " ".join(rnd.choice(words) for _ in range(12)).capitalize() + "."
    address = " Write to ann@example.org now."
    good = [(i, " ".join(sentence() for _ in range(rnd.randrange(4, 9))) + address * (i % 3 == 0)) for i in range(150)]
    bad = [(1000 + i, "!!! $$$ ### 000 " * rnd.randrange(20, 40)) for i in range(100)]
    item = " ".join(f"Item{i}" for i in range(12))
    odd = [(2001, good[3][1]), (2002, f"{good[5][1]} {item}"), (2004, None), (2005, ""),
           good[9], (None, good[11][1] + " " + good[12][1])]
    return good, bad, odd, item


def write(spark, folder, docs, labels, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "'web' AS source", "cast(length(text) AS long) AS n_chars")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_all_stages_in_a_row(spark, scratch_dir, corpus):
    good, bad, odd, item = corpus
    write(spark, scratch_dir, good + bad + odd, [(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad], [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, scratch_dir)
    texts = {r.doc_id: r for r in byte_bpe.decode_texts(found, byte_bpe.read_vocabulary()).collect()}
    assert not texts.keys() & {i for i, _ in bad}
    assert texts.keys() >= {i for i, _ in good if zlib.crc32(str(i).encode()) % 4 != 2} and None in texts
    assert 2001 not in texts and 2002 not in texts
    assert found.where("doc_id = 9").count() == 1
    assert texts[4].text == good[4][1] and texts[3].text == good[3][1].replace("ann@example.org", "[email]")


@pytest.mark.parametrize("rows", [0, 2])
def test_empty_tables_lose_nothing(spark, scratch_dir, corpus, rows):
    """Without labels nothing is known to be bad."""
    write(spark, scratch_dir, corpus[0][:rows], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == rows


def test_a_copy_with_a_fifth_added_is_dropped(spark):
    text = " ".join(f"w{i}" for i in range(100))
    longer = f"{text} {' '.join(f'new{i}' for i in range(20))}"
    other = " ".join(f"v{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (2, longer), (3, other)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_one_row_of_each_group_is_kept(spark):
    """Rows delivered twice, copies without an id, and one id that carries a copy and another text."""
    first, second, third, fourth = (" ".join(f"{c}{i}" for i in range(50)) for c in "abcd")
    rows = [(1, first), (1, first), (None, second), (None, second), (5, third), (6, third), (6, fourth), (7, None), (8, ""),
            (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [
        (1, first), (None, second), (5, third), (6, fourth), (7, None), (8, "")]))
