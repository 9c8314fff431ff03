import random
import re

import pytest

from postflow.llm import passage_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_version(rows, size=13):
    """Compare every run of words with every other."""
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, own in words:
        for i in range(len(own) - size + 1):
            if doc_id is not None:
                first[tuple(own[i:i + size])] = min(first.get(tuple(own[i:i + size]), doc_id), doc_id)
    found = []
    for doc_id, own in words:
        gone = {i + j for i in range(len(own) - size + 1) for j in range(size)
                if doc_id is not None and first[tuple(own[i:i + size])] < doc_id}
        found.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(found, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("part_chars", [passage_dedup.PART_CHARS, 2000])
def test_equals_comparing_every_run(spark, monkeypatch, part_chars):
    monkeypatch.setattr(passage_dedup, "PART_CHARS", part_chars)
    rnd = random.Random(5)
    word = lambda: rnd.choice(["Ab", "ab", "é", "日本", "x", "the", "of"]) + str(rnd.randrange(6))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 19, 60)]
    rows = []
    for doc_id in rnd.sample(range(500), 80):
        own = [word() for _ in range(rnd.randrange(30))]
        for _ in range(rnd.randrange(4)):
            # Any distance to the start of the text, and so to the anchors.
            own += rnd.choice(passages) + [word() for _ in range(rnd.randrange(9))]
        rows.append((doc_id, "".join(w + rnd.choice([" ", "\n", " \t"]) for w in own)))
    rows += [(7000, None), (7001, ""), (7002, " \n "), (None, rows[0][1]), (None, rows[0][1]), rows[3], (7003, " ".join(passages[4] * 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = rows_of(passage_dedup.drop_repeated_passages(docs))
    assert found == plain_version(rows)
    assert sum(r[2] for r in found) > 500


def test_longer_passages_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, "a"), (2, "new " + text, "b"), (3, text[:60], "c")]
    docs = spark.createDataFrame(rows, "ID int, text string, home string").withColumnRenamed("ID", "key")
    assert rows_of(passage_dedup.drop_repeated_passages(docs, size=20, doc_id="key")) == plain_version([r[:2] for r in rows], 20)
    with pytest.raises(ValueError):
        passage_dedup.drop_repeated_passages(docs, size=7, doc_id="key")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passage_dedup.drop_repeated_passages(docs).collect() == []
