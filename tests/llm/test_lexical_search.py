import math
import random
import re
from collections import Counter

import pytest

from postflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_version(docs, items, top):
    """Score every document for every item, one by one."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, own in counted:
            norm = 75 + 25 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
                        for t in terms(text) if own[t])
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("query_chars", "cells"), [(lexical_search.QUERY_CHARS, lexical_search.CELLS), (300, 50)])
def test_equals_scoring_one_by_one(spark, monkeypatch, query_chars, cells):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rnd = random.Random(2)
    word = lambda: rnd.choice(["The", "the", "É", "é", "a1", "x-y", "日本"]) + rnd.choice(["", "s", "t"]) * rnd.randrange(3)
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rnd.randrange(1, 60))) for i in range(90)]
    # Equal texts tie; the others have no terms.
    docs += [(100 + i, docs[0][1]) for i in range(5)] + [(200, None), (201, ""), (202, "?! ")]
    common = text(8)
    items = [(i, f"{common} {text(rnd.randrange(1, 9))}") for i in range(12)] + [(50, "the the the"), (51, "unseen")]
    asked = items + [items[0], (52, None), (53, "..")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(asked, "item_id long, text string"), top=7)
    assert sorted(tuple(r) for r in found.collect()) == plain_version(docs, items, 7)


def test_shared_terms_are_summed_once():
    plan = lexical_search.share_terms(["a b c d x", "a b c d y", "d c b a", "z z"])
    # Three items hold the same four terms: one node stands for them.
    assert [len(p) for p in (plan.leaf_terms, plan.nodes)] == [7, 6]


def test_empty_tables_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (5, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "two"), (None, "three"), ("q", "one")], "item_id string, text string")
    found = [tuple(r)[:3] for r in lexical_search.search(docs, items).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 5), ("q", 1, 4), ("q", 2, None)]
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    assert lexical_search.search(docs.limit(0), items).collect() == []
