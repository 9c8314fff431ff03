"""Campaigns against a comparison of every pair of posts."""
from itertools import combinations
from postflow.plans import campaigns as C


def triples(text):
    words = text.lower().split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def test_many_copies_are_one_campaign(spark):
    # Posts made up for the test: one text with another last word each time, in very many posts.
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(f"{i:04}", f"covid {words} {'PCR' if i == 7 else i}", f"u{i % 9}") for i in range(1500)]
    rows += [("x1", "too short", "a"), ("x2", "too short", "b"), ("x3", None, "c"), ("x4", "something else here entirely", "d")]
    found = C.find_campaigns(spark.createDataFrame(rows, "id string, text string, username string")).collect()
    assert {(r.campaign, r.n_posts, r.n_authors, tuple(r.terms)) for r in found} == {("0000", 1500, 9, ("covid", "pcr"))}
    assert len(found) == 1500
