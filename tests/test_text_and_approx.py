import itertools
import random

from pyspark.sql import functions as F

from postflow import schemas
from postflow.plans.text_mining import near_duplicate_pairs
from postflow.operators.ranking import number_rows


def shingles(text):
    w = text.lower().split()
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(40)]
    base = [" ".join(rnd.choice(vocab) for _ in range(25)) for _ in range(12)]
    texts = []
    for t in base:
        texts.append(t)
        words = t.split()
        words[rnd.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
        texts.append(t.upper())
    texts += ["too short", "", "two  words", " ".join(vocab[:30])]
    rows = [(str(1000 + i), t, False, None, [], "u", "0", "en") for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, schemas.POST)
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(posts).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    want = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.6:
                want[(a, b)] = j
    assert all(got[k] >= 0.6 and abs(got[k] - len(sets[k[0]] & sets[k[1]]) / len(sets[k[0]] | sets[k[1]])) < 1e-12
               for k in got)
    high = [k for k, j in want.items() if j >= 0.8]
    assert sum(1 for k in high if k in got) >= 0.95 * len(high)
    assert high


def test_number_rows_is_a_total_ranking(spark):
    rnd = random.Random(2)
    rows = [(g, rnd.randint(0, 5), f"k{i:03d}") for i, g in enumerate(rnd.choice("abc") for _ in range(300))]
    df = spark.createDataFrame(rows, "g string, n int, key string").repartition(7)
    got = number_rows(df, [F.col("n").desc(), F.col("key").asc()], partition_by=["g"]).collect()
    for g in "abc":
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [(r.n, r.key) for r in mine] == [(n, k) for _, n, k in want]
        assert [r["rank"] for r in mine] == list(range(1, len(want) + 1))
