import datetime
import random

from pyspark.sql import functions as F

from postflow.operators.graph import chain_roots, connected_components, pagerank
from postflow.plans.graphs import threads
from postflow import schemas


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    names = [f"u{i:03d}" for i in range(120)] + ["Ann", "ann", "Zed"]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(90)] + [("Zed", "Zed")]
    nodes = sorted({x for e in edges for x in e})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.label for r in got.collect()} == brute_components(nodes, edges)


def test_chain_roots_with_cycle(spark):
    # a <- b <- c <- d, e alone, x <-> y form a cycle, z points into the cycle.
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", None), ("x", "y"), ("y", "x"), ("z", "x")]
    got = {r.id: (r.root_id, r.depth) for r in chain_roots(spark.createDataFrame(rows, "id string, parent string")).collect()}
    assert got["d"] == ("a", 3) and got["a"] == ("a", 0) and got["e"] == ("e", 0)
    assert got["x"] == (None, None) and got["y"] == (None, None) and got["z"] == (None, None)


def test_threads_flag_missing_root_parent(spark):
    rows = [("1", None), ("2", "1"), ("3", "2"), ("4", "99"), ("5", "4")]
    posts = spark.createDataFrame([(i, "t", False, p, [], "u", "0", "en") for i, p in rows], schemas.POST)
    got = {r.id: (r.root_id, r.depth, r.root_missing_parent) for r in threads(posts).collect()}
    assert got["3"] == ("1", 2, False)
    assert got["5"] == ("4", 1, True) and got["4"] == ("4", 0, True)


def brute_pagerank(edges, d=0.85, rounds=500):
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        out.setdefault(a, {})[b] = out.get(a, {}).get(b, 0) + w
    s = {v: 1 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(s[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, targets in out.items():
            total = sum(targets.values())
            for b, w in targets.items():
                new[b] += d * s[a] * w / total
        s = new
    return s


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    names = [f"a{i}" for i in range(25)]
    pairs = {}
    for _ in range(60):
        a, b = rnd.sample(names, 2)
        pairs[(a, b)] = pairs.get((a, b), 0) + rnd.randint(1, 3)
    edges = [(a, b, float(w)) for (a, b), w in pairs.items()]
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    want = brute_pagerank(edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def brute_sessions(events, gap):
    out = []
    by_user = {}
    for u, ms in events:
        by_user.setdefault(u, []).append(ms)
    for u, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                out.append((u, start, last + gap, n))
                start = last = t
                n = 1
        out.append((u, start, last + gap, n))
    return sorted(out)


def test_sessions_match_brute_force_across_buckets(spark):
    from postflow.streaming.aggregates import SESSION_GAP_MS, sessions
    rnd = random.Random(9)
    base = 1_772_323_200_000
    # A busy author posting every few minutes for hours (sessions cross hour
    # buckets), quieter authors, repeated timestamps and gaps of exactly 30 minutes.
    events = [("desk", base + i * rnd.randint(60_000, 600_000)) for i in range(300)]
    events += [("ann", base + rnd.randint(0, 20) * 3_600_000 + rnd.randint(0, 59) * 60_000) for _ in range(60)]
    events += [("bob", base), ("bob", base), ("bob", base + SESSION_GAP_MS), ("bob", base + 2 * SESSION_GAP_MS - 1)]
    df = spark.createDataFrame(events, "username string, ms bigint")
    def ms(ts):
        return int(ts.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)

    got = sorted((r.username, ms(r.session_start), ms(r.session_end), r.n) for r in sessions(df).collect())
    assert got == brute_sessions(events, SESSION_GAP_MS)


def test_number_rows_without_groups(spark):
    from postflow.operators.ranking import number_rows
    rows = [(i % 7, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, key string").repartition(5)
    got = number_rows(df, [F.col("n").desc(), F.col("key").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.key) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 501))


def test_author_rank_matches_power_iteration_on_feed(spark):
    import os
    from postflow.plans.graphs import author_reply_rank
    from postflow.plans.post_analytics import author_reply_pairs
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), "sf0.01")
    edges = [(r.username, r.parent_username, float(r.n)) for r in author_reply_pairs(spark, data_dir).collect()
             if r.username != r.parent_username]
    want = brute_pagerank(edges, rounds=300)
    got = author_reply_rank(spark, data_dir).collect()
    assert {r.username for r in got} == set(want)
    assert max(abs(r.score - want[r.username]) for r in got) < 1e-9
    ordered = sorted(want, key=lambda u: (-want[u], u.encode()))
    assert [r.username for r in sorted(got, key=lambda r: r["rank"])][:20] == ordered[:20]


def test_a_long_path_is_one_component(spark):
    """A single path of 450 nodes, named so that neighbours are far apart in order."""
    names = [f"n{i * 191 % 450:03d}" for i in range(450)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    got = connected_components(nodes, edges).collect()
    assert len(got) == 450 and {r.label for r in got} == {"n000"}


def test_chains_next_to_a_cycle_are_finished(spark):
    """A chain of 100 posts ends at its root; a cycle and the post that leads into it have none."""
    nodes = [("c0", None)] + [(f"c{i}", f"c{i - 1}") for i in range(1, 100)]
    nodes += [("x", "y"), ("y", "z"), ("z", "x"), ("w", "x")]
    got = {r.id: (r.root_id, r.depth) for r in chain_roots(spark.createDataFrame(nodes, "id string, parent string")).collect()}
    assert got == {**{f"c{i}": ("c0", i) for i in range(100)}, **dict.fromkeys("xyzw", (None, None))}
