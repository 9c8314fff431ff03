"""Iterative graph algorithms as repeated joins and aggregations.

Each iteration is a Spark job over the whole edge and node sets; lineage is
cut with reliable checkpoints so long runs stay cheap to plan and survive
lost executors.  Joins keyed by a hot node (a thread root, a big component)
are skewed on one side only; adaptive execution splits those partitions.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.sources.workspace import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, computing it once."""
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Follow parent links to the root of every chain by pointer jumping.

    `nodes` has `id` and `parent` (NULL for a root; the parent must be a
    present id).  Returns id, root_id and depth (steps to the root).  Only
    nodes with a parent take part in the rounds.  Each round doubles the
    distance a pointer covers, so a chain of length L needs about log2(L)
    rounds.  Nodes on a cycle, or leading to one, never reach a root: once a
    round finishes no further node, those left get NULL.
    """
    roots = nodes.where(F.col("parent").isNull()).select(
        "id", F.col("id").alias("root_id"), F.lit(0).cast("int").alias("depth"))
    linked = nodes.where(F.col("parent").isNotNull())
    inner = linked.select(F.col("id").alias("parent"), F.lit(False).alias("_root"))
    state = _cut(linked.join(inner, "parent", "left").select(
        "id", F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("depth"),
        F.coalesce("_root", F.lit(True)).alias("at_root")))
    total, finished, before = state.count(), state.where("at_root").count(), -1
    while before < finished < total:
        onward = state.select(F.col("id").alias("anc"), F.col("anc").alias("t_anc"),
                              F.col("depth").alias("t_depth"), F.col("at_root").alias("t_root"))
        # A root is no node of `state`, so whoever has reached one stays as it is.
        state = _cut(state.join(onward, "anc", "left").select(
            "id", F.coalesce("t_anc", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("t_depth", F.lit(0))).alias("depth"),
            F.coalesce("t_root", "at_root").alias("at_root")))
        before, finished = finished, state.where("at_root").count()
    return roots.unionByName(state.select(
        "id",
        F.when(F.col("at_root"), F.col("anc")).alias("root_id"),
        F.when(F.col("at_root"), F.col("depth")).cast("int").alias("depth"),
    ))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has `node`; `edges` has `src` and `dst`, read as undirected.
    Edges are redrawn until each component is a star around its smallest
    node: first every node ties its greater neighbours to the smallest node it
    knows, then its smaller ones.  The number of rounds grows with the
    logarithm of the graph, for long paths too.
    """
    stars = _cut(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    drawn = None
    while drawn != (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()):
        drawn = now
        both = stars.select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        wide = both.join(least.hint("merge"), "src").where("dst > src").select(
            F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        least = wide.groupBy("src").agg(F.min("dst").alias("low"))
        stars = _cut(wide.join(least.hint("merge"), "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
                     .where("src != dst").distinct())
    return nodes.select("node").distinct().join(
        stars.withColumnRenamed("src", "node").hint("merge"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("label"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, cut_every: int = 5) -> DataFrame:
    """Weighted PageRank by power iteration.

    `edges` has `src`, `dst` and `weight`.  A node's score is split over its
    out-edges in proportion to weight; nodes without out-edges spread
    their score evenly over all nodes.  Stops when the scores move by less
    than `tol` in total.  Returns node and score, which sum to 1.
    """
    spark = edges.sparkSession
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_w"))
    nodes = _cut(nodes.join(out_w, "node", "left").select("node", (F.col("out_w").isNull()).alias("dangling")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node STRING, score DOUBLE")
    # Shares and scores are hash-partitioned by node id with the session's
    # shuffle partition count, so each round's joins reuse that layout and
    # the only shuffle per round is the sum of inflow by target.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = edges.join(out_w.withColumnRenamed("node", "src"), "src")\
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    shares = _cut(shares.repartition(parts, "src"))
    scores = _cut(nodes.select("node", "dangling", F.lit(1.0 / n).alias("score")).repartition(parts, "node"))
    dangling = scores.where(F.col("dangling")).agg(F.sum("score")).first()[0] or 0.0
    for i in itertools.count():
        base = (1.0 - damping) / n + damping * dangling / n
        inflow = shares.join(scores.select(F.col("node").alias("src"), "score"), "src")\
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        new = scores.select("node", "dangling", F.col("score").alias("old")).join(inflow, "node", "left")\
            .select("node", "dangling", "old",
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"))
        new = _cut(new) if (i + 1) % cut_every == 0 else new.persist()
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dangling")).first()
        scores.unpersist()
        scores = new.drop("old")
        dangling = stats.dangling or 0.0
        if stats.delta < tol:
            break
    return scores.select("node", "score")
