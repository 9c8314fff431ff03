"""Reply graphs: conversation threads, author influence, author communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.graph import chain_roots, connected_components, pagerank
from postflow.operators.ranking import number_rows
from postflow.plans import reference_sql as R
from postflow.plans.feed_jobs import latest_versions
from postflow.plans.post_analytics import reply_pairs
from postflow.sources.tables import read_feed


def threads(posts: DataFrame) -> DataFrame:
    """Root and depth of every post's reply chain, and whether the root
    itself replies to a post that is not present."""
    # Same filtered input on both sides of the self-join, so the scan and
    # shuffle below it are computed once and reused.
    posts = posts.where(F.col("id").isNotNull())
    present = posts.select(F.col("id").alias("parent"), F.lit(True).alias("_present"))
    replies = posts.select("id", F.col("inReplyToStatusId").alias("parent"))
    linked = replies.where(F.col("parent").isNotNull()).join(present, "parent", "left").select(
        "id", F.when(F.col("_present"), F.col("parent")).alias("parent"), F.col("_present").isNull().alias("missing_parent"))
    # Most posts reply to nothing; they would all meet in one task of the join.
    nodes = linked.unionByName(replies.where(F.col("parent").isNull()).withColumn("missing_parent", F.lit(False)))
    roots = chain_roots(nodes.select("id", "parent"))
    flags = nodes.select(F.col("id").alias("root_id"), F.col("missing_parent").alias("root_missing_parent"))
    out = roots.join(flags, "root_id", "left")
    return out.select("id", "root_id", "depth", "root_missing_parent")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every post to the earliest present ancestor of its reply chain."""
    return threads(latest_versions(read_feed(spark, data_dir)))


def author_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors ranked by PageRank over the reply graph (reply passes weight
    to the author replied to)."""
    pairs = reply_pairs(latest_versions(read_feed(spark, data_dir)))
    edges = pairs.where(F.col("username") != F.col("parent_username")).select(
        F.col("username").alias("src"), F.col("parent_username").alias("dst"), F.col("n").cast("double").alias("weight"))
    scores = pagerank(edges).select(F.col("node").alias("username"), "score")
    return number_rows(scores, [F.col("score").desc(), F.col("username").asc()]).select("username", "score", "rank")


def reply_degrees(pairs: DataFrame) -> DataFrame:
    """Per author: replies sent and received and distinct reply partners.

    `pairs` holds (username, parent_username, n).  Self-replies count as
    sent and received but not as a partner.
    """
    sent = pairs.groupBy("username").agg(F.sum("n").alias("replies_sent"))
    received = pairs.groupBy(F.col("parent_username").alias("username")).agg(F.sum("n").alias("replies_received"))
    others = pairs.where(F.col("username") != F.col("parent_username"))
    links = others.select("username", F.col("parent_username").alias("partner"))\
        .union(others.select(F.col("parent_username").alias("username"), F.col("username").alias("partner")))
    partners = links.distinct().groupBy("username").agg(F.count("*").alias("n_partners"))
    out = sent.join(received, "username", "full").join(partners, "username", "left")
    return out.select("username", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("replies_sent", "replies_received", "n_partners")])


def author_reply_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies each author sent and received (parent present) and how many
    other authors they exchanged replies with."""
    return reply_degrees(reply_pairs(latest_versions(read_feed(spark, data_dir))))


def author_reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors grouped by replies in either direction; each group is named
    by its smallest username."""
    pairs = reply_pairs(latest_versions(read_feed(spark, data_dir)))
    nodes = pairs.select(F.col("username").alias("node")).union(pairs.select(F.col("parent_username").alias("node")))
    edges = pairs.select(F.col("username").alias("src"), F.col("parent_username").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("username"), F.col("label").alias("component"), "size")


CONVERSATION_THREADS_SQL = "WITH RECURSIVE " + R.LATEST_VERSIONS.strip() + """,
nodes AS (
  SELECT l.id, CASE WHEN p.id IS NOT NULL THEN l.inReplyToStatusId END AS parent,
         l.inReplyToStatusId IS NOT NULL AND p.id IS NULL AS missing
  FROM latest l LEFT JOIN latest p ON p.id = l.inReplyToStatusId
),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM nodes
  UNION ALL
  SELECT w.id, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.id = w.cur
  WHERE n.parent IS NOT NULL AND w.depth < 100000
),
ends AS (SELECT id, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY id)
SELECT e.id, e.root_id, CAST(e.depth AS INTEGER) AS depth, n.missing AS root_missing_parent
FROM ends e JOIN nodes n ON n.id = e.root_id"""


AUTHOR_REPLY_DEGREES_SQL = R.with_ctes(R.LATEST_VERSIONS, """
, pairs AS (
  SELECT r.username AS u, p.username AS v, count(*) AS n
  FROM latest r JOIN latest p ON p.id = r.inReplyToStatusId GROUP BY ALL
), sent AS (SELECT u AS username, sum(n) AS s FROM pairs GROUP BY u),
received AS (SELECT v AS username, sum(n) AS r FROM pairs GROUP BY v),
links AS (SELECT u AS username, v AS partner FROM pairs WHERE u <> v
          UNION SELECT v, u FROM pairs WHERE u <> v),
partners AS (SELECT username, count(*) AS k FROM links GROUP BY username),
names AS (SELECT username FROM sent UNION SELECT username FROM received)
SELECT n.username, CAST(coalesce(s.s, 0) AS BIGINT) AS replies_sent, CAST(coalesce(r.r, 0) AS BIGINT) AS replies_received,
       coalesce(k.k, 0) AS n_partners
FROM names n LEFT JOIN sent s USING (username) LEFT JOIN received r USING (username)
LEFT JOIN partners k USING (username)""")
