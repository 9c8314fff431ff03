"""Retweets traced back to the posts that they repeat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import schemas
from postflow.operators import feed as FD
from postflow.operators.graph import chain_roots
from postflow.plans.table_loads import read_feeds
from postflow.sources.workspace import shared_dir

#: A retweet: the author it names and the text it repeats.
RETWEET = r"(?s)^RT @([A-Za-z0-9_]+): (.+)$"
#: What stands at the end of a text that was cut.
CUT = "…"


def first_and_latest(lines: DataFrame) -> DataFrame:
    """For each post in `read_feeds` its latest fields, and `first` and `first_at`, the place and time of its first line."""
    values = [c for c in schemas.POST_COLUMNS if c != "id"]
    posts = FD.flatten(lines, keep=("version", "received_at")).groupBy("id").agg(
        F.max(F.struct("version", *values)).alias("latest"), F.min(F.struct("version", "received_at")).alias("begin"))
    return posts.select("id", *[f"latest.{c}" for c in values], F.col("begin.version").alias("first"),
                        F.col("begin.received_at").alias("first_at"))


def retweet_sources(posts: DataFrame) -> DataFrame:
    """id and parent: for each retweet the oldest earlier post whose author and text it repeats, if there is one.

    `posts` has id, username, text and `first`.  A cut text repeats every text
    that begins like it.  Such beginnings are looked up by equality, in the
    lengths at which texts of that author were cut, so a much retweeted
    author's posts are never paired with all retweets.
    """
    said = posts.select("id", "first", F.regexp_extract("text", RETWEET, 1).alias("username"),
                        F.regexp_extract("text", RETWEET, 2).alias("body")).where("body != ''")
    is_cut = F.col("body").endswith(CUT) & (F.length("body") > 1)
    # Length 0 stands for a whole text.
    said = said.withColumn("length", F.when(is_cut, F.length("body") - 1).otherwise(0))\
        .withColumn("words", F.when(is_cut, F.expr("left(body, length)")).otherwise(F.col("body"))).drop("body")
    wanted = said.select("username", "length", "words").distinct()
    lengths = wanted.groupBy("username").agg(F.collect_set("length").alias("lengths"))
    begins = posts.join(lengths, "username").select("id", "first", "username", "text", F.explode("lengths").alias("length"))\
        .where(F.col("length") <= F.length("text"))\
        .select("id", "first", "username", "length", F.when(F.col("length") == 0, F.col("text")).otherwise(F.expr("left(text, length)")).alias("words"))
    keys = ["username", "length", "words"]
    oldest = begins.join(wanted, keys, "left_semi").groupBy(*keys).agg(F.min(F.struct("first", "id")).alias("oldest"))
    return said.join(oldest, keys).where(F.col("oldest.first") < F.col("first")).select("id", F.col("oldest.id").alias("parent"))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how long each original post spread by retweets, and retweets of those, over both feeds.

    One row per post that others lead back to: their number, their authors,
    the most steps, and when the first and the last of them arrived.
    """
    shared_dir(spark)
    posts = first_and_latest(read_feeds(spark, data_dir)).select("id", "username", "text", "first", "first_at").checkpoint()
    chains = chain_roots(posts.select("id").join(retweet_sources(posts), "id", "left"))
    spread = posts.join(chains.where("depth > 0"), "id").groupBy("root_id").agg(
        F.count("*").alias("n_retweets"), F.count_distinct("username").alias("n_authors"), F.max("depth").alias("depth"),
        F.min("first_at").alias("first_at"), F.max("first_at").alias("last_at"))
    return posts.select(F.col("id").alias("root_id"), "username").join(spread, "root_id").select(
        F.col("root_id").alias("id"), "username", "n_retweets", "n_authors", "depth", "first_at", "last_at")
