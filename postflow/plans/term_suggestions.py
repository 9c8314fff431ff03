"""Suggestions of further terms to track."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as X
from postflow.operators import feed as FD
from postflow.operators.ranking import top_k
from postflow.plans.cascades import first_and_latest
from postflow.plans.post_analytics import active_term_table, term_hits
from postflow.plans.table_loads import read_feeds
from postflow.sources.workspace import run_dir


def log_likelihood_ratio(n_on: Column, n_off: Column, on: int, off: int) -> Column:
    """Twice the log-likelihood gained by letting a word's share differ between `on` and `off` posts."""
    with_word, without = n_on + n_off, F.lit(on + off) - n_on - n_off
    groups = [(n_on, with_word, on), (n_off, with_word, off), (F.lit(on) - n_on, without, on), (F.lit(off) - n_off, without, off)]
    gains = [F.when(seen > 0, seen * F.log(seen * F.lit(float(on + off)) / (row * F.lit(float(side))))).otherwise(0.0)
             for seen, row, side in groups]
    return 2 * (gains[0] + gains[1] + gains[2] + gains[3])


def suggest_tracked_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The `k` words that tell English posts on the active terms best from other English posts.

    Posts count once, in their latest version over both feeds.  Words that are
    tracked already are left out.
    """
    terms = active_term_table(spark, data_dir)
    posts = FD.english(first_and_latest(read_feeds(spark, data_dir))).select("id", "text")
    path = os.path.join(run_dir(spark, "term_suggestions"), "posts")
    posts.write.parquet(path)
    posts = spark.read.parquet(path)
    on_topic = term_hits(posts, terms).select("id", F.lit(True).alias("on_topic")).distinct()
    sorted_posts = posts.join(on_topic, "id", "left").select(
        F.array_distinct(X.letter_words(F.col("text"))).alias("words"), F.col("on_topic").isNotNull().alias("on_topic"))
    total = sorted_posts.agg(F.count_if("on_topic").alias("on"), F.count_if(~F.col("on_topic")).alias("off")).first()
    counts = sorted_posts.select("on_topic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("on_topic").alias("n_on"), F.count_if(~F.col("on_topic")).alias("n_off"))
    # Exact also where the products exceed 64 bits.
    n_on, n_off = (F.col(c).cast("decimal(18,0)") for c in ("n_on", "n_off"))
    more_often = n_on * F.lit(total.off).cast("decimal(18,0)") > n_off * F.lit(total.on).cast("decimal(18,0)")
    score = F.round(log_likelihood_ratio(F.col("n_on"), F.col("n_off"), total.on, total.off), 6)
    scored = counts.where(more_often).join(terms, F.col("word") == F.col("term"), "left_anti").withColumn("score", score)
    return top_k(scored, [F.desc("score"), F.asc("word")], k).select("rank", "word", "n_on", "n_off", "score")
