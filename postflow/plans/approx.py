"""Approximate aggregates with bounded memory: distinct counts, quantiles,
heavy hitters and reproducible samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import time as TM
from postflow.operators import feed as FD
from postflow.plans.feed_jobs import latest_versions
from postflow.sources.tables import read_feed

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_authors_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact posts and estimated distinct authors per UTC day (HyperLogLog++)."""
    posts = latest_versions(read_feed(spark, data_dir))
    day = TM.utc_day(TM.epoch_ms(F.col("timeStamp")))
    return posts.groupBy(day.alias("day")).agg(
        F.count("*").alias("exact_posts"), F.approx_count_distinct("username", rsd).alias("n_authors")
    )


def approx_author_activity_quantiles(spark: SparkSession, data_dir: str, quantiles=QUANTILES,
                                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles of posts per author from a mergeable quantile summary.

    Rank error is at most 1/accuracy of the number of authors.
    """
    posts = latest_versions(read_feed(spark, data_dir))
    per_author = posts.groupBy("username").agg(F.count("*").alias("c"))
    summary = per_author.agg(
        F.percentile_approx("c", list(quantiles), accuracy).alias("values"),
        F.count("*").alias("n_authors"), F.max("c").alias("max_posts"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
                          "n_authors", "max_posts")


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The k most frequent hashtags over valid lines from a frequent-items sketch.

    Each task keeps at most `tracked` items; estimates are within a small
    fraction of the number of lines.
    """
    lines = FD.flatten(read_feed(spark, data_dir))
    tags = lines.select(F.explode(F.array_distinct(F.transform("hashTags", F.lower))).alias("tag"))\
        .where(F.col("tag").isNotNull())
    top = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("item.item").alias("tag"),
                        F.col("item.count").cast("bigint").alias("est"))


def sample_posts_by_language(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of posts, drawn independently per post.

    Each post is kept when a seeded hash of its id falls below `fraction`,
    so the sample does not depend on partitioning or task order, and every
    language keeps about `fraction` of its posts.
    """
    posts = latest_versions(read_feed(spark, data_dir))
    u = F.xxhash64(F.lit(seed).cast("bigint"), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(2.0 ** 63)
    return posts.where(u < F.lit(fraction)).select("id", "lang")
