"""Campaigns: groups of posts that spread the same text with light edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as X
from postflow.operators import feed as FD
from postflow.operators.feed import computed_once
from postflow.operators.graph import connected_components
from postflow.operators.minhash import band_buckets
from postflow.plans.table_loads import read_feeds

#: Least share of common word triples for a link.
SIMILARITY = 0.6
#: Texts are compared when all hashes of some band agree; at a similarity of 0.8 nearly all pairs do, in several bands.
BANDS, ROWS = 16, 4


def _triples(posts: DataFrame) -> DataFrame:
    """Posts of three words or more with the hashes of their different word triples, in order."""
    words = computed_once(posts, "w", X.whitespace_words(F.col("text"))).where(F.size("w") >= 3)
    triples = F.transform(F.sequence(F.lit(1), F.size("w") - 2),
                          lambda i: F.xxhash64(F.element_at("w", i), F.element_at("w", i + 1), F.element_at("w", i + 2)))
    return computed_once(words, "triples", F.array_sort(F.array_distinct(triples))).drop("w")


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS, seed: int = 11) -> DataFrame:
    """Links `src`, `dst` between texts (text_key, triples) that share `similarity` of their triples.

    Every bucket ties its members to two of them, which differ from bucket to
    bucket.  So links grow with the texts, however many are alike, and connect
    similar texts though not each pair.  Joins are merged, as tables that grow
    with the texts must not be sent whole to every machine.
    """
    buckets = band_buckets(texts, bands, rows, seed).persist()
    place = F.struct(F.xxhash64("bucket", "text_key"), "text_key")
    tied = buckets.groupBy("bucket").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")\
        .select("bucket", F.explode(F.array("low.text_key", "high.text_key")).alias("dst"))
    pairs = buckets.join(tied.hint("merge"), "bucket").where("text_key != dst").select(
        F.least("text_key", "dst").alias("src"), F.greatest("text_key", "dst").alias("dst")).distinct()
    sides = [texts.select(F.col("text_key").alias(side), F.col("triples").alias(f"{side}_triples")) for side in ("src", "dst")]
    common = F.size(F.array_intersect("src_triples", "dst_triples"))
    alike = common >= similarity * (F.size("src_triples") + F.size("dst_triples") - common)
    links = pairs.join(sides[0].hint("merge"), "src").join(sides[1].hint("merge"), "dst").where(alike).select("src", "dst").checkpoint()
    buckets.unpersist()
    return links


def find_campaigns(posts: DataFrame, terms=X.DEFAULT_TERMS) -> DataFrame:
    """id, campaign, username, n_posts, n_authors and terms of every post (id, text, username) that is in a campaign.

    A campaign's name is its smallest post id; `terms` are those that any of its posts mentions.
    """
    hits = [X.mentions_any(F.col("text"), [t]).alias(f"t{i}") for i, t in enumerate(X.normalize_terms(terms))]
    keyed = _triples(posts).select("id", "username", *hits, "triples", F.xxhash64(F.lit(1), "triples").alias("text_key")).checkpoint()
    texts = keyed.groupBy("text_key").agg(F.first("triples").alias("triples")).checkpoint()
    groups = connected_components(texts.select(F.col("text_key").alias("node")), similar_texts(texts))
    placed = keyed.drop("triples").join(groups.select(F.col("node").alias("text_key"), "label").hint("merge"), "text_key")
    found = [F.when(F.bool_or(f"t{i}"), F.lit(t)) for i, t in enumerate(X.normalize_terms(terms))]
    sizes = placed.groupBy("label").agg(F.min("id").alias("campaign"), F.count("*").alias("n_posts"),
                                        F.count_distinct("username").alias("n_authors"), F.array_compact(F.array(*found)).alias("terms"))
    return placed.join(sizes.where("n_posts > 1").hint("merge"), "label").select("id", "campaign", "username", "n_posts", "n_authors", "terms")


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of posts of both feeds, by latest version, that spread nearly the same text."""
    versions = FD.flatten(read_feeds(spark, data_dir), keep=("version",))
    latest = versions.groupBy("id").agg(F.max(F.struct("version", "text", "username")).alias("last"))
    return find_campaigns(latest.select("id", "last.text", "last.username"))
