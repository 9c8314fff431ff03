"""Text mining over posts: distinctive words, near duplicates, language
identification and frequent hashtag sets."""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as X
from postflow.functions import time as TM
from postflow.operators.feed import computed_once
from postflow.operators.minhash import band_buckets
from postflow.operators.ranking import top_k_per_group
from postflow.plans import reference_sql as R
from postflow.plans.feed_jobs import latest_versions, stored_posts
from postflow.sources.tables import read_feed
from postflow.sources.workspace import run_dir


def daily_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's most distinctive words in stored posts by tf * ln(D / df)."""
    posts = stored_posts(read_feed(spark, data_dir))
    dated = posts.select(TM.utc_day(TM.epoch_ms(F.col("timeStamp"))).alias("day"), "text")\
        .where(F.col("day").isNotNull())
    words = dated.select("day", F.explode(X.letter_words(F.col("text"))).alias("word"))
    tf = words.groupBy("day", "word").agg(F.count("*").alias("tf")).persist()
    df_ = tf.groupBy("word").agg(F.count("*").alias("df"))
    n_days = tf.select("day").distinct().count()
    scored = tf.join(df_, "word").withColumn(
        "score", F.col("tf").cast("double") * F.log(F.lit(float(n_days)) / F.col("df")))
    ranked = top_k_per_group(scored.where(F.col("score") > 0), ["day"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("day", "rank", "word", "score")


# -- near duplicates ---------------------------------------------------------

def near_duplicate_pairs(posts: DataFrame, bands: int = 10, rows: int = 4, min_jaccard: float = 0.6,
                         seed: int = 7) -> DataFrame:
    """Pairs of posts whose word-3-gram sets have Jaccard >= `min_jaccard`; post ids are distinct.

    Candidates come from banded MinHash: `bands * rows` hash functions per
    text, and two texts are compared when all rows of some band agree.
    With 10 bands of 4 rows a pair with Jaccard 0.8 is a candidate with
    probability 1 - (1 - 0.8**4)**10 > 99.4%.  Texts with identical shingle sets are
    grouped first, so exact copies are hashed once; every candidate is
    then checked with the exact Jaccard.  Shingles and sets are told apart by
    64-bit hashes, so only numbers are shuffled until pairs get their ids.
    """
    # Split once, then build the shingles from the word array; without the
    # barrier Catalyst would inline the split into every element access.
    words = computed_once(posts.select("id", "text"), "w", X.whitespace_words(F.col("text"))).where(F.size("w") >= 3)
    shingles = F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.xxhash64(
        F.concat_ws(" ", F.element_at("w", i), F.element_at("w", i + 1), F.element_at("w", i + 2))))
    docs = computed_once(words, "triples", F.array_sort(F.array_distinct(shingles)))\
        .select("id", F.xxhash64("triples").alias("text_key"), "triples").checkpoint()
    sets = docs.groupBy("text_key").agg(F.first("triples").alias("triples")).checkpoint()
    ids = docs.select("text_key", "id")

    # Joins are merged: all these tables grow with the posts, too large to be sent whole to every machine.
    buckets = band_buckets(sets, bands, rows, seed)
    a, b = buckets.withColumnRenamed("text_key", "key_a"), buckets.withColumnRenamed("text_key", "key_b")
    # Dealt by one key, pairs are made distinct and meet the first set in the same place.
    cand = a.join(b.hint("merge"), "bucket").where("key_a < key_b").select("key_a", "key_b").repartition("key_a").distinct()
    sides = [sets.select(F.col("text_key").alias(f"key_{s}"), F.col("triples").alias(f"triples_{s}")).hint("merge") for s in "ab"]
    common = F.size(F.array_intersect("triples_a", "triples_b"))
    scored = cand.join(sides[0], "key_a").join(sides[1], "key_b").select(
        "key_a", "key_b", (common / (F.size("triples_a") + F.size("triples_b") - common)).alias("jaccard"))
    other = scored.where(F.col("jaccard") >= F.lit(min_jaccard))\
        .join(ids.select(F.col("text_key").alias("key_b"), F.col("id").alias("y")).hint("merge"), "key_b")\
        .join(ids.select(F.col("text_key").alias("key_a"), F.col("id").alias("x")).hint("merge"), "key_a")
    # Identical shingle sets pair with Jaccard 1.
    same = ids.select("text_key", F.col("id").alias("x")).join(ids.select("text_key", F.col("id").alias("y")).hint("merge"), "text_key")\
        .where("x < y").withColumn("jaccard", F.lit(1.0))
    return other.select("x", "y", "jaccard").unionByName(same.select("x", "y", "jaccard")).select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different posts with nearly the same text."""
    return near_duplicate_pairs(latest_versions(read_feed(spark, data_dir)))


# -- language identification -------------------------------------------------

# Language tags the model learns to predict.
LANGUAGE_LABELS = ["en", "es", "pt", "fr", "in", "ja", "de", "hi", "it", "tl", "ar", "nl", "tr"]
UNDETERMINED = ["und", ""]


# Tagged posts that the model is trained on at most, about.
TRAINING_POSTS = 1_000_000


def language_classifier():
    """Word counts over a learned vocabulary into a multinomial naive Bayes.

    The vocabulary sets the feature dimension, so additive smoothing is
    spread over words that occur rather than over hash slots.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StringIndexer

    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}_]+", gaps=False)
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=(1 << 31) - 1)
    label = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[words, counts, label, nb])


def language_id_model(spark: SparkSession, data_dir: str, model_path: str = None) -> DataFrame:
    """Train a language model on tagged posts, save it, and label the
    holdout posts (id ending in 0 or 1) and the posts tagged und or ""."""
    from pyspark.ml.feature import IndexToString

    # Training reads its input several times (vocabulary, labels, model), so
    # the parsed posts are kept rather than parsed again for every pass.
    posts = latest_versions(read_feed(spark, data_dir)).select("id", "text", "lang").persist()
    labeled = posts.where(F.col("lang").isin(LANGUAGE_LABELS))
    holdout_rule = F.substring(F.col("id"), -1, 1).isin("0", "1")
    train = labeled.where(~holdout_rule)
    # Every word of the training posts counts, so their number bounds the vocabulary.
    share = min(1.0, TRAINING_POSTS / max(1, train.count()))
    train = train.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = language_classifier().fit(train)
    model_path = model_path or os.path.join(run_dir(spark, "language_model"), "model")
    model.write().overwrite().save(model_path)
    labels = model.stages[-2].labels
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    holdout = labeled.where(holdout_rule).withColumn("split", F.lit("holdout"))
    target = posts.where(F.col("lang").isin(UNDETERMINED)).withColumn("split", F.lit("target"))\
        .withColumn("lang", F.lit(None).cast("string"))
    scored = to_lang.transform(model.stages[-1].transform(
        _features(model, holdout.unionByName(target))))
    return scored.select("id", "split", "lang", "predicted")


def _features(model, df: DataFrame) -> DataFrame:
    """Apply the feature stages of a fitted language classifier (not the label)."""
    for stage in model.stages[:-2]:
        df = stage.transform(df)
    return df


# -- frequent hashtag sets ---------------------------------------------------

def frequent_hashtag_sets(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Hashtag sets carried by at least `min_support` of all posts (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    posts = latest_versions(read_feed(spark, data_dir))
    baskets = posts.select(F.array_distinct(F.filter(F.transform("hashTags", F.lower), lambda t: t.isNotNull()))
                           .alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("n_posts"))


DAILY_TOP_WORDS_SQL = R.with_ctes(R.STORED_POSTS, """
, dated AS (SELECT CAST(make_timestamp(TRY_CAST(timeStamp AS BIGINT) * 1000) AS DATE) AS day, text FROM stored),
w AS (SELECT day, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM dated WHERE day IS NOT NULL),
tf AS (SELECT day, word, count(*) AS tf FROM w GROUP BY day, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
nd AS (SELECT count(DISTINCT day) AS d FROM tf),
scored AS (SELECT day, word, tf * ln(d / df) AS score FROM tf JOIN df USING (word) CROSS JOIN nd)
SELECT day, rank, word, score FROM (
  SELECT day, word, score, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank
  FROM scored WHERE score > 0) WHERE rank <= 10""")
