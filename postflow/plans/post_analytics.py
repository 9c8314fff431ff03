"""Analytics over flattened posts: time buckets, hashtags, authors, replies.

"Stored posts" are the rows the keyed table holds for the feed (tracked,
English, latest version per id); "latest versions" are every valid post
deduplicated to its latest line, with no filter.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as X
from postflow.functions import time as TM
from postflow.operators import feed as FD
from postflow.operators.ranking import number_rows, top_k_per_group
from postflow.plans import reference_sql as R
from postflow.plans.feed_jobs import latest_versions, stored_posts
from postflow.sources.tables import read_feed, read_track_terms
from postflow.sources.workspace import run_dir


def _stored(spark, data_dir):
    return stored_posts(read_feed(spark, data_dir))


def _latest(spark, data_dir):
    return latest_versions(read_feed(spark, data_dir))


def _ms(df: DataFrame) -> DataFrame:
    return df.withColumn("_ms", TM.epoch_ms(F.col("timeStamp")))


def _distinct_tags(posts: DataFrame, *keep) -> DataFrame:
    """One row per post and distinct lower-cased tag."""
    tags = F.array_distinct(F.transform("hashTags", F.lower))
    return posts.select(*keep, F.explode(tags).alias("tag")).where(F.col("tag").isNotNull())


def posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per UTC hour of event time."""
    posts = _ms(_stored(spark, data_dir))
    return posts.groupBy(TM.utc_hour_start(F.col("_ms")).alias("hour")).agg(F.count("*").alias("n"))


def top_hashtags_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most used hashtags of each UTC day among stored posts."""
    posts = _ms(_stored(spark, data_dir)).withColumn("day", TM.utc_day(F.col("_ms")))
    counts = _distinct_tags(posts, "day").groupBy("day", "tag").agg(F.count("*").alias("n_posts"))
    ranked = top_k_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("tag").asc()], k)
    return ranked.select("day", "rank", "tag", "n_posts")


def rising_hashtags_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per (UTC event hour, hashtag) and the change from the
    hour before, to spot tags that are taking off.

    The previous hour is matched by a join on (tag, hour - 1 h), so an hour
    without the tag counts as 0 rather than as the last hour that had it.
    """
    posts = _ms(_stored(spark, data_dir)).withColumn("hour", TM.utc_hour_start(F.col("_ms")))
    counts = _distinct_tags(posts.where(F.col("hour").isNotNull()), "hour")\
        .groupBy("hour", "tag").agg(F.count("*").alias("n_posts"))
    before = counts.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "tag",
                           F.col("n_posts").alias("prev_posts"))
    out = counts.join(before, ["hour", "tag"], "left")
    prev = F.coalesce(F.col("prev_posts"), F.lit(0))
    return out.select("hour", "tag", "n_posts", prev.alias("prev_posts"), (F.col("n_posts") - prev).alias("change"))


def hashtag_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (hashtag, language tag) over the latest version of every post."""
    tags = _distinct_tags(_latest(spark, data_dir), "lang")
    return tags.groupBy("tag", "lang").agg(F.count("*").alias("n_posts"))


def retweeted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors named by stored retweets (`RT @name`), most retweeted first."""
    posts = _stored(spark, data_dir).where(F.col("retweet"))
    sources = posts.select(X.retweet_source(F.col("text")).alias("source")).where(F.col("source") != F.lit(""))
    counts = sources.groupBy("source").agg(F.count("*").alias("n"))
    return number_rows(counts, [F.col("n").desc(), F.col("source").asc()]).select("source", "n", "rank")


def retweet_share_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per author and the share of them that are retweets."""
    posts = _stored(spark, data_dir)
    g = posts.groupBy("username").agg(
        F.count("*").alias("n_posts"),
        F.count(F.when(F.col("retweet"), True)).alias("n_retweets"),
    )
    return g.withColumn("share", (F.col("n_retweets") / F.col("n_posts")).cast("double"))


def author_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: first and last post time, posts, distinct language tags."""
    posts = _ms(_latest(spark, data_dir))
    g = posts.groupBy("username").agg(
        F.min("_ms").alias("first_ms"), F.max("_ms").alias("last_ms"),
        F.count("*").alias("n_posts"), F.count_distinct("lang").alias("n_langs"),
    )
    return g.select("username", TM.ms_to_timestamp(F.col("first_ms")).alias("first_at"),
                    TM.ms_to_timestamp(F.col("last_ms")).alias("last_at"), "n_posts", "n_langs")


def case_variant_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen names that differ only by letter case."""
    posts = _latest(spark, data_dir)
    # Pre-aggregate per exact name so the set per folded name stays small.
    per_name = posts.groupBy("username").agg(F.count("*").alias("n"))
    g = per_name.groupBy(F.lower("username").alias("folded")).agg(
        F.array_sort(F.collect_list("username")).alias("variants"), F.sum("n").alias("n_posts")
    )
    return g.where(F.size("variants") >= 2)


def term_cooccurrence(spark: SparkSession, data_dir: str, terms=X.DEFAULT_TERMS) -> DataFrame:
    """Posts mentioning both terms of each pair of tracked terms."""
    terms = X.normalize_terms(terms)
    posts = _latest(spark, data_dir).select(
        *[X.mentions_any(F.col("text"), [t]).alias(f"_t{i}") for i, t in enumerate(terms)]
    )
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1, len(terms))]
    sums = posts.agg(*[F.count(F.when(F.col(f"_t{i}") & F.col(f"_t{j}"), True)).alias(f"_p{i}_{j}") for i, j in pairs])
    rows = F.array(*[F.struct(F.lit(terms[i]).alias("term_a"), F.lit(terms[j]).alias("term_b"),
                              F.col(f"_p{i}_{j}").alias("n_posts")) for i, j in pairs])
    return sums.select(F.inline(rows))


def replies_with_parents(posts: DataFrame) -> DataFrame:
    """Each reply with its parent post's author and language when present.

    The join key is the replied-to id; a hot parent makes one key very
    large on the reply side, which adaptive execution splits.
    """
    # Both sides start from the same filtered rows, so Spark computes and
    # shuffles them once and reuses the exchange for the second side.
    posts = posts.where(F.col("id").isNotNull())
    replies = posts.where(F.col("inReplyToStatusId").isNotNull()).select(
        "id", F.col("inReplyToStatusId").alias("parent_id"), "username", "timeStamp"
    )
    parents = posts.select(F.col("id").alias("parent_id"), F.col("username").alias("parent_username"),
                           F.col("lang").alias("parent_lang"), F.col("timeStamp").alias("parent_timeStamp"),
                           F.lit(True).alias("parent_found"))
    out = replies.join(parents, "parent_id", "left")
    return out.withColumn("parent_found", F.coalesce(F.col("parent_found"), F.lit(False)))


def replies_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply joined to the post it answers, when that post is present."""
    out = replies_with_parents(_latest(spark, data_dir))
    return out.select("id", "parent_id", "username", "parent_found", "parent_username", "parent_lang")


def reply_pairs(posts: DataFrame) -> DataFrame:
    found = replies_with_parents(posts).where(F.col("parent_found"))
    return found.groupBy("username", "parent_username").agg(F.count("*").alias("n"))


def author_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies between pairs of authors, when the parent post is present."""
    return reply_pairs(_latest(spark, data_dir))


def reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between a post and each reply to it, both present."""
    found = replies_with_parents(_latest(spark, data_dir)).where(F.col("parent_found"))
    delay = TM.epoch_ms(F.col("timeStamp")) - TM.epoch_ms(F.col("parent_timeStamp"))
    return found.select("id", "parent_id", delay.alias("delay_ms"))


def reply_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast posts of each UTC hour are answered: number of replies, median and 90th-percentile delay."""
    found = replies_with_parents(_latest(spark, data_dir)).where(F.col("parent_found"))
    asked = TM.epoch_ms(F.col("parent_timeStamp"))
    delays = found.select(TM.utc_hour_start(asked).alias("hour"), (TM.epoch_ms(F.col("timeStamp")) - asked).alias("delay"))
    return (delays.where("hour is not null and delay is not null").groupBy("hour")
            .agg(F.count("*").alias("n_replies"), F.percentile("delay", F.lit(0.5)).alias("median_ms"),
                 F.percentile("delay", F.lit(0.9)).alias("p90_ms")))


def mentioned_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names mentioned with @ in stored posts, retweet prefixes left out."""
    posts = _stored(spark, data_dir)
    names = posts.select(F.explode(F.array_distinct(X.mentions(F.col("text")))).alias("name"))
    counts = names.groupBy("name").agg(F.count("*").alias("n_posts"))
    return number_rows(counts, [F.col("n_posts").desc(), F.col("name").asc()]).select("name", "n_posts", "rank")


ROLLUP_BY_DAY_AND_LANGUAGE_SQL = """
SELECT CAST(CASE grouping_id(day, lang) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       day, lang, count(*) AS n
FROM post_days
GROUP BY ROLLUP(day, lang)
"""


def language_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and language, with day subtotals and a grand total."""
    posts = _ms(_latest(spark, data_dir)).select(TM.utc_day(F.col("_ms")).alias("day"), "lang")
    posts.createOrReplaceTempView("post_days")
    return spark.sql(ROLLUP_BY_DAY_AND_LANGUAGE_SQL)


def author_timeline(spark: SparkSession, data_dir: str, username: str = "wirefeed_desk") -> DataFrame:
    """One author's stored posts, newest event time first."""
    posts = _ms(_stored(spark, data_dir)).where(F.col("username") == F.lit(username))
    order = [F.col("_ms").desc_nulls_last(), F.col("id").try_cast("decimal(38,0)").desc(), F.col("id").desc()]
    ranked = number_rows(posts, order, name="position")
    return ranked.select("position", "id", TM.ms_to_timestamp(F.col("_ms")).alias("event_at"),
                         "text", "retweet", "inReplyToStatusId")


def _valid_lines(spark, data_dir):
    feed = read_feed(spark, data_dir)
    return FD.flatten(feed, keep=("seq", "value", "received_at"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids carried by two or more valid lines, with distinct line values."""
    lines = _valid_lines(spark, data_dir)
    # Distinct values are counted on a SHA-256 of the line, which keeps the
    # shuffle small for long lines.
    g = lines.groupBy("id").agg(
        F.count("*").alias("n_lines"), F.count_distinct(F.sha2("value", 256)).alias("n_values"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
    )
    return g.where(F.col("n_lines") >= 2)


def _lagged(spark, data_dir):
    lines = _valid_lines(spark, data_dir)
    ms = TM.epoch_ms(F.col("timeStamp"))
    return lines.withColumn("_ms", ms).withColumn("lag_ms", TM.timestamp_ms(F.col("received_at")) - F.col("_ms"))


def arrival_lag_by_hour(spark: SparkSession, data_dir: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per arrival hour: lines, lag range and mean, lines more than an hour late."""
    lines = _lagged(spark, data_dir)
    hour = TM.utc_hour_start(TM.timestamp_ms(F.col("received_at")))
    return lines.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("n"), F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_ms), True)).alias("n_late"),
    )


def late_posts(spark: SparkSession, data_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Valid lines whose event time trails arrival by more than the threshold."""
    lines = _lagged(spark, data_dir).where(F.col("lag_ms") > F.lit(threshold_ms))
    return lines.select("seq", "id", TM.ms_to_timestamp(F.col("_ms")).alias("event_at"), "received_at", "lag_ms")


def export_posts_by_day(spark: SparkSession, data_dir: str, out_path: str = None) -> DataFrame:
    """Write stored posts partitioned by UTC event day; rows per partition.

    A rerun replaces the whole export, so no folder of a day without posts
    stays; the counts are read back from the written folders.
    """
    out_path = out_path or os.path.join(run_dir(spark, "posts_by_day"), "posts")
    posts = _ms(_stored(spark, data_dir)).withColumn("day", TM.utc_day(F.col("_ms"))).drop("_ms")
    # Sorting within each task lets it write its days one after another; no
    # shuffle, and a busy day is still written by many tasks in parallel.
    (posts.sortWithinPartitions("day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(out_path))
    written = spark.read.schema(posts.schema).parquet(out_path)
    return written.groupBy(F.col("day").cast("date").alias("day")).agg(F.count("*").alias("n"))


def active_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active terms of the term table, each once, trimmed and in lower case."""
    terms = read_track_terms(spark, data_dir).where(F.col("active"))
    return terms.select(F.lower(F.regexp_replace("term", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("term")).where(F.col("term") != F.lit("")).distinct()


def term_hits(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every post with each term that its text mentions as a whole word; the text itself is left out.

    Terms come from data, so they are matched by a join rather than one
    pattern: a post can only mention a term when the term's first word is
    one of the post's words; a term without letters or digits, such as an
    emoji, is found by its first character.  Candidate (post, term) pairs
    from that join are then checked with the whole-word rule.
    """
    terms = terms.withColumn("first_word", F.coalesce(F.get(X.word_tokens(F.col("term")), F.lit(0)),
                                                      F.substring("term", 1, 1)))
    posts = posts.withColumn("lowered", F.lower("text")).drop("text")
    signs = F.regexp_extract_all("lowered", F.lit(rf"(?!{X.WORD_CHAR})[^\s]"), F.lit(0))
    words = posts.select("*", F.explode(F.array_distinct(F.concat(
        X.word_tokens(F.col("lowered")), signs))).alias("first_word"))
    pattern = F.concat(F.lit(f"(?<!{X.WORD_CHAR})\\Q"), F.col("term"), F.lit(f"\\E(?!{X.WORD_CHAR})"))
    return words.join(terms, "first_word").where(F.regexp_like(F.col("lowered"), pattern)).drop("first_word", "lowered")


def term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines and posts mentioning each active term of the term table."""
    terms = active_term_table(spark, data_dir)
    hits = term_hits(FD.flatten(read_feed(spark, data_dir)).select("id", "text"), terms)
    counts = hits.groupBy("term").agg(F.count("*").alias("n_lines"), F.count_distinct("id").alias("n_posts"))
    out = terms.join(counts, "term", "left")
    return out.select("term", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_posts", F.lit(0)).alias("n_posts"))


_MS = "TRY_CAST(timeStamp AS BIGINT)"

POSTS_PER_HOUR_SQL = R.with_ctes(R.STORED_POSTS, f"""
SELECT date_trunc('hour', make_timestamp({_MS} * 1000)) AS hour, count(*) AS n FROM stored GROUP BY 1""")

TOP_HASHTAGS_PER_DAY_SQL = R.with_ctes(R.STORED_POSTS, f"""
, tags AS (SELECT DISTINCT id, CAST(make_timestamp({_MS} * 1000) AS DATE) AS day, lower(t) AS tag
           FROM stored, unnest(hashTags) AS u(t) WHERE t IS NOT NULL)
SELECT day, rank, tag, n_posts FROM (
  SELECT day, tag, n_posts, CAST(row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag) AS INTEGER) AS rank
  FROM (SELECT day, tag, count(*) AS n_posts FROM tags GROUP BY day, tag)) WHERE rank <= 5""")

HASHTAG_BY_LANGUAGE_SQL = R.with_ctes(R.LATEST_VERSIONS, """
, tags AS (SELECT DISTINCT id, lang, lower(t) AS tag FROM latest, unnest(hashTags) AS u(t) WHERE t IS NOT NULL)
SELECT tag, lang, count(*) AS n_posts FROM tags GROUP BY tag, lang""")

RETWEETED_AUTHORS_SQL = R.with_ctes(R.STORED_POSTS, """
, src AS (SELECT regexp_extract(text, '^RT @([A-Za-z0-9_]*)', 1) AS source FROM stored WHERE retweet)
SELECT source, n, CAST(row_number() OVER (ORDER BY n DESC, source) AS INTEGER) AS rank
FROM (SELECT source, count(*) AS n FROM src WHERE source <> '' GROUP BY source)""")

RETWEET_SHARE_BY_AUTHOR_SQL = R.with_ctes(R.STORED_POSTS, """
SELECT username, count(*) AS n_posts, count(*) FILTER (WHERE retweet) AS n_retweets,
       CAST(count(*) FILTER (WHERE retweet) AS DOUBLE) / count(*) AS share
FROM stored GROUP BY username""")

AUTHOR_ACTIVITY_SPAN_SQL = R.with_ctes(R.LATEST_VERSIONS, f"""
SELECT username, make_timestamp(min({_MS}) * 1000) AS first_at, make_timestamp(max({_MS}) * 1000) AS last_at,
       count(*) AS n_posts, count(DISTINCT lang) AS n_langs
FROM latest GROUP BY username""")

CASE_VARIANT_AUTHORS_SQL = R.with_ctes(R.LATEST_VERSIONS, """
SELECT lower(username) AS folded, list_sort(list(DISTINCT username)) AS variants, count(*) AS n_posts
FROM latest GROUP BY lower(username) HAVING count(DISTINCT username) >= 2""")

TERM_COOCCURRENCE_SQL = R.with_ctes(R.LATEST_VERSIONS, """
, m AS (
  SELECT regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])covid($|[^\\p{L}\\p{N}_])') AS c,
         regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])vaccine($|[^\\p{L}\\p{N}_])') AS v,
         regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])pcr($|[^\\p{L}\\p{N}_])') AS p
  FROM latest)
SELECT 'covid' AS term_a, 'vaccine' AS term_b, count(*) FILTER (WHERE c AND v) AS n_posts FROM m
UNION ALL SELECT 'covid', 'pcr', count(*) FILTER (WHERE c AND p) FROM m
UNION ALL SELECT 'vaccine', 'pcr', count(*) FILTER (WHERE v AND p) FROM m""")

REPLIES_WITH_PARENT_SQL = R.with_ctes(R.LATEST_VERSIONS, """
SELECT r.id, r.inReplyToStatusId AS parent_id, r.username, p.id IS NOT NULL AS parent_found,
       p.username AS parent_username, p.lang AS parent_lang
FROM latest r LEFT JOIN latest p ON p.id = r.inReplyToStatusId WHERE r.inReplyToStatusId IS NOT NULL""")

AUTHOR_REPLY_PAIRS_SQL = R.with_ctes(R.LATEST_VERSIONS, """
SELECT r.username, p.username AS parent_username, count(*) AS n
FROM latest r JOIN latest p ON p.id = r.inReplyToStatusId GROUP BY r.username, p.username""")

REPLY_DELAYS_SQL = R.with_ctes(R.LATEST_VERSIONS, """
SELECT r.id, r.inReplyToStatusId AS parent_id,
       TRY_CAST(r.timeStamp AS BIGINT) - TRY_CAST(p.timeStamp AS BIGINT) AS delay_ms
FROM latest r JOIN latest p ON p.id = r.inReplyToStatusId""")

MENTIONED_AUTHORS_SQL = R.with_ctes(R.STORED_POSTS, """
, bodies AS (SELECT id, CASE WHEN retweet THEN regexp_replace(text, '^RT @[A-Za-z0-9_]*', '') ELSE text END AS body
             FROM stored),
names AS (SELECT DISTINCT id, name FROM bodies,
          unnest(regexp_extract_all(body, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2)) AS u(name))
SELECT name, n_posts, CAST(row_number() OVER (ORDER BY n_posts DESC, name) AS INTEGER) AS rank
FROM (SELECT name, count(*) AS n_posts FROM names GROUP BY name)""")

LANGUAGE_DAY_ROLLUP_SQL = R.with_ctes(R.LATEST_VERSIONS, f"""
, d AS (SELECT CAST(make_timestamp({_MS} * 1000) AS DATE) AS day, lang FROM latest)
SELECT 0 AS level, day, lang, count(*) AS n FROM d GROUP BY day, lang
UNION ALL SELECT 1, day, NULL, count(*) FROM d GROUP BY day
UNION ALL SELECT 2, NULL, NULL, count(*) FROM d""")

AUTHOR_TIMELINE_SQL = R.with_ctes(R.STORED_POSTS, f"""
SELECT CAST(row_number() OVER (ORDER BY {_MS} DESC NULLS LAST, TRY_CAST(id AS DECIMAL(38,0)) DESC, id DESC) AS INTEGER)
         AS position,
       id, make_timestamp({_MS} * 1000) AS event_at, text, retweet, inReplyToStatusId
FROM stored WHERE username = 'wirefeed_desk'""")

DUPLICATE_DELIVERIES_SQL = R.with_ctes(R.VALID_POSTS, """
SELECT id, count(*) AS n_lines, count(DISTINCT value) AS n_values, min(seq) AS first_seq, max(seq) AS last_seq
FROM posts GROUP BY id HAVING count(*) >= 2""")

_LAG = f"epoch_us(received_at) // 1000 - {_MS}"

ARRIVAL_LAG_BY_HOUR_SQL = R.with_ctes(R.VALID_POSTS, f"""
SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour, count(*) AS n,
       min({_LAG}) AS min_lag_ms, max({_LAG}) AS max_lag_ms, avg({_LAG}) AS avg_lag_ms,
       count(*) FILTER (WHERE {_LAG} > 3600000) AS n_late
FROM posts GROUP BY 1""")

LATE_POSTS_SQL = R.with_ctes(R.VALID_POSTS, f"""
SELECT seq, id, make_timestamp({_MS} * 1000) AS event_at, received_at, {_LAG} AS lag_ms
FROM posts WHERE {_LAG} > 3600000""")

EXPORT_POSTS_BY_DAY_SQL = R.with_ctes(R.STORED_POSTS, f"""
SELECT CAST(make_timestamp({_MS} * 1000) AS DATE) AS day, count(*) AS n FROM stored GROUP BY 1""")

TERM_MENTIONS_SQL = R.with_ctes(R.VALID_POSTS, """
, terms AS (SELECT DISTINCT lower(trim(term)) AS term FROM track_terms WHERE active AND lower(trim(term)) <> ''),
hits AS (
  SELECT t.term, p.seq, p.id FROM terms t JOIN posts p
    ON contains(lower(p.text), t.term) AND regexp_matches(lower(p.text), '(^|[^\\p{L}\\p{N}_])' || regexp_escape(t.term) || '($|[^\\p{L}\\p{N}_])')
)
SELECT t.term, count(h.seq) AS n_lines, count(DISTINCT h.id) AS n_posts
FROM terms t LEFT JOIN hits h USING (term) GROUP BY t.term""")


RISING_HASHTAGS_BY_HOUR_SQL = R.with_ctes(R.STORED_POSTS, f"""
, tags AS (SELECT DISTINCT id, date_trunc('hour', make_timestamp({_MS} * 1000)) AS hour, lower(t) AS tag
           FROM stored, unnest(hashTags) AS u(t) WHERE t IS NOT NULL AND {_MS} IS NOT NULL),
counts AS (SELECT hour, tag, count(*) AS n_posts FROM tags GROUP BY hour, tag)
SELECT c.hour, c.tag, c.n_posts, coalesce(p.n_posts, 0) AS prev_posts, c.n_posts - coalesce(p.n_posts, 0) AS change
FROM counts c LEFT JOIN counts p ON p.tag = c.tag AND p.hour = c.hour - INTERVAL 1 HOUR""")
