"""Running aggregates over the feed and topic streams.

Windowed counts use Spark's stateful streaming aggregation in update mode:
the state store holds the running counts (checkpointed with the query),
and every micro-batch writes the rows it changed.  The final value of a
key is the row from its latest batch.  Only `stream_late_dropping_counts`
sets a watermark; the others must keep late rows.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions import text as X
from postflow.functions import time as TM
from postflow.operators import feed as FD
from postflow.operators import topic as TP
from postflow.plans import reference_sql as R
from postflow.sources.tables import table_path
from postflow.sources.workspace import run_dir
from postflow.streaming import runner


def _updates_to(path: str):
    return lambda df, bid: runner.write_batch(df, path, bid)


def _final(spark, path, schema, keys, values):
    return runner.latest_per_key(runner.read_batches(spark, path, schema), keys, values)


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", TM.ms_to_timestamp(TM.epoch_ms(F.col("timeStamp"))))


def term_lines(feed: DataFrame, terms=X.DEFAULT_TERMS, lang: str = "en") -> DataFrame:
    """One row per (valid line in `lang`, tracked term it mentions)."""
    posts = FD.english(FD.flatten(feed), lang)
    return _event_time(posts).select("event_time", F.explode(X.matched_terms(F.col("text"), terms)).alias("term"))


WINDOW_TERM_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("term", T.StringType()), T.StructField("n", T.LongType()),
])


def _window_columns(counts: DataFrame, *keys) -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         *keys, "n")


def stream_term_counts_by_window(spark: SparkSession, data_dir: str, work_dir: str = None,
                                 minutes: int = 5, max_files: int = None) -> DataFrame:
    """Tracked-term mentions per five-minute event-time window, kept up to
    date as feed lines stream in; late lines still count."""
    work_dir = work_dir or run_dir(spark, "term_windows")
    lines = term_lines(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files))
    counts = lines.groupBy(F.window("event_time", f"{minutes} minutes"), "term").agg(F.count("*").alias("n"))
    out = os.path.join(work_dir, "updates")
    runner.run(_window_columns(counts, "term"), os.path.join(work_dir, "checkpoint"),
               batch_fn=_updates_to(out), output_mode="update")
    return _final(spark, out, WINDOW_TERM_COUNTS, ["window_start", "term"], ["window_end", "n"])\
        .select("window_start", "window_end", "term", "n")


def stream_late_dropping_counts(spark: SparkSession, data_dir: str, work_dir: str = None,
                                minutes: int = 5, lateness: str = "10 minutes", max_files: int = None) -> DataFrame:
    """Windowed mention counts with an event-time watermark: lines more than
    `lateness` behind the latest event time seen are dropped, and a window
    is written once, when the watermark passes its end.  The watermark moves
    between micro-batches (Spark judges a batch's late input against the
    watermark of the batch before), so what counts as late depends on how
    the input is cut into batches (`max_files` per batch)."""
    work_dir = work_dir or run_dir(spark, "late_dropping")
    lines = term_lines(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files))
    counts = (lines.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", f"{minutes} minutes"), "term").agg(F.count("*").alias("n")))
    out = os.path.join(work_dir, "windows")
    runner.run(_window_columns(counts, "term"), os.path.join(work_dir, "checkpoint"),
               sink=lambda w: w.format("parquet").option("path", out), output_mode="append")
    return spark.read.schema(WINDOW_TERM_COUNTS).parquet(out)


def published_posts(feed: DataFrame, terms=X.DEFAULT_TERMS, lang: str = "en") -> DataFrame:
    """The rows the publisher emits for `feed`: tracked posts in `lang`."""
    return FD.kept_posts(feed, terms, lang)


FIRST_ARRIVAL = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("text", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("timeStamp", T.StringType()), T.StructField("lang", T.StringType()),
])


def stream_dedup_posts(spark: SparkSession, data_dir: str, work_dir: str = None,
                       max_files: int = None) -> DataFrame:
    """First arrival (smallest seq) of every post id in the feed stream.

    The seen ids and their first line live in the query's state store; a
    later line with a known id changes nothing.
    """
    work_dir = work_dir or run_dir(spark, "dedup")
    posts = FD.flatten(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files))
    first = posts.groupBy("id").agg(F.min(F.struct("seq", "text", "username", "timeStamp", "lang")).alias("f"))
    first = first.select("id", "f.*")
    out = os.path.join(work_dir, "updates")
    runner.run(first, os.path.join(work_dir, "checkpoint"), batch_fn=_updates_to(out), output_mode="update")
    rows = runner.read_batches(spark, out, FIRST_ARRIVAL)
    g = rows.groupBy("id").agg(F.min(F.struct("seq", "text", "username", "timeStamp", "lang")).alias("f"))
    return g.select("f.seq", "id", "f.text", "f.username", "f.timeStamp", "f.lang")


AUTHOR_COUNTS = T.StructType([T.StructField("username", T.StringType()), T.StructField("n", T.LongType())])


def stream_author_counts(spark: SparkSession, data_dir: str, work_dir: str = None,
                         max_files: int = None) -> DataFrame:
    """Running count of published messages per author."""
    work_dir = work_dir or run_dir(spark, "author_counts")
    posts = published_posts(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files))
    counts = posts.groupBy("username").agg(F.count("*").alias("n"))
    out = os.path.join(work_dir, "updates")
    runner.run(counts, os.path.join(work_dir, "checkpoint"), batch_fn=_updates_to(out), output_mode="update")
    return _final(spark, out, AUTHOR_COUNTS, ["username"], ["n"])


WINDOW_TAG_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("tag", T.StringType()), T.StructField("n", T.LongType()),
])


def stream_hashtag_sliding_windows(spark: SparkSession, data_dir: str, work_dir: str = None,
                                   max_files: int = None) -> DataFrame:
    """Hashtags of published posts in one-hour windows sliding every 15 minutes."""
    work_dir = work_dir or run_dir(spark, "tag_windows")
    posts = _event_time(published_posts(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files)))
    tags = posts.select("event_time", F.explode(F.array_distinct(F.transform("hashTags", F.lower))).alias("tag"))
    counts = tags.where(F.col("tag").isNotNull())\
        .groupBy(F.window("event_time", "1 hour", "15 minutes"), "tag").agg(F.count("*").alias("n"))
    out = os.path.join(work_dir, "updates")
    runner.run(_window_columns(counts, "tag"), os.path.join(work_dir, "checkpoint"),
               batch_fn=_updates_to(out), output_mode="update")
    return _final(spark, out, WINDOW_TAG_COUNTS, ["window_start", "tag"], ["window_end", "n"])\
        .select("window_start", "window_end", "tag", "n")


REJECT_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("n", T.LongType()),
])


def _monitor_batch(batch: DataFrame, batch_id, quarantine: str, partials: str) -> None:
    rejects = FD.rejected(batch).persist()
    try:
        runner.write_batch(rejects.select("seq", "value", "received_at", "reason"), quarantine, batch_id)
        hour = TM.utc_hour_start(TM.timestamp_ms(F.col("received_at")))
        counts = rejects.groupBy(hour.alias("window_start"), "reason").agg(F.count("*").alias("n"))
        runner.write_batch(counts, partials, batch_id)
    finally:
        rejects.unpersist()


def stream_reject_monitor(spark: SparkSession, data_dir: str, work_dir: str = None,
                          max_files: int = None) -> DataFrame:
    """Rejected feed lines per reason and UTC arrival hour, while streaming.

    Each micro-batch quarantines its rejected lines and writes its own
    counts; the totals are the sums over batches, so no state grows with
    the number of hours.
    """
    work_dir = work_dir or run_dir(spark, "reject_monitor")
    partials = os.path.join(work_dir, "partials")
    runner.run(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files), os.path.join(work_dir, "checkpoint"),
               batch_fn=lambda df, bid: _monitor_batch(df, bid, os.path.join(work_dir, "quarantine"), partials))
    rows = runner.read_batches(spark, partials, REJECT_COUNTS)
    return rows.groupBy("window_start", "reason").agg(F.sum("n").cast("bigint").alias("n"))


TOPIC_LANG_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("lang", T.StringType()),
    T.StructField("n", T.LongType()),
])


def stream_topic_languages_by_hour(spark: SparkSession, data_dir: str, work_dir: str = None,
                                   max_files: int = None) -> DataFrame:
    """Decoded topic messages per publication hour and language tag.

    A message that landed twice (same partition and offset) counts once;
    the seen coordinates are kept in the query's state.
    """
    work_dir = work_dir or run_dir(spark, "topic_languages")
    topic = runner.topic_log_stream(spark, table_path(data_dir, "topic_log"), max_files)
    decoded = TP.decode(topic.dropDuplicates(["partition", "offset"])).where(F.col("ok"))
    counts = decoded.groupBy(F.window("published_at", "1 hour"), "lang").agg(F.count("*").alias("n"))
    counts = counts.select(F.col("window.start").alias("window_start"), "lang", "n")
    out = os.path.join(work_dir, "updates")
    runner.run(counts, os.path.join(work_dir, "checkpoint"), batch_fn=_updates_to(out), output_mode="update")
    return _final(spark, out, TOPIC_LANG_COUNTS, ["window_start", "lang"], ["n"])


PUBLISHED_TIMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("ms", T.LongType()),
])

SESSION_GAP_MS = 30 * 60 * 1000


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = 3_600_000) -> DataFrame:
    """Activity sessions per user from (username, ms) rows.

    A session is a maximal run of rows each less than `gap_ms` after the
    previous one.  To keep a very active user from landing in one task,
    sessions are first built inside (user, time bucket) groups; the much
    smaller set of bucket-local sessions is then merged across bucket
    edges per user.
    """
    events = events.where(F.col("ms").isNotNull())
    # Identical timestamps collapse before any sort.
    points = events.groupBy("username", "ms").agg(F.count("*").alias("c"))
    points = points.withColumn("bucket", F.floor(F.col("ms") / F.lit(bucket_ms)))
    by_bucket = Window.partitionBy("username", "bucket").orderBy("ms")
    local = points.withColumn("_new", F.coalesce(F.col("ms") - F.lag("ms").over(by_bucket) >= F.lit(gap_ms), F.lit(True)))
    local = local.withColumn("_sid", F.sum(F.col("_new").cast("int")).over(by_bucket))
    pieces = local.groupBy("username", "bucket", "_sid").agg(
        F.min("ms").alias("start"), F.max("ms").alias("last"), F.sum("c").alias("n")
    )
    by_user = Window.partitionBy("username").orderBy("start")
    merged = pieces.withColumn(
        "_new", F.coalesce(F.col("start") - F.lag("last").over(by_user) >= F.lit(gap_ms), F.lit(True))
    ).withColumn("_sid", F.sum(F.col("_new").cast("int")).over(by_user))
    out = merged.groupBy("username", "_sid").agg(F.min("start").alias("start"), F.max("last").alias("last"),
                                                 F.sum("n").cast("bigint").alias("n"))
    return out.select("username", TM.ms_to_timestamp(F.col("start")).alias("session_start"),
                      TM.ms_to_timestamp(F.col("last") + F.lit(gap_ms)).alias("session_end"), "n")


def stream_author_sessions(spark: SparkSession, data_dir: str, work_dir: str = None,
                           max_files: int = None) -> DataFrame:
    """Sessions of published posts per author, split by 30 minutes of silence.

    The stream appends each published row's author and event time to a log;
    sessions are computed from the whole log, so arrival order and
    lateness do not matter.
    """
    work_dir = work_dir or run_dir(spark, "author_sessions")
    posts = published_posts(runner.feed_stream(spark, table_path(data_dir, "feed"), max_files))
    rows = posts.select("seq", "username", TM.epoch_ms(F.col("timeStamp")).alias("ms"))
    log = os.path.join(work_dir, "published")
    runner.run(rows, os.path.join(work_dir, "checkpoint"), batch_fn=_updates_to(log))
    return sessions(runner.read_batches(spark, log, PUBLISHED_TIMES))


_EVENT = "make_timestamp(TRY_CAST(timeStamp AS BIGINT) * 1000)"

_TERM_LINES = R.VALID_POSTS + ",\nterm_lines AS (\n" + "\n  UNION ALL\n".join(
    f"""  SELECT {_EVENT} AS event_time, '{t}' AS term FROM posts
  WHERE lang = 'en' AND regexp_matches(lower(text), '(^|[^\\p{{L}}\\p{{N}}_]){t}($|[^\\p{{L}}\\p{{N}}_])')"""
    for t in ("covid", "vaccine", "pcr")) + "\n)"

STREAM_TERM_COUNTS_BY_WINDOW_SQL = R.with_ctes(_TERM_LINES, """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, term, count(*) AS n
FROM term_lines WHERE event_time IS NOT NULL GROUP BY ALL""")

STREAM_DEDUP_POSTS_SQL = R.with_ctes(R.VALID_POSTS, """
SELECT seq, id, text, username, timeStamp, lang FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM posts) WHERE rn = 1""")

STREAM_AUTHOR_COUNTS_SQL = R.with_ctes(R.STORED_POSTS, "SELECT username, count(*) AS n FROM kept GROUP BY username")

STREAM_HASHTAG_SLIDING_WINDOWS_SQL = R.with_ctes(R.STORED_POSTS, f"""
, tags AS (SELECT DISTINCT seq, {_EVENT} AS event_time, lower(t) AS tag FROM kept, unnest(hashTags) AS u(t)
           WHERE t IS NOT NULL),
windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start, tag
  FROM tags, range(0, 4) AS r(k) WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, tag, count(*) AS n FROM windows GROUP BY ALL""")

STREAM_REJECT_MONITOR_SQL = R.with_ctes(R.CHECKED_LINES, """
SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS window_start, reason, count(*) AS n
FROM checked WHERE reason IS NOT NULL GROUP BY ALL""")

STREAM_TOPIC_LANGUAGES_BY_HOUR_SQL = R.with_ctes(R.DECODED_MESSAGES, """
SELECT make_timestamp((epoch_us(published_at) // 3600000000) * 3600000000) AS window_start, lang, count(*) AS n
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM messages ORDER BY "partition", "offset", seq)
WHERE ok GROUP BY ALL""")

STREAM_AUTHOR_SESSIONS_SQL = R.with_ctes(R.STORED_POSTS, """
, ev AS (SELECT seq, username, TRY_CAST(timeStamp AS BIGINT) AS ms FROM kept
           WHERE TRY_CAST(timeStamp AS BIGINT) IS NOT NULL),
marked AS (
  SELECT seq, username, ms,
         CASE WHEN ms - lag(ms) OVER (PARTITION BY username ORDER BY ms, seq) < 1800000 THEN 0 ELSE 1 END AS starts
  FROM ev
), numbered AS (
  SELECT username, ms,
         sum(starts) OVER (PARTITION BY username ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
)
SELECT username, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp((max(ms) + 1800000) * 1000) AS session_end,
       count(*) AS n
FROM numbered GROUP BY username, sid""")
