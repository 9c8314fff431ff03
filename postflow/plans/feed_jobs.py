"""Jobs over raw feed lines: checks, flattening, filters and the keyed table."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions import text as X
from postflow.operators import feed as FD
from postflow.operators.ranking import top_k
from postflow.plans import reference_sql as R
from postflow.sources.keyed_table import KeyedPostTable, resolve_latest
from postflow.sources.tables import read_feed
from postflow.sources.workspace import run_dir

def write_quarantine(rejects: DataFrame, path: str, batch_id: str) -> None:
    """Write rejected rows, with their reason, to `path/batch=<batch_id>`."""
    rejects.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def validate_feed(spark: SparkSession, data_dir: str, quarantine_path: str = None) -> DataFrame:
    """Check every feed line against the post schema.

    Returns seq, valid and the first failing check as reason.  Rejected
    lines (seq, value, reason) are written to a quarantine folder so a bad
    line never stops the job.
    """
    feed = read_feed(spark, data_dir)
    work = run_dir(spark, "validate_feed")
    quarantine_path = quarantine_path or os.path.join(work, "quarantine")
    # Parse once: write every line's outcome (the raw value only for rejected
    # lines), then take the quarantine and the result from what was written.
    checked = os.path.join(work, "checked")
    FD.parse_lines(feed).select(
        "seq", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    ).write.mode("overwrite").parquet(checked)
    outcomes = spark.read.schema("seq BIGINT, reason STRING, value STRING").parquet(checked)
    write_quarantine(outcomes.where(F.col("reason").isNotNull()).select("seq", "value", "reason"),
                     quarantine_path, "feed")
    return outcomes.select("seq", F.col("reason").isNull().alias("valid"), "reason")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason, and their share of all feed lines."""
    checked = FD.validate(read_feed(spark, data_dir))
    # At most one row per reason plus one for valid lines, so the total over
    # this small table is cheap.
    per_reason = checked.groupBy("reason").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per_reason.withColumn("share", (F.col("n") / total).cast("double"))\
        .where(F.col("reason").isNotNull()).select("reason", "n", "share")


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line as an eight-field post record, with its seq."""
    return FD.flatten(read_feed(spark, data_dir))


def flatten_posts_numeric_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattening that takes the id from the numeric `id` field, digit-exact."""
    return FD.flatten(read_feed(spark, data_dir), numeric_id=True)


def flatten_posts_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattening that keeps the original record values: "null" reply ids
    and whole hashtag entities as JSON text."""
    return FD.flatten(read_feed(spark, data_dir), as_written=True)


def filter_tracked_terms(spark: SparkSession, data_dir: str, terms=X.DEFAULT_TERMS) -> DataFrame:
    """Valid posts that mention a tracked term, with the terms found."""
    posts = FD.tracked(FD.flatten(read_feed(spark, data_dir)), terms)
    return posts.select("seq", "id", X.matched_terms(F.col("text"), terms).alias("matched"))


def latest_versions(feed: DataFrame) -> DataFrame:
    """Latest valid version of every post id, with first/last seq and count."""
    posts = FD.flatten(feed)
    cols = [c for c in schemas.POST_COLUMNS if c != "id"]
    g = posts.groupBy("id").agg(
        F.max(F.struct(F.col("seq"), *[F.col(c) for c in cols])).alias("_w"),
        F.min("seq").alias("first_seq"),
        F.count("*").alias("versions"),
    )
    return g.select("id", *[F.col(f"_w.{c}").alias(c) for c in cols],
                    "first_seq", F.col("_w.seq").alias("last_seq"), "versions")


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all valid posts to the latest version of each id."""
    return latest_versions(read_feed(spark, data_dir))


def stored_posts(feed: DataFrame, terms=X.DEFAULT_TERMS, lang: str = "en", with_seq: bool = False) -> DataFrame:
    """The posts the keyed table holds for `feed`, computed without writing.

    Tracked posts in `lang`, one row per id: the latest line wins, and the
    reply id is the latest non-null one.
    """
    kept = FD.kept_posts(feed, terms, lang)
    cols = [c for c in schemas.POST_COLUMNS if c != "id"]
    out = resolve_latest(kept, "id", "seq", cols, sticky=("inReplyToStatusId",))
    return out if with_seq else out.select(*schemas.POST_COLUMNS)


def feed_to_table(spark: SparkSession, data_dir: str, table_path: str = None,
                  terms=X.DEFAULT_TERMS, lang: str = "en", batch_id: str = None) -> DataFrame:
    """Build the keyed post table from raw feed lines and return its rows.

    Each line is parsed once.  Rejected lines go to `<table>/quarantine`;
    kept posts are upserted as batch `batch_id`, by default named for the
    positions that the feed covers.  So a rerun over the same input rewrites
    its batch and leaves the table unchanged, and another feed adds to it.
    """
    return load_feed(read_feed(spark, data_dir), table_path or run_dir(spark, "post_table"), terms, lang, batch_id)


def batch_name(kind: str, rows: DataFrame) -> str:
    """A name for the batch that `rows` make, by the positions (`seq`) they cover: the same input gets the same name."""
    return "{}-{}-{}".format(kind, *rows.agg(F.min("seq"), F.max("seq")).first())


def load_feed(feed: DataFrame, table_path: str, terms=X.DEFAULT_TERMS, lang: str = "en",
              batch_id: str = None, deletes: bool = False) -> DataFrame:
    """Upsert the posts of `feed` into the keyed table at `table_path`, as `feed_to_table` does; return its rows.

    With `deletes`, posts that delete notices of the feed name are removed.
    """
    spark = feed.sparkSession
    batch_id = batch_id or batch_name("feed", feed)
    # One parse of the feed: rejected and kept lines are written once, split
    # by kind; the quarantine is the rejected part, the upsert reads the rest.
    staged = os.path.join(table_path, "staging", f"batch={batch_id}")
    sorted_lines = FD.triage(feed, terms, lang)
    sorted_lines.write.mode("overwrite").partitionBy("kind").parquet(staged)
    kinds = spark.read.schema(sorted_lines.schema).parquet(staged)
    write_quarantine(kinds.where(F.col("kind") == "rejected").select("seq", "value", "reason"),
                     os.path.join(table_path, "quarantine"), batch_id)
    table = KeyedPostTable(spark, table_path)
    table.upsert(kinds.where(F.col("kind") == "kept").select("seq", *schemas.POST_COLUMNS), batch_id)
    if deletes:
        table.delete(kinds.where(F.col("deleted_id").isNotNull()).select(F.col("deleted_id").alias("id")), batch_id)
    return table.read()


def replace_post_table(spark: SparkSession, data_dir: str, table_path: str = None) -> DataFrame:
    """Start a new collection under the name of the old one.

    The table is filled from the feed, emptied for every reader of its path,
    and filled again from the feed of the days after; nothing older survives.
    """
    table_path = table_path or run_dir(spark, "post_table")
    load_feed(read_feed(spark, data_dir), table_path)
    KeyedPostTable(spark, table_path).create(replace=True)
    return load_feed(read_feed(spark, data_dir, "feed_next"), table_path)


def top_tracked_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k authors with the most stored tracked English posts."""
    posts = stored_posts(read_feed(spark, data_dir))
    counts = posts.groupBy("username").agg(F.count("*").alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("username").asc()], k)


VALIDATE_FEED_SQL = R.with_ctes(R.CHECKED_LINES, "SELECT seq, reason IS NULL AS valid, reason FROM checked")

REJECT_SUMMARY_SQL = R.with_ctes(R.CHECKED_LINES, """
SELECT reason, count(*) AS n, count(*) / (SELECT count(*) FROM feed) AS share
FROM checked WHERE reason IS NOT NULL GROUP BY reason""")

FLATTEN_POSTS_SQL = R.with_ctes(R.VALID_POSTS, """
SELECT seq, id, text, retweet, inReplyToStatusId, hashTags, username, timeStamp, lang FROM posts""")

LATEST_POST_VERSIONS_SQL = R.with_ctes(R.LATEST_VERSIONS, "SELECT * FROM latest")

FEED_TO_TABLE_SQL = R.with_ctes(R.STORED_POSTS, """
SELECT id, text, retweet, inReplyToStatusId, hashTags, username, timeStamp, lang FROM stored""")

TOP_TRACKED_AUTHORS_SQL = R.with_ctes(R.STORED_POSTS, """
SELECT username, n, CAST(row_number() OVER (ORDER BY n DESC, username) AS INTEGER) AS rank
FROM (SELECT username, count(*) AS n FROM stored GROUP BY username)
ORDER BY n DESC, username LIMIT 10""")


FILTER_TRACKED_TERMS_SQL = R.with_ctes(R.VALID_POSTS, """
SELECT seq, id, list_concat(
    CASE WHEN regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])covid($|[^\\p{L}\\p{N}_])') THEN ['covid'] ELSE [] END,
    CASE WHEN regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])vaccine($|[^\\p{L}\\p{N}_])') THEN ['vaccine'] ELSE [] END,
    CASE WHEN regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}_])pcr($|[^\\p{L}\\p{N}_])') THEN ['pcr'] ELSE [] END
  ) AS matched
FROM posts WHERE regexp_matches(lower(text), '""" + R.TRACKED_TERMS_RE2 + """')""")

FLATTEN_POSTS_NUMERIC_ID_SQL = R.with_ctes(R.VALID_POSTS, """
SELECT seq, json_extract_string(value, '$.id') AS id, text, retweet, inReplyToStatusId, hashTags, username,
       timeStamp, lang
FROM posts WHERE json_type(value, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')""")
