"""Jobs over the cell history of the keyed post table and the topic log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import cells as C
from postflow.operators import cells as CL
from postflow.operators import feed as FD
from postflow.plans import reference_sql as R
from postflow.plans.feed_jobs import stored_posts
from postflow.schemas import POST_CELLS, REQUIRED_CELLS
from postflow.sources.tables import read_feed, read_post_cells, read_topic_log
from postflow.sources.workspace import run_dir


def cells_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one post per row key from the newest version of each cell."""
    return CL.cells_to_posts(read_post_cells(spark, data_dir))


def posts_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the posts the feed stores: six per post, plus a reply cell."""
    return CL.posts_to_cells(stored_posts(read_feed(spark, data_dir)))


def stored_rows_as_written(feed: DataFrame) -> DataFrame:
    """Rows the original writer leaves for `feed`, one per post id.

    Values are as originally recorded (reply id "null" for none, hashtags
    as entity JSON).  Its reply cell was written only when the value was
    the text "null", and a write that leaves a cell out keeps the old one,
    so `reply_to` is "null" when any kept version had no reply, else absent.
    """
    kept = FD.english(FD.tracked(FD.flatten(feed, as_written=True)))
    cols = ["text", "retweet", "hashTags", "username", "timeStamp", "lang"]
    g = kept.groupBy("id").agg(
        F.max(F.struct(F.col("seq"), *[F.col(c) for c in cols])).alias("_w"),
        F.max(F.when(F.col("inReplyToStatusId") == F.lit("null"), F.lit("null"))).alias("inReplyToStatusId"),
    )
    return g.select("id", *[F.col(f"_w.{c}").alias(c) for c in cols], "inReplyToStatusId")


def posts_to_cells_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells the original writer stores for the feed, for diffing an old table
    against a new one during migration."""
    return CL.posts_to_cells(stored_rows_as_written(read_feed(spark, data_dir)))


def compact_post_table(spark: SparkSession, data_dir: str, out_path: str = None) -> DataFrame:
    """Rewrite the cell history as the newest cell per coordinate.

    Written to a new path, with each winning cell's version and bytes kept;
    returns the compacted cells read back from there.
    """
    out_path = out_path or run_dir(spark, "compacted_cells")
    CL.newest_cells(read_post_cells(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(POST_CELLS).parquet(out_path)


def incomplete_cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys lacking one of the six required cells, with the missing names."""
    cells = read_post_cells(spark, data_dir)
    present = [
        F.max((F.col("family") == F.lit(f)) & (F.col("qualifier") == F.lit(q))).alias(q)
        for f, q in REQUIRED_CELLS
    ]
    rows = cells.groupBy("row_key").agg(*present)
    missing = F.array_compact(F.array(*[F.when(~F.col(q), F.lit(q)) for q in sorted(q for _, q in REQUIRED_CELLS)]))
    return rows.select("row_key", missing.alias("missing")).where(F.size("missing") > 0)


def invalid_utf8_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell versions whose bytes are not valid UTF-8, with a repaired text."""
    cells = read_post_cells(spark, data_dir)
    return cells.where(~C.is_valid_utf8(F.col("value"))).select(
        "row_key", "family", "qualifier", "version", C.decode_utf8(F.col("value")).alias("repaired")
    )


def cell_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and qualifier: cells, rows, most versions in a row, rows
    holding two or more versions."""
    cells = read_post_cells(spark, data_dir)
    per_row = cells.groupBy("family", "qualifier", "row_key").agg(F.count("*").alias("versions"))
    return per_row.groupBy("family", "qualifier").agg(
        F.sum("versions").alias("n_cells"),
        F.count("*").alias("n_rows"),
        F.max("versions").alias("max_versions"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("n_multi"),
    )


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offsets, repeated landings, time range."""
    topic = read_topic_log(spark, data_dir)
    per_offset = topic.groupBy("partition", "offset").agg(
        F.count("*").alias("landings"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )
    return per_offset.groupBy("partition").agg(
        F.count("*").alias("n_messages"),
        F.sum("landings").alias("n_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("null_value").cast("bigint").alias("n_null_values"),
    )


CELLS_TO_POSTS_SQL = R.with_ctes(R.CELL_POSTS, """
SELECT id, text, retweet, inReplyToStatusId, hashTags, username, timeStamp, lang FROM stored_cells""")

POSTS_TO_CELLS_SQL = R.with_ctes(R.STORED_POSTS, """
SELECT id, 'tweet-info' AS family, 'text' AS qualifier, text AS value FROM stored
UNION ALL SELECT id, 'tweet-info', 'hashtags', array_to_string(hashTags, ', ') FROM stored
UNION ALL SELECT id, 'tweet-info', 'is_retweet', CASE WHEN retweet THEN 'true' ELSE 'false' END FROM stored
UNION ALL SELECT id, 'tweet-info', 'reply_to', inReplyToStatusId FROM stored WHERE inReplyToStatusId IS NOT NULL
UNION ALL SELECT id, 'general-info', 'username', username FROM stored
UNION ALL SELECT id, 'general-info', 'timestamp_ms', timeStamp FROM stored
UNION ALL SELECT id, 'general-info', 'lang', lang FROM stored""")

COMPACT_POST_TABLE_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM post_cells GROUP BY row_key, family, qualifier"""

INCOMPLETE_CELL_ROWS_SQL = """
WITH required(family, qualifier) AS (VALUES ('tweet-info', 'text'), ('tweet-info', 'hashtags'),
  ('tweet-info', 'is_retweet'), ('general-info', 'username'), ('general-info', 'timestamp_ms'),
  ('general-info', 'lang')),
rows_ AS (SELECT DISTINCT row_key FROM post_cells),
missing AS (
  SELECT r.row_key, q.qualifier FROM rows_ r CROSS JOIN required q
  WHERE NOT EXISTS (SELECT 1 FROM post_cells c WHERE c.row_key = r.row_key AND c.family = q.family
                    AND c.qualifier = q.qualifier)
)
SELECT row_key, list_sort(list(qualifier)) AS missing FROM missing GROUP BY row_key"""

CELL_VERSION_STATS_SQL = """
SELECT family, qualifier, sum(v) AS n_cells, count(*) AS n_rows, max(v) AS max_versions,
       count(*) FILTER (WHERE v >= 2) AS n_multi
FROM (SELECT family, qualifier, row_key, count(*) AS v FROM post_cells GROUP BY ALL)
GROUP BY family, qualifier"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(DISTINCT "offset") AS n_messages, count(*) AS n_rows,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(published_at) AS first_at, max(published_at) AS last_at,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS n_null_values
FROM topic_log
GROUP BY "partition"
"""



INVALID_UTF8_CELLS_SQL = f"""
SELECT row_key, family, qualifier, version, {R.REPAIRED_TEXT} AS repaired
FROM post_cells WHERE try(decode(value)) IS NULL"""
