"""Reports over the stored post table, read from its cells.

The four reports (row count, posts per author, per replied-to id and per
language) come from one scan and one aggregation with GROUPING SETS over the
SQL view `covid`.  Ranks over whole reports are numbered without a global
single-task sort.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow import schemas
from postflow.operators import cells as CL
from postflow.operators.ranking import number_rows, top_k, top_k_per_group
from postflow.plans import reference_sql as R
from postflow.sources.tables import read_post_cells

VIEW_NAME = "covid"

# One pass over the view yields every report line; grouping() tells the
# NULL group of a report apart from the rows of the other reports.
REPORT_GROUPING_SETS_SQL = f"""
SELECT CASE WHEN grouping(username) = 0 THEN 'by_user'
            WHEN grouping(inReplyToStatusId) = 0 THEN 'by_reply'
            WHEN grouping(lang) = 0 THEN 'by_language'
            ELSE 'row_count' END AS report,
       CASE WHEN grouping(username) = 0 THEN username
            WHEN grouping(inReplyToStatusId) = 0 THEN inReplyToStatusId
            WHEN grouping(lang) = 0 THEN lang END AS group_key,
       count(*) AS n
FROM {VIEW_NAME}
GROUP BY GROUPING SETS ((), (username), (inReplyToStatusId), (lang))
"""

def report_order() -> list:
    """Report line order: count descending, then group key with NULL first."""
    return [F.col("n").desc(), F.col("group_key").asc_nulls_first()]


def post_view(posts: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Expose posts to SQL as view `name`, columns in view order."""
    view = posts.select(*[f.name for f in schemas.POST_VIEW.fields])
    view.createOrReplaceTempView(name)
    return view


def stored_posts_from_cells(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Stored posts rebuilt from the cell table; `columns` reads only those."""
    return CL.cells_to_posts(read_post_cells(spark, data_dir), columns)


def report_counts(posts: DataFrame) -> DataFrame:
    """The lines of all reports of `posts`, from one pass."""
    post_view(posts)
    return posts.sparkSession.sql(REPORT_GROUPING_SETS_SQL)


def report_lines(posts: DataFrame) -> DataFrame:
    """All report lines of `posts`, ranked within each report."""
    ranked = number_rows(report_counts(posts), report_order(), partition_by=["report"])
    return ranked.select("report", "group_key", "n", "rank")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and posts per author, replied-to id and language, ranked."""
    return report_lines(stored_posts_from_cells(spark, data_dir))


def reports_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports as the original reader computes them, for parity checks:
    the reply id is looked up under a qualifier no writer uses."""
    return report_lines(CL.cells_to_posts_as_written(read_post_cells(spark, data_dir)))


def report_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first `rows` lines of each ordered report, as shown on screen."""
    lines = report_counts(stored_posts_from_cells(spark, data_dir))
    return top_k_per_group(lines, ["report"], report_order(), rows).select("report", "rank", "group_key", "n")


def _count_report(posts: DataFrame, column: str) -> DataFrame:
    counts = posts.groupBy(column).agg(F.count("*").alias("n"))
    return number_rows(counts, [F.col("n").desc(), F.col(column).asc_nulls_first()])


def posts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per author (case-sensitive), NULL group kept, ranked."""
    return _count_report(stored_posts_from_cells(spark, data_dir, ["username"]), "username").select("username", "n", "rank")


def posts_per_reply_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per replied-to id, the no-reply group kept, ranked."""
    out = _count_report(stored_posts_from_cells(spark, data_dir, ["inReplyToStatusId"]), "inReplyToStatusId")
    return out.select("inReplyToStatusId", "n", "rank")


def posts_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per language tag, count first, ranked."""
    return _count_report(stored_posts_from_cells(spark, data_dir, ["lang"]), "lang").select("n", "lang", "rank")


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active authors of the stored table; NULL competes too."""
    posts = stored_posts_from_cells(spark, data_dir, ["username"])
    counts = posts.groupBy("username").agg(F.count("*").alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("username").asc_nulls_first()], k)


def stored_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored posts: distinct row keys of the cell table."""
    cells = read_post_cells(spark, data_dir)
    return cells.select(F.count_distinct("row_key").alias("n"))


def post_view_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the SQL post view, in order, with their type names."""
    post_view(stored_posts_from_cells(spark, data_dir))
    described = spark.sql(f"DESCRIBE {VIEW_NAME}").where(~F.col("col_name").startswith("#"))
    order = Window.orderBy(F.monotonically_increasing_id())
    return described.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.col("col_name").alias("column_name"),
        F.col("data_type"),
    )


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags, case-folded, by the number of stored posts carrying them."""
    posts = stored_posts_from_cells(spark, data_dir, ["hashTags"])
    tags = posts.select("id", F.explode(F.array_distinct(F.transform("hashTags", F.lower))).alias("tag"))
    counts = tags.where(F.col("tag") != F.lit("")).groupBy("tag").agg(F.count("*").alias("n_posts"))
    return number_rows(counts, [F.col("n_posts").desc(), F.col("tag").asc()]).select("tag", "n_posts", "rank")


def most_replied(posts: DataFrame, k: int = 10) -> DataFrame:
    posts = posts.where(F.col("id").isNotNull())
    replies = posts.where(F.col("inReplyToStatusId").isNotNull())
    counts = replies.groupBy(F.col("inReplyToStatusId").alias("parent_id")).agg(F.count("*").alias("n_replies"))
    top = top_k(counts, [F.col("n_replies").desc(), F.col("parent_id").asc()], k)
    # The top list has at most k rows: broadcast it to pick the parents out
    # of the posts without shuffling them, then join the two small sides.
    parents = posts.select(F.col("id").alias("parent_id"), F.col("username").alias("parent_username"),
                           F.col("text").alias("parent_text"))
    found = parents.join(F.broadcast(top.select("parent_id")), "parent_id", "left_semi")
    out = top.join(found, "parent_id", "left")
    return out.select("rank", "parent_id", "n_replies", "parent_username", "parent_text")


def most_replied_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most replied-to posts with their authors and texts when stored."""
    return most_replied(stored_posts_from_cells(spark, data_dir, ["text", "inReplyToStatusId", "username"]), k)


def lookup_posts(cells: DataFrame, ids) -> DataFrame:
    """Stored posts for requested ids: a list of strings or a DataFrame of `id`.

    A list becomes an IN filter that reaches the Parquet scan; a DataFrame
    is a semi join, so only the requested rows are rebuilt.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col("id").cast("string").alias("row_key")).distinct()
        scoped = cells.join(wanted, "row_key", "left_semi")
    else:
        scoped = cells.where(F.col("row_key").isin(list(dict.fromkeys(ids)))) if ids else cells.limit(0)
    return CL.cells_to_posts(scoped)


def lookup_posts_by_id(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Point lookup of stored posts by id.

    Without `ids`, looks up the parents of every stored reply: the
    replied-to ids, of which only those stored return a row.
    """
    cells = read_post_cells(spark, data_dir)
    if ids is None:
        posts = CL.cells_to_posts(cells)
        ids = posts.where(F.col("inReplyToStatusId").isNotNull()).select(F.col("inReplyToStatusId").alias("id"))
    return lookup_posts(cells, ids)


REPORT_SUITE_SQL = R.with_ctes(R.CELL_POSTS, """
, report_rows AS (
  SELECT 'row_count' AS report, CAST(NULL AS VARCHAR) AS group_key, count(*) AS n FROM stored_cells
  UNION ALL SELECT 'by_user', username, count(*) FROM stored_cells GROUP BY username
  UNION ALL SELECT 'by_reply', inReplyToStatusId, count(*) FROM stored_cells GROUP BY inReplyToStatusId
  UNION ALL SELECT 'by_language', lang, count(*) FROM stored_cells GROUP BY lang
)
SELECT report, group_key, n,
       CAST(row_number() OVER (PARTITION BY report ORDER BY n DESC, group_key ASC NULLS FIRST) AS INTEGER) AS rank
FROM report_rows""")

REPORT_PREVIEW_SQL = "SELECT report, rank, group_key, n FROM (" + REPORT_SUITE_SQL + ") WHERE rank <= 20"

POSTS_PER_AUTHOR_SQL = R.with_ctes(R.CELL_POSTS, """
SELECT username, n, CAST(row_number() OVER (ORDER BY n DESC, username ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT username, count(*) AS n FROM stored_cells GROUP BY username)""")

POSTS_PER_REPLY_TARGET_SQL = R.with_ctes(R.CELL_POSTS, """
SELECT inReplyToStatusId, n,
       CAST(row_number() OVER (ORDER BY n DESC, inReplyToStatusId ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT inReplyToStatusId, count(*) AS n FROM stored_cells GROUP BY inReplyToStatusId)""")

POSTS_PER_LANGUAGE_SQL = R.with_ctes(R.CELL_POSTS, """
SELECT n, lang, CAST(row_number() OVER (ORDER BY n DESC, lang ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT lang, count(*) AS n FROM stored_cells GROUP BY lang)""")

TOP_AUTHORS_SQL = "SELECT * FROM (" + POSTS_PER_AUTHOR_SQL + ") WHERE rank <= 10"

STORED_POST_COUNT_SQL = "SELECT count(DISTINCT row_key) AS n FROM post_cells"

HASHTAG_COUNTS_SQL = R.with_ctes(R.CELL_POSTS, """
, tags AS (SELECT DISTINCT id, lower(t) AS tag FROM stored_cells, unnest(hashTags) AS u(t))
SELECT tag, n_posts, CAST(row_number() OVER (ORDER BY n_posts DESC, tag) AS INTEGER) AS rank
FROM (SELECT tag, count(*) AS n_posts FROM tags WHERE tag <> '' GROUP BY tag)""")

MOST_REPLIED_POSTS_SQL = R.with_ctes(R.CELL_POSTS, """
, counts AS (
  SELECT inReplyToStatusId AS parent_id, count(*) AS n_replies FROM stored_cells
  WHERE inReplyToStatusId IS NOT NULL GROUP BY inReplyToStatusId
), top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY n_replies DESC, parent_id) AS INTEGER) AS rank FROM counts
)
SELECT t.rank, t.parent_id, t.n_replies, p.username AS parent_username, p.text AS parent_text
FROM top t LEFT JOIN stored_cells p ON p.id = t.parent_id WHERE t.rank <= 10""")

LOOKUP_POSTS_BY_ID_SQL = R.with_ctes(R.CELL_POSTS, """
SELECT id, text, retweet, inReplyToStatusId, hashTags, username, timeStamp, lang FROM stored_cells
WHERE id IN (SELECT inReplyToStatusId FROM stored_cells WHERE inReplyToStatusId IS NOT NULL)""")


REPORTS_AS_WRITTEN_SQL = R.with_ctes(R.CELL_POSTS_AS_WRITTEN, REPORT_SUITE_SQL.split(R.CELL_POSTS.strip(), 1)[1])
