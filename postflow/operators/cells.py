"""The keyed post table as cells: (row key, family, qualifier, value, version).

Posts map to six required cells and an optional reply cell in two
families.  Reading takes the newest version of each cell and rebuilds one
post per row key with a single aggregation by row key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions import cells as C
from postflow.schemas import GENERAL_INFO, TWEET_INFO


def posts_to_cells(posts: DataFrame) -> DataFrame:
    """One row per cell: id, family, qualifier, value (text)."""
    def cell(family, qualifier, value):
        return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value"))

    cells = F.array(
        cell(TWEET_INFO, "text", F.col("text")),
        cell(TWEET_INFO, "hashtags", C.join_tags(F.col("hashTags"))),
        cell(TWEET_INFO, "is_retweet", C.flag_text(F.col("retweet"))),
        cell(TWEET_INFO, "reply_to", F.col("inReplyToStatusId")),
        cell(GENERAL_INFO, "username", F.col("username")),
        cell(GENERAL_INFO, "timestamp_ms", F.col("timeStamp")),
        cell(GENERAL_INFO, "lang", F.col("lang")),
    )
    out = posts.select("id", F.inline(cells))
    return out.where((F.col("qualifier") != F.lit("reply_to")) | F.col("value").isNotNull())


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of each (row_key, family, qualifier), bytes unchanged."""
    g = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct(F.col("version"), F.col("value"))).alias("_w")
    )
    return g.select("row_key", "family", "qualifier", F.col("_w.value").alias("value"), F.col("_w.version").alias("version"))


def _newest(family: str, qualifier: str):
    hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    return F.max(F.when(hit, F.struct(F.col("version"), F.col("value")))).getField("value")


def cell_values(cells: DataFrame, wanted) -> DataFrame:
    """One row per row key with the newest text of each wanted cell.

    `wanted` maps output names to (family, qualifier).  Every row key is
    kept, also one holding none of the wanted cells (its values are NULL);
    only the wanted cells enter the aggregation buffers.
    """
    g = cells.groupBy("row_key").agg(*[_newest(f, q).alias(n) for n, (f, q) in wanted.items()])
    return g.select("row_key", *[C.decode_utf8(F.col(n)).alias(n) for n in wanted])


# Cells the post view reads, by view column.
POST_CELLS = {
    "text": (TWEET_INFO, "text"),
    "hashtags": (TWEET_INFO, "hashtags"),
    "is_retweet": (TWEET_INFO, "is_retweet"),
    "reply_to": (TWEET_INFO, "reply_to"),
    "username": (GENERAL_INFO, "username"),
    "timestamp_ms": (GENERAL_INFO, "timestamp_ms"),
    "lang": (GENERAL_INFO, "lang"),
}

# Cells as the original reader looked them up: the reply id and time under
# names no writer uses, hashtags and the retweet flag not read at all.
POST_CELLS_AS_WRITTEN = {
    "text": (TWEET_INFO, "text"),
    "reply_to": (TWEET_INFO, "inReplyToStatusId"),
    "username": (GENERAL_INFO, "username"),
    "timestamp_ms": (GENERAL_INFO, "time_stamp"),
    "lang": (GENERAL_INFO, "lang"),
}


# The cell each post column is read from.
COLUMN_CELLS = {
    "text": "text", "retweet": "is_retweet", "inReplyToStatusId": "reply_to", "hashTags": "hashtags",
    "username": "username", "timeStamp": "timestamp_ms", "lang": "lang",
}


def cells_to_posts(cells: DataFrame, columns=None) -> DataFrame:
    """Rebuild one post per row key from the newest version of each cell.

    `columns` limits the result to id and those post columns, so a
    single-column report aggregates only the cells it needs.
    """
    columns = [c for c in COLUMN_CELLS if columns is None or c in columns]
    v = cell_values(cells, {COLUMN_CELLS[c]: POST_CELLS[COLUMN_CELLS[c]] for c in columns})
    reply = F.col("reply_to")
    exprs = {
        "text": F.col("text"),
        "retweet": F.coalesce(F.col("is_retweet") == F.lit("true"), F.lit(False)),
        "inReplyToStatusId": F.when(reply != F.lit("null"), reply),
        "hashTags": C.split_tags(F.col("hashtags")),
        "username": F.col("username"),
        "timeStamp": F.col("timestamp_ms"),
        "lang": F.col("lang"),
    }
    return v.select(F.col("row_key").alias("id"), *[exprs[c].alias(c) for c in columns])


def cells_to_posts_as_written(cells: DataFrame) -> DataFrame:
    """Posts as the original reader rebuilt them, for parity checks."""
    v = cell_values(cells, POST_CELLS_AS_WRITTEN)
    return v.select(
        F.col("row_key").alias("id"),
        F.col("text"),
        F.lit(False).alias("retweet"),
        F.col("reply_to").alias("inReplyToStatusId"),
        F.array().cast("array<string>").alias("hashTags"),
        F.col("username"),
        F.col("timestamp_ms").alias("timeStamp"),
        F.col("lang"),
    )
