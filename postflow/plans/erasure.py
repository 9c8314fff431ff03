"""Erasure of deleted posts from landed feed lines and an older installation's table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import json as J
from postflow.operators import feed as FD
from postflow.plans.table_loads import FEEDS
from postflow.sources.tables import read_feed, read_legacy_cells, table_path
from postflow.sources.workspace import remove_folder, run_dir

#: An id in the text of a line, quoted or bare.  The line may be cut off behind it.
HELD_ID = r'"id(?:_str)?"\s*:\s*(?:"([^"]*)|([^\s",\]}]+))'


def held_ids(value):
    """The distinct ids that a line's text gives for the keys `id` and `id_str`, whether or not it parses."""
    quoted, bare = (F.regexp_extract_all(value, F.lit(HELD_ID), F.lit(group)) for group in (1, 2))
    return F.array_remove(F.array_distinct(F.concat(quoted, bare)), "")


def erase_deleted_posts(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Erase every post that a delete notice names, and log what went: id, n_lines and n_cells.

    A notice in either feed counts for both feeds and the older table.  Lines that
    hold a deleted post go even if they are cut off or otherwise rejected;
    replies to it and the notices stay.  The tables without these posts are
    written to `out_dir` under their own names, so the job can run on them again
    and then finds nothing, and the log to `out_dir/erased`.  Every named id
    is listed, with zeros if nothing was left of it.
    """
    out_dir = out_dir or run_dir(spark, "erasure")
    staged_path = run_dir(spark, "erasure-staged")
    lines = None
    for name in FEEDS:
        feed = read_feed(spark, data_dir, name).withColumn("feed", F.lit(name))
        lines = feed if lines is None else lines.unionByName(feed)
    parsed = FD.computed_once(lines, FD.OBJ, J.json_object(F.col("value")))
    notice = F.when(J.is_string(F.col(FD.OBJ), FD.DELETED_ID), J.get_string(F.col(FD.OBJ), FD.DELETED_ID))
    marked = parsed.withColumn("deleted_id", notice).drop(FD.OBJ)
    marked = marked.withColumn("held", F.when(F.col("deleted_id").isNull(), held_ids(F.col("value"))))
    marked.write.partitionBy("feed").parquet(staged_path)
    staged = spark.read.schema(marked.schema).parquet(staged_path)

    deleted = staged.where("deleted_id is not null").select(F.col("deleted_id").alias("id")).distinct()
    held = staged.select("value", F.explode("held").alias("id")).join(deleted, "id")
    # Equal lines hold the same posts, so lines are told apart by their text.
    doomed = held.select("value").distinct()
    for name in FEEDS:
        kept = staged.where(F.col("feed") == name).join(doomed, "value", "left_anti")
        kept.select("seq", "value", "received_at").write.parquet(table_path(out_dir, name))
    cells = read_legacy_cells(spark, data_dir)
    cells.join(deleted, F.col("row_key") == F.col("id"), "left_anti").write.parquet(table_path(out_dir, "legacy_cells"))

    n_lines = held.groupBy("id").agg(F.count("*").alias("n_lines"))
    n_cells = cells.groupBy(F.col("row_key").alias("id")).agg(F.count("*").alias("n_cells"))
    log = deleted.join(n_lines, "id", "left").join(n_cells, "id", "left")
    log.select("id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_lines", "n_cells")]).write.parquet(os.path.join(out_dir, "erased"))
    # The staged lines still hold what was erased.
    remove_folder(spark, staged_path)
    return spark.read.parquet(os.path.join(out_dir, "erased"))
