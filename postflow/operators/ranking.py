"""Row numbers over a total order without pulling all rows into one task.

`Window.orderBy(...)` without a partition sorts every row in one task.
Here the rows are range-partitioned and sorted by Spark, numbered inside
each partition, and each partition's offset comes from a small table of
per-partition counts.  The numbered rows are checkpointed once so both
uses see the same partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.sources.workspace import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list, partition_by=(), name: str = "rank") -> DataFrame:
    """Add `name` = 1, 2, ... by `order` within each `partition_by` group.

    `order` must be a total order (add key columns to break ties), so that
    a recomputed partition numbers its rows the same way.
    """
    shared_dir(df.sparkSession)
    parts = [F.col(c) for c in partition_by]
    mask = (1 << _ROW_BITS) - 1
    numbered = (
        df.orderBy(*parts, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(mask)))
        .checkpoint(eager=True)
    )
    # One row per (group, partition) pair: at most groups + partitions rows.
    stats = numbered.groupBy(*parts, "_pid").agg(F.min("_idx").alias("_lo"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*parts).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    keys = list(partition_by) + ["_pid"]
    out = numbered.join(stats, keys).withColumn(
        name, (F.col("_idx") - F.col("_lo") + F.col("_off") + 1).cast("int")
    )
    return out.drop("_mid", "_pid", "_idx", "_lo", "_cnt", "_off")


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows by `order`, numbered 1..k.

    Planned as a distributed top-k (TakeOrderedAndProject); only k rows
    reach the final numbering.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows of each group by `order`, numbered 1..k.

    Meant for inputs that are already aggregated, so each group holds a
    bounded number of rows (for example distinct tags of one day).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()
