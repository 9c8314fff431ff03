"""Repair of rejected feed lines whose missing values stand elsewhere in the line."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions import json as J
from postflow.operators import feed as FD
from postflow.plans.table_loads import feeds_table, read_feeds, stage
from postflow.sources.workspace import run_dir

#: Fields that may also come as whole numbers.
TEXT_OR_INTEGER = ("id_str", "timestamp_ms")
REPLY = "in_reply_to_status_id"


def leading_object(value: Column) -> Column:
    """The JSON object that a line begins with, after a byte-order mark if there is one; what follows it is ignored."""
    text = F.regexp_replace(value, r"^\x{FEFF}", "")
    return F.when(F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{")), F.try_parse_json(text))


def repair(rejected: DataFrame) -> DataFrame:
    """Rejected lines with `_obj`, `repaired` and `reply_text`, the reply id where only its text form is given."""
    obj = F.col(FD.OBJ)
    missing = J.variant_type(obj, f"$.{REPLY}").isNull()
    reply_text = J.get_string(obj, f"$.{REPLY}_str")
    has_text = (J.variant_type(obj, f"$.{REPLY}_str") == "VOID") | (J.is_string(obj, f"$.{REPLY}_str") & reply_text.rlike(r"^[0-9]+\z"))
    passes = J.first_failure(obj, [c for c in J.POST_CHECKS if c[0] not in (*TEXT_OR_INTEGER, REPLY)]).isNull()
    for field in TEXT_OR_INTEGER:
        passes &= J.is_string(obj, f"$.{field}") | J.is_integer(obj, f"$.{field}")
    passes &= J.is_number_or_null(obj, f"$.{REPLY}") | (missing & F.coalesce(has_text, F.lit(False)))
    parsed = FD.computed_once(rejected, FD.OBJ, leading_object(F.col("value")))
    return FD.computed_once(parsed, "repaired", passes).withColumn("reply_text", F.when(missing, reply_text))


def repair_rejected_lines(spark: SparkSession, data_dir: str, table_path: str = None) -> DataFrame:
    """Bring the posts of repairable lines into the table of both feeds, and return the rows that this adds or changes.

    A line is repaired if it passes all checks without its byte-order mark and
    what follows its object, with whole numbers for ids and times as text, and
    with a missing reply id taken from its text form.  It keeps its place among
    the lines, so it never replaces newer values.  Lines that stay rejected are
    in `<table>/quarantine` with their reason.  A second run changes nothing.
    """
    table = feeds_table(spark, table_path or run_dir(spark, "post_table")).create()
    work = run_dir(spark, "repairs")
    staged = stage(read_feeds(spark, data_dir), os.path.join(work, "staged"))
    tried = repair(staged.where("kind = 'rejected'").select("seq", "version", "value", "reason"))
    fixed = FD.flatten_parsed(tried.withColumn("reason", F.when(~F.col("repaired"), F.col("reason"))), keep=("version", "reply_text"))
    fixed = fixed.withColumn("inReplyToStatusId", F.coalesce("inReplyToStatusId", "reply_text")).drop("reply_text")
    tried.where("not repaired").select("seq", "version", "value", "reason").write.mode("overwrite").parquet(
        os.path.join(table.path, "quarantine"))
    table.upsert(staged.where("kind = 'kept'").select("version", *schemas.POST_COLUMNS), "valid")
    table.upsert(FD.english(FD.tracked(fixed)).select("version", *schemas.POST_COLUMNS), "repaired")
    changes = table.changes(["valid", "repaired"]).where("batch = 'repaired'")
    return changes.select("id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
                          *[f"after.{c}" for c in schemas.POST_COLUMNS if c != "id"])
