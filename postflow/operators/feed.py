"""Validation, flattening and filtering of raw feed lines.

Each line is parsed once into a variant (`_obj`); the checks and the
flattened fields are typed reads of that variant.  None of these steps
shuffles, so they run in the scan's stage on batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions import json as J
from postflow.functions import text as X
from postflow.schemas import POST_COLUMNS

OBJ = "_obj"

# Where a delete notice names the post.
DELETED_ID = "$.delete.status.id_str"


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column `name` = `expr`, evaluated exactly once per row.

    Catalyst pushes filters below projections by copying the projected
    expression into the filter; for a JSON parse referenced by many checks
    that would parse a line many times.  A one-element generator is a
    barrier to that rewrite, so the parse stays a single step.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add `_obj` (the line's JSON object, or NULL) and `reason`.

    `reason` is NULL for a valid post, else the first failing check:
    malformed_json, id_str, text, in_reply_to_status_id, entities.hashtags,
    user.screen_name, timestamp_ms or lang.
    """
    parsed = computed_once(feed, "_wrapped", J.wrapped_parse(F.col("value")))
    parsed = computed_once(parsed, OBJ, J.object_of(F.col("_wrapped"), F.col("value"))).drop("_wrapped")
    return parsed.withColumn("reason", J.first_failure(F.col(OBJ)))


def validate(feed: DataFrame) -> DataFrame:
    """One row per line: seq, valid, reason."""
    return parse_lines(feed).select(
        "seq", F.col("reason").isNull().alias("valid"), "reason"
    )


def rejected(feed: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for quarantine."""
    return rejected_of(parse_lines(feed), feed.columns)


def rejected_of(parsed: DataFrame, columns) -> DataFrame:
    """Rejected lines of a `parse_lines` result, with the given input columns."""
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "reason")


def flatten_parsed(parsed: DataFrame, keep=("seq",)) -> DataFrame:
    """Valid lines of a `parse_lines` result as post records."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.select(*[F.col(k) for k in keep], *_post_fields(F.col(OBJ)))


def _post_fields(obj: Column, as_written: bool = False, id_path: str = "$.id_str") -> list:
    text = J.get_string(obj, "$.text")
    reply = J.get_string(obj, "$.in_reply_to_status_id")
    if as_written:
        reply = F.coalesce(reply, F.lit("null"))
        tags = J.entity_json(obj, "$.entities.hashtags")
    else:
        tags = J.entity_texts(obj, "$.entities.hashtags")
    return [
        J.get_string(obj, id_path).alias("id"),
        text.alias("text"),
        X.is_retweet(text).alias("retweet"),
        reply.alias("inReplyToStatusId"),
        tags.alias("hashTags"),
        J.get_string(obj, "$.user.screen_name").alias("username"),
        J.get_string(obj, "$.timestamp_ms").alias("timeStamp"),
        J.get_string(obj, "$.lang").alias("lang"),
    ]


def flatten(feed: DataFrame, keep=("seq",), as_written: bool = False, numeric_id: bool = False) -> DataFrame:
    """Valid lines as post records, one row per line, repeats kept.

    `as_written` gives the reply id as the text "null" when absent and each
    hashtag as the JSON of its whole entity.  `numeric_id` takes the id from
    the numeric `id` field and leaves out lines where it is not an integer.
    """
    parsed = parse_lines(feed).where(F.col("reason").isNull())
    obj = F.col(OBJ)
    if numeric_id:
        parsed = parsed.where(J.is_integer(obj, "$.id"))
    fields = _post_fields(obj, as_written=as_written, id_path="$.id" if numeric_id else "$.id_str")
    return parsed.select(*[F.col(k) for k in keep], *fields)


def delete_notices(feed: DataFrame) -> DataFrame:
    """Ids named by delete notices: lines with a string delete.status.id_str."""
    parsed = computed_once(feed.select("value"), OBJ, J.json_object(F.col("value")))
    return parsed.where(J.is_string(F.col(OBJ), DELETED_ID)).select(J.get_string(F.col(OBJ), DELETED_ID).alias("id"))


def tracked(posts: DataFrame, terms=X.DEFAULT_TERMS) -> DataFrame:
    """Posts whose text mentions a tracked term as a whole word."""
    return posts.where(X.mentions_any(F.col("text"), terms))


def english(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language tag equals `lang` exactly (case-sensitive)."""
    return posts.where(F.col("lang") == F.lit(lang))


def kept_posts(feed: DataFrame, terms=X.DEFAULT_TERMS, lang: str = "en", keep=("seq",)) -> DataFrame:
    """Valid, tracked posts in `lang`: the lines the publisher keeps."""
    return english(tracked(flatten(feed, keep=keep), terms), lang)


def triage(feed: DataFrame, terms=X.DEFAULT_TERMS, lang: str = "en", keep=()) -> DataFrame:
    """Each line's fate after one parse: `kind` is "rejected" (with value and
    reason) or "kept" (with the post fields); other valid lines are dropped,
    unless they are delete notices too ("other").  `deleted_id` is the id that a
    delete notice names.  Writing this once, partitioned by `kind`, yields the
    quarantine, the kept posts and the notices from a single parse of the input.
    Columns in `keep` are carried along."""
    parsed = parse_lines(feed)
    valid = F.col("reason").isNull()
    fields = _post_fields(F.col(OBJ))
    notice = F.when(J.is_string(F.col(OBJ), DELETED_ID), J.get_string(F.col(OBJ), DELETED_ID))
    flat = parsed.select("seq", "value", "received_at", *keep, "reason", notice.alias("deleted_id"), *fields)
    keep_post = valid & X.mentions_any(F.col("text"), terms) & (F.col("lang") == F.lit(lang))
    kind = F.when(~valid, F.lit("rejected")).when(keep_post, F.lit("kept")).when(F.col("deleted_id").isNotNull(), F.lit("other"))
    out = computed_once(flat, "kind", kind).where(F.col("kind").isNotNull())
    return out.select(
        "seq", "received_at", *keep, "kind", "deleted_id",
        F.when(F.col("kind") == F.lit("rejected"), F.col("value")).alias("value"), "reason",
        *[F.when(F.col("kind") == F.lit("kept"), F.col(n)).alias(n) for n in POST_COLUMNS],
    )
