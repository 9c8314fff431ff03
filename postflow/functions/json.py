"""JSON handling on Spark's variant type.

A raw line is parsed once into a variant.  Checks and field extraction then
read typed paths from that variant without parsing the text again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"

# The order in which a raw post is checked; the first failing path names the
# reason a line is rejected.  Each entry is (reason, variant path, rule).
POST_CHECKS = [
    ("id_str", "$.id_str", "string"),
    ("text", "$.text", "string"),
    ("in_reply_to_status_id", "$.in_reply_to_status_id", "number_or_null"),
    ("entities.hashtags", "$.entities.hashtags", "array"),
    ("user.screen_name", "$.user.screen_name", "string"),
    ("timestamp_ms", "$.timestamp_ms", "string"),
    ("lang", "$.lang", "string"),
]

MALFORMED = "malformed_json"


def _mark(value: Column) -> Column:
    """A number that a text cannot hold itself, short of breaking the hash."""
    return F.xxhash64(value)


def wrapped_parse(value: Column) -> Column:
    """Parse `[value,mark]` into a variant; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), _mark(value).cast("string"), F.lit("]")))


def object_of(wrapped: Column, value: Column) -> Column:
    """The object parsed by `wrapped_parse`, or NULL unless `value` is
    exactly one JSON object.

    The parser stops after the first complete value, so `value` may close the
    array early and go on: `{},0] more`.  Then the second element is not the
    mark.  Repeated keys, a leading byte-order mark, cut-off text and anything
    but surrounding JSON white space make the parse fail.
    """
    alone = F.try_variant_get(wrapped, "$[1]", "bigint") == _mark(value)
    is_object = F.regexp_like(value, F.lit(r"^[ \t\n\r]*\{"))
    return F.when(is_object & alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object(value: Column) -> Column:
    """The variant of `value` when it is exactly one JSON object, else NULL."""
    return object_of(wrapped_parse(value), value)


def variant_type(obj: Column, path: str) -> Column:
    """Type name of the value at `path`: STRING, BIGINT, VOID (JSON null), ...

    NULL when the path is absent.
    """
    return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))


def is_string(obj: Column, path: str) -> Column:
    return F.coalesce(variant_type(obj, path) == F.lit("STRING"), F.lit(False))


def is_number_or_null(obj: Column, path: str) -> Column:
    t = variant_type(obj, path)
    return F.coalesce(
        t.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False)
    )


def is_integer(obj: Column, path: str) -> Column:
    t = variant_type(obj, path)
    return F.coalesce((t == F.lit("BIGINT")) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_array(obj: Column, path: str) -> Column:
    return F.coalesce(variant_type(obj, path).startswith("ARRAY"), F.lit(False))


def is_object(obj: Column, path: str) -> Column:
    return F.coalesce(variant_type(obj, path).startswith("OBJECT"), F.lit(False))


_RULES = {
    "string": is_string,
    "number_or_null": is_number_or_null,
    "array": is_array,
}


def first_failure(obj: Column, checks=POST_CHECKS) -> Column:
    """Reason a parsed line fails the post schema, or NULL when it passes."""
    expr = F.when(obj.isNull(), F.lit(MALFORMED))
    for reason, path, rule in checks:
        expr = expr.when(~_RULES[rule](obj, path), F.lit(reason))
    return expr


def get_string(obj: Column, path: str) -> Column:
    """String at `path`; numbers become their exact decimal text."""
    return F.try_variant_get(obj, path, "string")


def entity_texts(obj: Column, path: str) -> Column:
    """The `text` of each object in the array at `path`, in order."""
    return F.try_variant_get(obj, path, "array<struct<text:string>>").getField("text")


def entity_json(obj: Column, path: str) -> Column:
    """Each element of the array at `path` as compact JSON text."""
    return F.try_variant_get(obj, path, "array<string>")


def tag_text(element: Column) -> Column:
    """A hashtag list element: JSON text of an entity becomes its `text`."""
    entity = json_object(element)
    return F.when(entity.isNotNull(), F.try_variant_get(entity, "$.text", "string")).otherwise(element)
