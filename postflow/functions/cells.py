"""Conversions between post fields and the text cells of the keyed table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.json import tag_text

TAG_SEPARATOR = ", "


def join_tags(tags: Column) -> Column:
    """Hashtags as one cell value; an empty list gives the empty string."""
    return F.coalesce(F.array_join(tags, TAG_SEPARATOR, "null"), F.lit(""))


def split_tags(cell: Column) -> Column:
    """Hashtags back from a cell; "" or an absent cell gives []."""
    parts = F.split(cell, TAG_SEPARATOR)
    return F.when((cell.isNull()) | (cell == F.lit("")), F.array().cast("array<string>"))\
        .otherwise(F.transform(parts, tag_text))


def flag_text(flag: Column) -> Column:
    return F.when(flag, F.lit("true")).otherwise(F.lit("false"))


def utf8_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def decode_utf8(value: Column) -> Column:
    """Cell bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))
