"""Event-time helpers.  Times are epoch milliseconds in strings; every
bucket is computed on the epoch number so results are in UTC whatever the
session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
#: First and last millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms(ts_text: Column) -> Column:
    """Epoch milliseconds from a numeric string; NULL when it is not one or lies outside the years 1 to 9999."""
    ms = ts_text.try_cast("bigint")
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)
