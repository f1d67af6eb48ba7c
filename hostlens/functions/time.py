"""Event-time parsing and time arithmetic that never depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, time, optional fraction,
# optional zone 'Z' or +HH:MM / -HH:MM. Anything else is not a valid time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

_MICROS_PER_SECOND = 1_000_000


def event_time_is_valid(text: Column) -> Column:
    """Whether ``text`` has the shape of a valid event time (null for null)."""
    return text.cast("string").rlike(EVENT_TIME_PATTERN)


def parse_event_time(text: Column) -> Column:
    """Parse logged event-time text to a UTC timestamp; invalid text gives null.

    A missing zone means UTC, whatever the session time zone. Impossible
    dates and times (Feb 30, hour 24) are null too; extra fraction digits
    truncate to microseconds. Epoch digits are not accepted.
    """
    s = text.cast("string")
    # Once the shape is valid, the separator is character 11 and an offset
    # zone puts its sign six characters from the end.
    iso = F.overlay(s, F.lit("T"), 11, 1)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(s.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open interval of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hour_of_day_utc(ts: Column) -> Column:
    """Hour 0-23 of ``ts`` in UTC."""
    micros = F.unix_micros(ts)
    in_day = F.pmod(micros, F.lit(86_400 * _MICROS_PER_SECOND))
    hour_us = 3_600 * _MICROS_PER_SECOND
    return ((in_day - F.pmod(in_day, F.lit(hour_us))) / F.lit(hour_us)).cast("long")


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def utc_text(df_or_spark, ts: Column, pattern: str) -> Column:
    """Format ``ts`` as its UTC wall-clock text with a datetime ``pattern``.

    ``date_format`` renders in the session zone; when that is not UTC the
    instant is shifted first so the text still shows UTC.
    """
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone in _UTC_NAMES:
        return F.date_format(ts, pattern)
    return F.date_format(F.to_utc_timestamp(ts, zone), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(ts)
    day_us = 86_400 * _MICROS_PER_SECOND
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day_us))) / F.lit(day_us)).cast("int"))
