"""Column expressions shared by the operators (all JVM-side built-ins)."""

from hostlens.functions.columns import first_present
from hostlens.functions.text import canonical_host, contains_any, count_char, last_chars
from hostlens.functions.time import (
    event_time_is_valid,
    floor_to_seconds,
    hour_of_day_utc,
    parse_event_time,
    utc_date,
    utc_text,
)

__all__ = [
    "canonical_host",
    "contains_any",
    "count_char",
    "event_time_is_valid",
    "first_present",
    "floor_to_seconds",
    "hour_of_day_utc",
    "last_chars",
    "parse_event_time",
    "utc_date",
    "utc_text",
]
