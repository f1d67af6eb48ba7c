"""The five per-event features used by the window summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import count_char, floor_to_seconds, hour_of_day_utc


def event_features(events: DataFrame, window_seconds: int = C.WINDOW_SECONDS) -> DataFrame:
    """Add ``cmd_len``, ``proc_depth``, ``hour_of_day``, ``is_system_ctx``, ``time_window``.

    ``cmd_len`` counts code points (a missing command, ``UNKNOWN``, has 7);
    ``proc_depth`` counts backslashes; ``is_system_ctx`` is a case-sensitive
    prefix test; ``time_window`` is the start of the epoch-aligned half-open
    interval of ``window_seconds``. All in UTC.
    """
    ts = F.col("event_time")
    return events.withColumns({
        "cmd_len": F.coalesce(F.length("_cmd").cast("long"), F.lit(0).cast("long")),
        "proc_depth": count_char(F.col("_process"), "\\"),
        "hour_of_day": hour_of_day_utc(ts),
        "is_system_ctx": F.coalesce(
            F.col("_process").startswith(C.SYSTEM32_PREFIX), F.lit(False)).cast("long"),
        "time_window": floor_to_seconds(ts, window_seconds),
    })
