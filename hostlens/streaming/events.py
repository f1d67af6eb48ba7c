"""Per-event streaming: normalise, flag and append alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens import catalog as C
from hostlens.operators import detect, features, normalize
from hostlens.functions.time import utc_date

ALERT_COLUMNS = ("event_time", "_host", "event_id", "_process", "_parent", "_cmd",
                 *C.FLAG_COLUMNS, "rule_score")


def detected_stream(raw_stream: DataFrame, mode: str = "column", keep=()) -> DataFrame:
    """Normalised, flagged and featured events of a raw stream (stateless, per row).

    Rows without a valid event time are dropped, as in batch. Use
    ``mode="row"`` when the stream's schema lists fields that some log
    types never fill.
    """
    return features.event_features(detect.detect_events(
        normalize.normalize_events(raw_stream, mode, keep)))


def alert_stream(raw_stream: DataFrame) -> DataFrame:
    """Every arriving event with at least one rule hit, in the alert record layout."""
    return detected_stream(raw_stream).where(F.col("is_alert")).select(*ALERT_COLUMNS)


def start_alert_sink(raw_stream: DataFrame, sink_path: str, checkpoint_path: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append alerts to a Parquet folder; the checkpoint makes restarts exactly-once."""
    return (alert_stream(raw_stream).writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def start_event_store(raw_stream: DataFrame, store_path: str, checkpoint_path: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep every detected event in a Parquet store partitioned by UTC day and window.

    The threat join reads a closed window's events back from here, pruned
    to the days of the windows it needs.
    """
    events = detected_stream(raw_stream).withColumn("day", utc_date(F.col("time_window")))
    return (events.writeStream.format("parquet").partitionBy("day")
            .option("path", store_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
