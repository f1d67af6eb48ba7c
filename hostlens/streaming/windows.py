"""Host-window features over a stream, closed by an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens import catalog as C
from hostlens.operators.windows import window_feature_aggregates


def window_feature_stream(detected: DataFrame, lateness: str = "10 minutes",
                          window: str = f"{C.WINDOW_SECONDS} seconds") -> DataFrame:
    """The 24 features per (host, window), each window emitted once in append mode.

    A window is emitted after the watermark (highest event time seen minus
    ``lateness``) passes its end; rows arriving behind the watermark are
    dropped; :func:`late_rows` counts them. Distinct counts keep per-window
    sets in the state store, which streaming allows.
    """
    grouped = (detected.withWatermark("event_time", lateness)
               .groupBy("_host", F.window("event_time", window).alias("w"))
               .agg(*window_feature_aggregates()))
    return grouped.select("_host", F.col("w.start").alias("time_window"), *C.MODEL_FEATURES)


def start_window_sink(windows: DataFrame, sink_path: str, checkpoint_path: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows to a Parquet folder (exactly once per window)."""
    return (windows.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


def late_rows(received: DataFrame, windows: DataFrame) -> int:
    """Valid events in ``received`` that no emitted window of their host counts.

    Right once all windows have closed. Spark's own figure counts rows after
    partial aggregation, so many late events of a window would pass for one.
    """
    counted = windows.agg(F.sum("total_events")).first()[0] or 0
    return received.count() - int(counted)
