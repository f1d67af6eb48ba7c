"""Connections that a process makes soon after it touched LSASS: stolen credentials may be leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens import catalog as C
from hostlens.functions import contains_any


def lsass_connections(events: DataFrame, minutes: int = 10, late_minutes: int = 10) -> DataFrame:
    """Each LSASS access with every connection its process makes in the next ``minutes``.

    ``events`` carry the acting process's identity on every row, and may be a
    table or a stream. In a stream, rows count that are at most ``late_minutes``
    behind the latest event time; older ones may miss their partners. A row is
    forgotten once no partner can arrive on time any more.
    """
    # A second more, as a row that is exactly as late as allowed still counts.
    timed = events.withWatermark("event_time", f"{60 * late_minutes + 1} seconds")
    accesses = timed.where((F.col("event_id") == C.EID_PROCESS_ACCESS) & contains_any(F.col("target_image"), C.LSASS_NEEDLES)).select(
        F.col("process_guid").alias("guid"), "image", F.col("event_time").alias("access_time"))
    connections = timed.where(F.col("event_id") == C.EID_NETWORK_CONNECT).select(
        "process_guid", F.col("event_time").alias("connection_time"), "destination_ip", "destination_hostname", "destination_port")
    soon = F.expr(f"guid = process_guid and connection_time > access_time "
                  f"and connection_time <= access_time + interval {minutes} minutes")
    return accesses.join(connections, soon).select(
        "process_guid", "image", "access_time", "connection_time", "destination_ip", "destination_hostname", "destination_port")


def start_pair_sink(pairs: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append pairs to a Parquet folder, each exactly once across restarts."""
    return (pairs.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
