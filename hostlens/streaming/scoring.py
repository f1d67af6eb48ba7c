"""Scoring closed streaming windows and mapping verdicts back to stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens.functions.time import utc_date
from hostlens.operators import severity, threats
from hostlens.operators.iforest import IsolationForestModel
from hostlens.session import small_side_hashed, table_exists


def scored_window_stream(windows: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Closed windows scored by a stored model with its frozen calibration, graded and explained.

    Risk uses the stored score extremes and is clamped to [0, 10], so a
    window's verdict never depends on which other windows close with it.
    """
    return severity.grade_windows(model.transform(windows, frozen=True)).select(
        *severity.SCORED_WINDOW_COLUMNS)


def start_scored_sink(scored: DataFrame, sink_path: str, checkpoint_path: str,
                      trigger: dict | None = None) -> StreamingQuery:
    return (scored.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


def threat_batch_writer(spark: SparkSession, event_store: str, sink_path: str):
    """A ``foreachBatch`` function joining each batch of closed windows to stored events.

    Each micro-batch writes to its own ``batch=<id>`` folder: a batch that
    is replayed after a restart finds its output complete and writes
    nothing, and an attempt that failed half way is replaced by the retry,
    so no record is written twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/batch={batch_id}"
        if table_exists(spark, target):
            return  # this batch was already written before a restart
        suspicious = threats.suspicious_windows(batch).persist()
        start = F.unix_micros("time_window")
        span = suspicious.agg(F.collect_set(utc_date(F.col("time_window"))).alias("days"),
                              F.min(start).alias("first"), F.max(start).alias("last")).first()
        if span["days"]:
            # Windows close in order of time, so a batch needs the events of a short span.
            first, last = (F.timestamp_micros(F.lit(span[end])) for end in ("first", "last"))
            events = (spark.read.parquet(event_store).where(F.col("day").isin(span["days"]))
                      .where(F.col("time_window").between(first, last)).drop("day"))
            # Only a leftover of a failed attempt at this same batch can be here.
            with small_side_hashed(spark):
                threats.threat_events(events, suspicious).write.mode("overwrite").parquet(target)
        suspicious.unpersist()

    return write


def start_threat_sink(scored: DataFrame, event_store: str, sink_path: str, checkpoint_path: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append threat records for every suspicious window as it closes."""
    writer = threat_batch_writer(scored.sparkSession, event_store, sink_path)
    return (scored.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())
