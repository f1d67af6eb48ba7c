"""Analyse log archives as they are published to a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens.plans.analysis import EndpointAnalysis
from hostlens.session import materialize, table_exists
from hostlens.sources.archives import parse_lines, to_table_columns
from hostlens.sources.zip_logs import register_zip_logs

# Fields and what stands in for them in archives where no record has them.
STAND_INS = {"image": "new_process_name", "parent_image": "parent_process_name", "hostname": "computer"}
ALERTS = "path string, _host string, events bigint, alerts bigint, first_event timestamp, last_event timestamp"
WRITES = "batch_id bigint, write string"


def archive_alerts(scanned: DataFrame) -> DataFrame:
    """Events and alerts per archive and host, each archive being a dataset of its own.

    ``scanned`` are archive and line rows as of format ``zip_logs``. It is read twice.
    """
    raw = to_table_columns(parse_lines(scanned.where("kind = 'line'")).where("_ok"))
    held = raw.groupBy("path").agg(*[F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in STAND_INS])
    raw = raw.join(held, "path").withColumns(
        {c: F.when(F.col(f"has_{c}"), F.col(c)).otherwise(F.col(other)) for c, other in STAND_INS.items()})
    return EndpointAnalysis(raw, keep=("path",)).detected.groupBy("path", "_host").agg(
        F.count("*").alias("events"), F.count_if("is_alert").alias("alerts"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def follow_archives(spark: SparkSession, folder: str, sink_path: str, checkpoint_path: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Take every new archive of ``folder`` once, and store the alerts of its hosts.

    Archives that can't be read are listed beside the alerts and don't stop the
    stream. Every attempt at a batch writes to a folder of its own, which is
    listed when it is complete; a batch that is listed isn't written again.
    """
    register_zip_logs(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not _writes(session, sink_path).where(F.col("batch_id") == batch_id).isEmpty():
            return
        scanned, name = materialize(batch, "followed_archives"), uuid.uuid4().hex
        archive_alerts(scanned).write.parquet(f"{sink_path}/alerts/write={name}")
        scanned.where("kind = 'archive' and status != 'ok'").select("path", "status").write.parquet(f"{sink_path}/unreadable/write={name}")
        session.createDataFrame([(batch_id, name)], WRITES).write.mode("append").parquet(f"{sink_path}/writes")

    return (spark.readStream.format("zip_logs").load(folder).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"availableNow": True})).start())


def _writes(spark: SparkSession, sink_path: str) -> DataFrame:
    path = f"{sink_path}/writes"
    return spark.read.schema(WRITES).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], WRITES)


def _read(spark: SparkSession, sink_path: str, kind: str, schema: str) -> DataFrame:
    writes = _writes(spark, sink_path)
    if writes.isEmpty():
        return spark.createDataFrame([], schema)
    found = spark.read.schema(f"{schema}, write string").parquet(f"{sink_path}/{kind}")
    return found.join(writes, "write", "left_semi").drop("write")


def read_archive_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """``path, _host, events, alerts, first_event, last_event`` of all archives taken so far."""
    return _read(spark, sink_path, "alerts", ALERTS)


def read_unreadable_archives(spark: SparkSession, sink_path: str) -> DataFrame:
    """``path, status`` of the archives that could not be read."""
    return _read(spark, sink_path, "unreadable", "path string, status string")
