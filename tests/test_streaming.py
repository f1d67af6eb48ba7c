"""Structured Streaming operators on a small landing folder built by the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hostlens.functions.time import utc_date
from hostlens.session import setting
from hostlens.streaming import events as SE
from hostlens.streaming import notifications as SN
from hostlens.streaming import scoring as SS
from hostlens.streaming import windows as SW

SCHEMA = ("event_time string, received_at timestamp, event_id long, hostname string, image string, "
          "command_line string, target_image string, event_record_id long")


def land(spark, folder, k, rows):
    path = os.path.join(folder, f"k{k:03d}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + k
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "k*"))


def row(t, host="h", cmd="x", eid=3, rid=0, target=None):
    return (t, dt.datetime(2024, 1, 1), eid, host, "C:\\a.exe", cmd, target, rid)


def test_watermark_windows_and_late_rows(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, landing, 0, [row("2024-01-01T00:01:00Z"), row("2024-01-01T00:02:00Z")])
    land(spark, landing, 1, [row("2024-01-01T00:20:00Z")])
    # Out of order but within 10 minutes of the highest time seen: counted.
    land(spark, landing, 2, [row("2024-01-01T00:16:00Z")])
    land(spark, landing, 3, [row("2024-01-01T00:40:00Z")])
    # Far behind the watermark (00:30 by now): dropped.
    land(spark, landing, 4, [row("2024-01-01T00:03:00Z", rid=k) for k in range(20)])
    # Made-up marker far in the future so every real window closes.
    land(spark, landing, 5, [row("2030-01-01T00:00:00Z", host="marker")])
    windows = SW.window_feature_stream(SE.detected_stream(stream(spark, landing)))
    query = SW.start_window_sink(windows, out + "/sink", out + "/cp")
    query.awaitTermination()
    got = {(r["time_window"].minute, r["total_events"])
           for r in spark.read.parquet(out + "/sink").where("_host = 'h'").collect()}
    assert got == {(0, 2), (15, 1), (20, 1), (40, 1)}
    received = SE.detected_stream(spark.read.schema(stream(spark, landing).schema).parquet(landing + "/*"))
    assert SW.late_rows(received.where("_host = 'h'"), spark.read.parquet(out + "/sink").where("_host = 'h'")) == 20


def test_alert_sink_restarts_without_duplicates(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    enc = "powershell -enc QQ=="
    land(spark, landing, 0, [row("2024-01-01T00:01:00Z", cmd=enc, rid=1), row("2024-01-01T00:01:00Z", rid=2)])
    SE.start_alert_sink(stream(spark, landing), out + "/sink", out + "/cp").awaitTermination()
    land(spark, landing, 1, [row("2024-01-01T00:02:00Z", cmd=enc, rid=3), row("junk", cmd=enc, rid=4)])
    SE.start_alert_sink(stream(spark, landing), out + "/sink", out + "/cp").awaitTermination()
    SE.start_alert_sink(stream(spark, landing), out + "/sink", out + "/cp").awaitTermination()
    alerts = spark.read.parquet(out + "/sink")
    assert alerts.count() == 2
    assert alerts.where(F.col("f_encoded_cmd")).count() == 2


def test_alerts_are_selected_without_adding_up_the_rules(spark):
    events = SE.detected_stream(spark.createDataFrame([row("2024-01-01T00:01:00Z"), row("2024-01-01T00:01:00Z", cmd="x -enc QQ==")], SCHEMA))
    assert events.where(F.col("is_alert") != (F.col("rule_score") > 0)).count() == 0
    plan = events.where("is_alert").select("_host")._jdf.queryExecution().optimizedPlan().toString()
    assert "mimikatz" in plan and "as bigint) + " not in plan


def test_notification_state_has_a_partition_per_core(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, landing, 0, [row("2024-01-01T00:01:00Z", cmd="x -enc QQ==")])
    cores = spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", str(cores + 3)):
        query = SN.start_notification_sink(SN.notification_stream(stream(spark, landing)), out + "/sink", out + "/cp")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == cores


def test_notifications_hold_back_repeats_for_an_hour(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    start = dt.datetime(2024, 1, 1)
    minutes = [[0, 10, 10, 59], [60, 60, 100], [119, 120, 500]]
    for k, batch in enumerate(minutes):
        # Made-up encoded commands, so that the rule hits.
        hits = [("2024-01-01T00:00:00Z", start + dt.timedelta(minutes=m), 1, "h", "C:\\a.exe", "x -enc QQ==", None, 0)
                for m in reversed(batch)]
        land(spark, landing, k, hits)
        SN.start_notification_sink(SN.notification_stream(stream(spark, landing)), out + "/sink", out + "/cp").awaitTermination()
    sent = spark.read.parquet(out + "/sink").where("rule = 'f_encoded_cmd'").collect()
    assert sorted(((r["notified_at"] - start).total_seconds() / 60, r["held_back"]) for r in sent) == [
        (0, 0), (60, 3), (120, 3), (500, 0)]


def test_threat_batches_join_only_events_of_their_time(spark, tmp_path, monkeypatch):
    store, sink = str(tmp_path / "events"), str(tmp_path / "sink")
    raw = spark.createDataFrame([row(f"2024-01-01T{h:02d}:{m:02d}:30Z", rid=h) for h in range(24) for m in (0, 1, 7)], SCHEMA)
    events = SE.detected_stream(raw)
    events.withColumn("day", utc_date(F.col("time_window"))).write.partitionBy("day").parquet(store)
    windows = events.select("_host", "time_window").distinct().where(F.hour("time_window").isin(5, 6)).select(
        "*", (F.minute("time_window") == 0).alias("is_anomaly"), F.lit(0.0).alias("rule_score"), F.lit("High").alias("severity"),
        F.lit(7.0).alias("severity_score"), F.lit(-0.6).alias("anomaly_score"), F.lit("made up").alias("top_reasons"))
    joined, join = [], SS.threats.threat_events

    def counted(of, suspicious):
        joined.append(of.count())
        return join(of, suspicious)

    monkeypatch.setattr(SS.threats, "threat_events", counted)
    SS.threat_batch_writer(spark, store, sink)(windows, 0)
    found = sorted((r["event_time"].hour, r["event_time"].minute) for r in spark.read.parquet(sink).collect())
    assert found == [(5, 0), (5, 1), (6, 0), (6, 1)]
    # The events of 05:00 to 06:05, not of the whole day.
    assert joined == [5]
