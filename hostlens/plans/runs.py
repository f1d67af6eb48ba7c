"""Whole runs: frozen-model scoring and the end-to-end analysis with its outputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators import reports, severity
from hostlens.operators.iforest import IsolationForestModel, fit_isolation_forest
from hostlens.operators.stats import exact_quantile
from hostlens.operators.windows import rule_evidence_columns
from hostlens.plans.analysis import EndpointAnalysis
from hostlens.session import materialize, small_side_hashed
from hostlens.sinks.exports import export_json_lines
from hostlens.sources import archives, snapshot


def train_and_store_model(windows: DataFrame, path: str, **params) -> IsolationForestModel:
    """Fit the forest on ``windows``, store it at ``path`` and return the stored model."""
    model = fit_isolation_forest(windows, C.MODEL_FEATURES, **params)
    model.save(windows.sparkSession, path)
    return IsolationForestModel.load(windows.sparkSession, path)


def score_with_stored_model(windows: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Score windows with a stored model and its frozen calibration.

    ``is_anomaly`` compares with the stored threshold; risk uses the stored
    score extremes and is clamped to [0, 10]; the rule evidence is the
    window's own. Scoring twice gives identical values.
    """
    scored = model.transform(windows, frozen=True)
    ev = rule_evidence_columns()
    total = ev["rule_score"] + F.col("anomaly_risk")
    return scored.select("_host", "time_window", "anomaly_score", "is_anomaly", "anomaly_risk",
                         total.alias("severity_score"), severity.severity_label(total).alias("severity"))


def frozen_model_scores(windows: DataFrame, cutoff: dt.datetime, model_path: str) -> DataFrame:
    """Train on windows before ``cutoff``, store the model, score later windows with it."""
    before = windows.where(F.col("time_window") < F.lit(cutoff))
    model = train_and_store_model(before, model_path)
    return score_with_stored_model(windows.where(F.col("time_window") >= F.lit(cutoff)), model)


def model_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The stored forest as a node table, with feature names and the calibration."""
    model = IsolationForestModel.load(spark, model_path)
    names = F.element_at(F.array(*(F.lit(f) for f in model.features)), F.col("feature") + 1)
    nodes = spark.read.parquet(f"{model_path}/nodes")
    return nodes.select(
        "tree_id", "node_id",
        F.when(F.col("feature") >= 0, names).alias("feature"), F.when(F.col("feature") >= 0, F.col("threshold")).alias("threshold"),
        F.when(F.col("left_child") >= 0, F.col("left_child")).alias("left_child"),
        F.when(F.col("right_child") >= 0, F.col("right_child")).alias("right_child"),
        F.when(F.col("feature") < 0, F.col("path")).alias("leaf_path_length"),
        F.lit(model.sample_size).alias("sample_size"),
        F.lit(model.score_threshold).cast("double").alias("score_threshold"),
        F.lit(model.score_min).cast("double").alias("score_min"),
        F.lit(model.score_max).cast("double").alias("score_max"),
    )


def run_endpoint_analysis(spark: SparkSession, events: DataFrame, archive_listing: DataFrame,
                          requests: DataFrame, out_dir: str) -> DataFrame:
    """One full run: snapshots, analysis, exports and report tables under ``out_dir``.

    Sources are the collected event table plus, for every snapshot name,
    the archive build in force after its refresh requests. Returns one row
    per written output: its name, path and row count.
    """
    report = materialize(archives.archive_ingest_report(archive_listing), "archive_report")
    plan = materialize(snapshot.refresh_plan(requests, report), "refresh_plan")
    data_schema = snapshot.write_snapshots(plan, archives.ingest_archives(archive_listing, all_fields=True),
                                           f"{out_dir}/snapshots")
    in_force = (plan.groupBy("snapshot").agg(F.max_by("build_id", F.struct("requested_at", "request_id")).alias("build"))
                .where(F.col("build").isNotNull()))
    snap_rows = (snapshot.read_snapshot_data(spark, f"{out_dir}/snapshots", data_schema)
                 .join(in_force, ["snapshot", "build"], "left_semi"))
    sources = events.unionByName(
        snap_rows.drop("snapshot", "build", "source_pos", "path", "line_no", "record"), allowMissingColumns=True)

    a = EndpointAnalysis(sources)
    outputs = {
        "scored_windows": (a.scored, ("time_window",)),
        "suspicious_windows": (a.suspicious, ("time_window",)),
        "threat_events": (a.threats, ("event_time",)),
    }
    written = []
    for name, (df, times) in outputs.items():
        path = f"{out_dir}/exports/{name}"
        with small_side_hashed(spark):
            export_json_lines(df, path, times, "gzip")
        written.append((name, path))
    tables = {
        "summary_kpis": reports.summary_kpis(a.scored),
        "threat_timeline": reports.threat_timeline(a.suspicious),
        "top_suspicious_hosts": reports.top_suspicious_hosts(a.suspicious),
        "event_id_distribution": reports.event_id_distribution(a.normalized),
        "rule_breakdown": reports.rule_breakdown(a.detected),
        "score_histogram": reports.score_histogram(a.scored),
        "feature_deviation": reports.feature_deviation(a.scored),
        "top_windows": reports.top_windows(a.scored, a.suspicious.count()),
        "top_threat_events": reports.top_threat_events(a.threats, a.detected, a.suspicious.count()),
        "refresh_outcomes": plan.select("request_id", "snapshot", "outcome", "snapshot_rows", "error"),
    }
    for name, df in tables.items():
        path = f"{out_dir}/reports/{name}"
        df.write.parquet(path)
        written.append((name, path))
    counts = [(name, path, spark.read.format("json" if "/exports/" in path else "parquet").load(path).count())
              for name, path in written]
    return spark.createDataFrame(counts, "output string, path string, rows bigint")


def analyze_archives(listing: DataFrame, out_dir: str, strict: bool = True, **settings) -> DataFrame:
    """Graded host windows of all records in the listed archives.

    The records are kept as JSON lines under ``out_dir`` and analysed from
    there, so that a later run can start from them. An archive that can't be
    read fails the run unless ``strict`` is off. ``settings`` are those of
    :class:`EndpointAnalysis`, such as ``contamination``.
    """
    archives.store_records(listing, f"{out_dir}/records", strict)
    return analyze_json_lines(listing.sparkSession, f"{out_dir}/records", **settings)


def analyze_json_lines(spark: SparkSession, path: str, **settings) -> DataFrame:
    """Graded host windows of logs stored as JSON lines."""
    raw = archives.read_json_lines(spark, path)
    return EndpointAnalysis(archives.drop_unfilled(raw), **settings).scored


def sensitivity(raw_events: DataFrame, contaminations: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2)) -> DataFrame:
    """What each contamination would flag, with and without strict signature checks.

    One forest per signature mode is fitted and scored once; its scores serve
    every contamination. Without windows the thresholds are null.
    """
    parts = []
    for strict in (False, True):
        scored = EndpointAnalysis(raw_events, strict_signature=strict).scored
        settings = []
        for share in contaminations:
            threshold = F.lit(exact_quantile(scored, "anomaly_score", share)).cast("double")
            anomalous, evidence = F.coalesce(F.col("anomaly_score") < threshold, F.lit(False)), F.col("rule_score") > 0
            settings.append(F.struct(
                F.lit(float(share)).alias("contamination"), F.lit(strict).alias("strict_signature"),
                threshold.alias("threshold"), F.count_if(anomalous).alias("anomalous_windows"),
                F.count_if(evidence).alias("evidence_windows"), F.count_if(anomalous | evidence).alias("suspicious_windows"),
                F.coalesce(F.sum(F.when(anomalous | evidence, F.col("total_events"))), F.lit(0)).cast("long").alias("threat_events")))
        parts.append(scored.agg(F.array(*settings).alias("s")).select(F.inline("s")))
    return parts[0].unionByName(parts[1])
