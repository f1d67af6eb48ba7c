"""Stored models, frozen scoring and the end-to-end run on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostlens.operators import detect, normalize
from hostlens.plans import analysis, queries
from hostlens.session import setting
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


def test_frozen_model_scores_are_stable_and_clamped(spark, folder):
    first = queries.score_new_windows_frozen_model(spark, folder).toPandas()
    second = queries.score_new_windows_frozen_model(spark, folder).toPandas()
    assert_same_rows(first, second)
    assert first["anomaly_risk"].between(0, 10).all()
    windows = queries.host_window_features(spark, folder)
    later = windows.where(F.col("time_window") >= F.lit(queries.FROZEN_MODEL_CUTOFF)).count()
    assert len(first) == later
    assert set(first["severity"]) <= {"Low", "Medium", "High"}


def test_stored_forest_table(spark, folder):
    nodes = queries.iforest_model(spark, folder).toPandas()
    assert nodes["tree_id"].nunique() == 200
    leaves = nodes[nodes["feature"].isna()]
    inner = nodes[nodes["feature"].notna()]
    assert leaves["leaf_path_length"].notna().all() and inner["left_child"].notna().all()
    assert nodes["score_min"].iloc[0] <= nodes["score_threshold"].iloc[0] <= nodes["score_max"].iloc[0]


def test_end_to_end_run(spark, folder):
    outputs = {r["output"]: r["rows"] for r in queries.endpoint_analysis_run(spark, folder).collect()}
    assert {"scored_windows", "suspicious_windows", "threat_events", "summary_kpis",
            "top_windows", "refresh_outcomes"} <= set(outputs)
    assert outputs["summary_kpis"] == 1 and outputs["top_windows"] <= 15


def test_threat_rows_equal_suspicious_window_totals(spark, folder):
    scored = queries.score_windows(spark, folder)
    total = scored.where(F.col("is_anomaly") | (F.col("rule_score") > 0)).agg(F.sum("total_events")).first()[0]
    assert queries.threat_events(spark, folder).count() == total
    kpis = queries.summary_kpis(spark, folder).first()
    assert kpis["threat_events"] == total
    assert kpis["anomalous_windows"] <= 0.05 * kpis["windows"] + 2


def test_tasks_that_build_windows_and_join_threats_read_little(spark, tmp_path, monkeypatch):
    events = spark.range(0, 16, 1, 16).selectExpr("'2024-01-01T00:00:00Z' as event_time", "concat('host', id) as hostname")
    events.write.parquet(f"{tmp_path}/endpoint_events.parquet")

    def scan_tasks() -> int:
        return queries.normalize_events(spark, str(tmp_path)).rdd.getNumPartitions()

    seen, materialize, export = {}, analysis.materialize, queries.X.export_csv
    monkeypatch.setattr(analysis, "materialize", lambda df, name: (seen.update({name: scan_tasks()}), materialize(df, name))[1])
    monkeypatch.setattr(queries.X, "export_csv", lambda *args: (seen.update(export=scan_tasks()), export(*args))[1])
    # Opening a file counts as reading 4 MB, so sixteen small ones make 64 MB.
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        assert scan_tasks() == 1
        queries.export_alerts_csv(spark, str(tmp_path))
    assert seen["host_windows"] == seen["export"] == 4


def test_strict_signature_mode(spark):
    df = spark.createDataFrame(
        [(1, None, None), (1, "False", "Valid"), (1, "true", "Expired"), (1, "true", "Invalid")],
        "event_id long, signed string, signature_status string")
    df = df.selectExpr("'2024-01-01T00:00:00Z' as event_time", "*")
    loose = [r["f_unsigned"] for r in detect.detect_events(normalize.normalize_events(df)).collect()]
    strict = [r["f_unsigned"] for r in detect.detect_events(normalize.normalize_events(df), True).collect()]
    assert loose == [True, True, True, False]
    assert strict == [False, True, True, True]
