"""Report tables and exported files, against rows written by hand."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from hostlens.operators import reports, threats
from hostlens.sinks.exports import export_json_lines

NOON = dt.datetime(2024, 1, 1, 12)
LATER = NOON + dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up windows: anomalous, with rule evidence only, and plain ones.
    rows = [("a", NOON, -0.25, True, 0.0, 6.04, "High", "Behavioral deviation", 10),
            ("b", NOON, 0.125, False, 2.0, 3.0, "Medium", "Encoded", 4),
            ("b", LATER, 0.25, False, 1.0, 3.0, "Medium", "Encoded", 6),
            ("c", LATER, 0.5, False, 0.0, 0.0, "Low", "—", 0)]
    return spark.createDataFrame(rows, "_host string, time_window timestamp, anomaly_score double, is_anomaly boolean, "
                                       "rule_score double, severity_score double, severity string, top_reasons string, "
                                       "total_events long").coalesce(1)


def values(df):
    return [tuple(row) for row in df.collect()]


def test_suspicious_windows_have_a_flag_or_evidence(scored):
    found = threats.suspicious_windows(scored)
    assert set(values(found.select("_host", "time_window"))) == {("a", NOON), ("b", NOON), ("b", LATER)}
    assert values(reports.threat_timeline(found)) == [(NOON, 2), (LATER, 1)]
    assert values(reports.top_suspicious_hosts(found)) == [(1, "b", 2), (2, "a", 1)]
    assert values(reports.top_suspicious_hosts(found, k=1)) == [(1, "b", 2)]
    none = found.where("false")
    assert values(reports.threat_timeline(none)) == values(reports.top_suspicious_hosts(none)) == []


def test_top_windows(scored):
    first = (1, "2024-01-01 12:00", "a", "High", 6.0, -0.25, "Behavioral deviation")
    ranked = values(reports.top_windows(scored, 3))
    assert ranked[0] == first
    assert [(r[1], r[2]) for r in ranked[1:]] == [("2024-01-01 12:00", "b"), ("2024-01-01 12:05", "b")]
    plain = scored.where("_host = 'c'")
    assert values(reports.top_windows(plain, 0)) == [(1, "2024-01-01 12:05", "c", "Low", 0.0, 0.5, "—")]


def test_feature_deviation(scored):
    # Means over all windows are 5 events and a rule score of 0.75; the anomalous window has 10 and 0.
    assert values(reports.feature_deviation(scored, ["total_events", "rule_score"])) == [
        (1, "rule_score", 0.75), (2, "total_events", 5.0)]
    calm = scored.where("not is_anomaly")
    assert values(reports.feature_deviation(calm, ["total_events"])) == [(1, "total_events", None)]


def test_top_threat_events(spark):
    rows = [(NOON, "a", 1, "p" * 60, "q" * 45, 3, "High"), (LATER, "a", 3, "x", "y", 1, "High"), (NOON, "b", 3, "x", "y", 0, "Low")]
    events = spark.createDataFrame(rows, "event_time timestamp, _host string, event_id long, _process string, "
                                         "_parent string, rule_score int, severity string")
    assert values(reports.top_threat_events(events, events, 3)) == [
        (1, "2024-01-01 12:00:00", 1, "p" * 50, "q" * 40, 3, "high", "High"),
        (2, "2024-01-01 12:05:00", 3, "x", "y", 1, "medium", "High"),
        (3, "2024-01-01 12:00:00", 3, "x", "y", 0, "low", "Low")]
    assert {r[-1] for r in values(reports.top_threat_events(events.where("false"), events, 0))} == {"—"}


def test_exported_lines_hold_milliseconds_and_nulls(spark, tmp_path):
    rows = spark.createDataFrame([("a", dt.datetime(1970, 1, 1, 0, 0, 1, 500_000), None)],
                                 "_host string, event_time timestamp, hashes string")
    export_json_lines(rows, str(tmp_path / "out"), ("event_time",))
    lines = "".join(p.read_text() for p in Path(tmp_path, "out").glob("part-*")).splitlines()
    assert [json.loads(line) for line in lines] == [{"_host": "a", "event_time": 1500, "hashes": None}]


def test_histogram_rows_lie_within_their_edges(spark):
    # Made-up scores, many of them exactly on the edges that the result states.
    scores = [-0.7 + 0.4 * k / 30 for k in range(31)] + [-0.7 + 0.1 * k / 3 for k in range(12)]
    rows = [(s, False) for s in scores] + [(-0.9, True)] * 3
    frame = spark.createDataFrame(rows, "anomaly_score double, is_anomaly boolean")
    for lower in [r["lower"] for r in reports.score_histogram(frame).collect()]:
        rows.append((lower, False))
    bins = reports.score_histogram(spark.createDataFrame(rows, frame.schema)).collect()
    for label, anomalous in (("normal", False), ("anomaly", True)):
        values = [s for s, a in rows if a == anomalous]
        own = [b for b in bins if b["class"] == label]
        assert sum(b["count"] for b in own) == len(values)
        for b in own:
            last = b["upper"] == max(values)
            assert b["count"] == sum(b["lower"] <= v < b["upper"] or last and v == b["upper"] for v in values)
