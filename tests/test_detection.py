"""Normalisation, rules, event features and window verdicts on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators import detect, features, normalize, severity, windows

RAW_SCHEMA = (
    "event_time string, event_id bigint, hostname string, computer string, user_name string, "
    "image string, new_process_name string, parent_image string, command_line string, "
    "image_loaded string, target_image string, target_filename string, signed string, "
    "signature_status string, hashes string"
)
BENIGN = dict(event_time="2024-01-01T00:00:00Z", event_id=3, hostname="ws1", computer=None,
              user_name="u", image="app.exe", new_process_name=None, parent_image="init.exe",
              command_line="app", image_loaded=None, target_image=None, target_filename=None,
              signed="true", signature_status="Valid", hashes=None)
FIELDS = [f.split()[0] for f in RAW_SCHEMA.split(", ")]


def rows_df(spark, overrides):
    rows = [tuple({**BENIGN, **o}.get(f) for f in FIELDS) for o in overrides]
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Rule edge cases: override of the benign row -> flags that must be true.
RULE_CASES = [
    ({}, set()),
    ({"image": "C:\\X\\PowerShell_ISE.exe"}, {"f_powershell"}),
    ({"image": "pwsh.exe"}, set()),
    ({"command_line": "x -EncodedCommand QQ=="}, {"f_encoded_cmd"}),
    ({"command_line": "Out-File -Encoding utf8"}, {"f_encoded_cmd"}),
    ({"command_line": "powershell -e QQ=="}, set()),
    ({"parent_image": "EXCEL.EXE", "image": "powershell.exe"}, {"f_powershell", "f_office_spawn"}),
    ({"parent_image": "OUTLOOK.EXE", "image": "cscript.exe"}, {"f_office_spawn"}),
    ({"parent_image": "POWERPNT.EXE", "image": "cmd.exe"}, set()),
    ({"image": "C:\\Cobalt\\viewer.exe"}, {"f_hack_tool"}),
    ({"command_line": "rubeus.exe"}, set()),
    ({"command_line": "WHOAMI /ALL"}, {"f_attack_sig"}),
    ({"command_line": "net user u1 /add"}, set()),
    ({"event_id": 1}, set()),
    ({"event_id": 1, "signed": "False"}, {"f_unsigned"}),
    ({"event_id": 1, "signed": None, "signature_status": None}, {"f_unsigned"}),
    ({"event_id": 1, "signature_status": "Expired"}, {"f_unsigned"}),
    ({"event_id": 1, "signature_status": "Invalid"}, set()),
    ({"event_id": 7, "signed": "false"}, set()),
    ({"event_id": 7, "image_loaded": "C:\\Users\\u\\appdata\\a.dll"}, {"f_suspicious_dll"}),
    ({"event_id": 7, "image_loaded": "C:/Temp/a.dll"}, set()),
    ({"event_id": 10, "target_image": "LSASS.exe"}, {"f_lsass_access"}),
    ({"event_id": 8, "target_image": "lsass.exe"}, set()),
    ({"event_id": None, "target_image": "lsass.exe"}, set()),
    ({"event_id": 11, "target_filename": "C:\\Windows\\Temp\\a"}, {"f_temp_write"}),
    ({"event_id": 11, "target_filename": "C:\\Templates\\a"}, set()),
    ({"image": None, "parent_image": None, "command_line": None}, set()),
    ({"command_line": "x" * 100}, set()),
    ({"command_line": "x" * 101}, {"f_long_cmd"}),
]


def test_rule_cases(spark):
    raw = rows_df(spark, [o for o, _ in RULE_CASES])
    out = detect.detect_events(normalize.normalize_events(raw)).collect()
    assert len(out) == len(RULE_CASES)
    for row, (override, expected) in zip(out, RULE_CASES):
        fired = {f for f in C.FLAG_COLUMNS if row[f]}
        assert all(row[f] is not None for f in C.FLAG_COLUMNS)
        assert fired == expected, override
        assert row["rule_score"] == len(expected)
        assert row["is_alert"] == bool(expected)


def test_time_formats_and_features(spark):
    raw = rows_df(spark, [
        {"event_time": "2024-01-01T00:04:59.999Z", "event_id": 1, "image": "C:\\Windows\\System32\\cmd.exe",
         "parent_image": "C:\\Office\\WINWORD.EXE", "command_line": "cmd /c whoami /all"},
        {"event_time": "2024-01-01 00:05:00.000"},
        {"event_time": "2024-01-01T07:05:00+07:00"},
        {"event_time": "1704067200"},
        {"event_time": "junk"},
        {"event_time": ""},
        {"event_time": None},
        {"event_time": "2024-02-30T00:00:00Z"},
        {"event_time": "2024-01-01T00:00:00Z trailing"},
    ])
    out = features.event_features(detect.detect_events(normalize.normalize_events(raw))).collect()
    assert [r["event_time"] for r in out] == [
        dt.datetime(2024, 1, 1, 0, 4, 59, 999000), dt.datetime(2024, 1, 1, 0, 5),
        dt.datetime(2024, 1, 1, 0, 5)]
    first = out[0]
    assert first["f_office_spawn"] and first["f_attack_sig"] and first["rule_score"] == 2
    assert (first["cmd_len"], first["proc_depth"], first["hour_of_day"], first["is_system_ctx"]) == (18, 3, 0, 1)
    assert first["time_window"] == dt.datetime(2024, 1, 1, 0, 0)
    assert out[1]["time_window"] == dt.datetime(2024, 1, 1, 0, 5)


def test_column_level_aliases(spark):
    # Image exists as a column, so a row with only new_process_name gets UNKNOWN;
    # row mode takes the alias per row instead.
    raw = rows_df(spark, [{"image": None, "new_process_name": "C:\\Tools\\PsExec.exe"}])
    col_mode = normalize.normalize_events(raw).first()
    row_mode = normalize.normalize_events(raw, mode="row").first()
    assert col_mode["_process"] == "UNKNOWN"
    assert row_mode["_process"] == "C:\\Tools\\PsExec.exe"
    without_image = normalize.normalize_events(raw.drop("image")).first()
    assert without_image["_process"] == "C:\\Tools\\PsExec.exe"


def test_absent_columns_default(spark):
    raw = rows_df(spark, [{}]).drop("command_line", "user_name", "event_id")
    out = detect.detect_events(normalize.normalize_events(raw))
    feats = features.event_features(out)
    win = windows.host_window_features(feats).first()
    row = feats.first()
    assert row["_cmd"] == "UNKNOWN" and row["_user"] == "UNKNOWN" and row["cmd_len"] == 7
    assert win["proc_create_count"] == 0 and win["total_events"] == 1


def test_window_edges_and_empty_windows(spark):
    raw = rows_df(spark, [{"event_time": "2024-01-01T00:04:59.999Z"}, {"event_time": "2024-01-01T00:05:00Z"},
                          {"event_time": "2024-01-01T00:20:00Z"}])
    feats = features.event_features(detect.detect_events(normalize.normalize_events(raw)))
    wins = windows.host_window_features(feats).orderBy("time_window").collect()
    assert [w["time_window"].minute for w in wins] == [0, 5, 20]
    assert all(w[c] is not None for w in wins for c in C.MODEL_FEATURES)


def _scored(spark, rows):
    cols = ", ".join(f"{c} bigint" for c in C.COUNT_COLUMNS)
    schema = f"_host string, {cols}, anomaly_score double, is_anomaly boolean, anomaly_risk double"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("score, label", [(5.999, "Low"), (6.0, "Medium"), (11.999, "Medium"), (12.0, "High")])
def test_severity_bands(spark, score, label):
    zeros = (0,) * len(C.COUNT_COLUMNS)
    out = severity.grade_windows(_scored(spark, [("h", *zeros, -0.5, False, score)])).first()
    assert out["severity"] == label and out["severity_score"] == pytest.approx(score)


def test_reasons(spark):
    n = len(C.COUNT_COLUMNS)
    rows = [("all", *(1,) * n, -0.5, False, 0.0), ("none_anomalous", *(0,) * n, -0.7, True, 10.0),
            ("none_normal", *(0,) * n, -0.4, False, 0.0)]
    out = {r["_host"]: r for r in severity.grade_windows(_scored(spark, rows)).collect()}
    assert out["all"]["top_reasons"] == "Encoded PowerShell, LSASS Access, Hack Tool, Attack Signature"
    # LSASS twice, PowerShell half, long commands not at all.
    assert out["all"]["rule_score"] == pytest.approx(1 + 2 + 1 + 1 + 1 + 1 + 1 + 1 + 0.5)
    assert out["none_anomalous"]["top_reasons"] == "Behavioral deviation"
    assert out["none_normal"]["top_reasons"] == "\u2014"


def test_flags_evaluate_without_python(spark):
    raw = rows_df(spark, [{}])
    plan = detect.detect_events(normalize.normalize_events(raw))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _events(spark, rows):
    schema = ("_host string, _process string, t string, event_id long, _cmd string, _parent string, "
              "f_lsass_access boolean, is_alert boolean, rule_score long")
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "cast(t as timestamp) as event_time").drop("t")


def test_lsass_context_ties_and_same_time(spark):
    from hostlens.operators import hunting
    rows = [
        ("h", "p.exe", "2024-01-01 10:00:00", 1, "b-cmd", "z", False, False, 0),
        ("h", "p.exe", "2024-01-01 10:00:00", 1, "a-cmd", "y", False, False, 0),
        ("h", "p.exe", "2024-01-01 10:00:00", 10, "x", "x", True, True, 2),   # same time: creation counts
        ("h", "p.exe", "2024-01-01 12:30:00", 10, "x", "x", True, True, 2),   # found in an earlier hour
        ("h", "q.exe", "2024-01-01 12:30:00", 10, "x", "x", True, True, 2),   # no creation at all
        ("h", "p.exe", "2024-01-01 13:00:00", 1, "later", "w", False, False, 0),
    ]
    got = sorted((r["event_time"].hour, r["event_time"].minute, r["_process"], r["creator_cmd"], r["creator_parent"])
                 for r in hunting.lsass_access_context(_events(spark, rows)).collect())
    assert got == [(10, 0, "p.exe", "a-cmd", "y"), (12, 30, "p.exe", "a-cmd", "y"), (12, 30, "q.exe", None, None)]


def test_sessions_split_only_after_more_than_fifteen_minutes(spark):
    from hostlens.operators import hunting
    times = ["2024-01-01 00:00:00", "2024-01-01 00:15:00", "2024-01-01 00:30:00.001",
             "2024-01-01 00:44:59", "2024-01-01 02:00:00"]
    rows = [("h", "p", t, 3, "c", "p", False, i == 1, i) for i, t in enumerate(times)]
    out = sorted((r["session_start"].strftime("%H:%M:%S.%f"), r["events"], r["alerts"], r["max_rule_score"])
                 for r in hunting.host_activity_sessions(_events(spark, rows)).collect())
    assert out == [("00:00:00.000000", 2, 1, 1), ("00:30:00.001000", 2, 0, 3), ("02:00:00.000000", 1, 0, 4)]


def test_rare_images_and_new_images_on_built_rows(spark):
    from hostlens.operators import hunting
    rows = [
        {"event_time": "2024-01-01T00:00:00Z", "hostname": "b", "image": "rare.exe"},
        {"event_time": "2024-01-01T00:00:00Z", "hostname": "a", "image": "rare.exe"},
        {"event_time": "2024-01-01T00:00:00Z", "hostname": "a", "image": "common.exe"},
        {"event_time": "2024-01-01T00:00:00Z", "hostname": "b", "image": "common.exe"},
        {"event_time": "2024-01-01T00:00:00Z", "hostname": "c", "image": "common.exe"},
        {"event_time": "2024-01-02T05:00:00Z", "hostname": "c", "image": "rare.exe"},
        {"event_time": "2024-01-02T06:00:00Z", "hostname": "c", "image": "rare.exe"},
        {"event_time": "2024-01-02T06:00:00Z", "hostname": "a", "image": "common.exe"},
        {"event_time": "2024-01-02T07:00:00Z", "hostname": "a", "image": None},
    ]
    norm = normalize.normalize_events(rows_df(spark, rows))
    rare = {r["_process"]: (r["hosts"], r["events"], r["host_list"])
            for r in hunting.rare_process_images(norm).collect()}
    assert rare == {}  # rare.exe is on a, b and c
    rare2 = {r["_process"]: (r["hosts"], r["events"], r["host_list"])
             for r in hunting.rare_process_images(norm.where("_host != 'c'")).collect()}
    # Without host c both images are on a and b only.
    assert rare2 == {"rare.exe": (2, 2, ["a", "b"]), "common.exe": (2, 3, ["a", "b"])}
    new = {(r["_host"], r["_process"]): (r["first_seen"].hour, r["events"])
           for r in hunting.new_process_images(norm).collect()}
    assert new == {("c", "rare.exe"): (5, 2), ("a", "UNKNOWN"): (7, 1)}


def test_sliding_windows_across_the_edge_of_an_hour(spark):
    # Made-up events a few seconds apart around a full hour, two of them by one process.
    seconds = {3541: "a", 3595: "a", 3600: "b", 3652: "c"}
    frame = spark.createDataFrame([("h", s, p) for s, p in seconds.items()], "_host string, s long, _process string").select(
        "_host", "_process", F.timestamp_seconds("s").alias("event_time"), F.lit(True).alias("is_alert"), F.lit(False).alias("f_lsass_access"))
    sliding = windows.sliding_window_features(frame)
    got = {(r[0], r[1], r[2]) for r in sliding.select(
        F.unix_seconds("window_start"), "total_events", "unique_processes").collect()}
    inside = {start: [p for s, p in seconds.items() if start <= s < start + 60] for start in range(3480, 3660, 10)}
    assert got == {(start, len(found), len(set(found))) for start, found in inside.items() if found}
    assert sliding.count() == len(got)


def test_sliding_windows_are_not_regrouped(spark):
    # Made-up events: one repeated, one without a host, one without a process, one without a time.
    rows = [("h", 5, "a"), ("h", 5, "a"), ("h", 62, None), (None, 5, "a"), ("h", None, "b")]
    frame = spark.createDataFrame(rows, "_host string, s long, _process string").select(
        "_host", "_process", F.timestamp_seconds("s").alias("event_time"), (F.col("s") == 5).alias("is_alert"), F.lit(True).alias("f_lsass_access"))
    sliding = windows.sliding_window_features(frame)
    got = {tuple(r) for r in sliding.withColumn("window_start", F.unix_seconds("window_start")).collect()}
    early, late = range(-50, 10, 10), range(10, 70, 10)
    assert got == {("h", start, 2, 2, 1, 2) for start in early} | {("h", start, 1, 0, 0, 1) for start in late} | {
        (None, start, 1, 1, 1, 1) for start in early}
    # Grouping copies of each bucket by window would hold six times as many rows in a task.
    assert sliding._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
