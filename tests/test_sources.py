"""Archives, snapshot refresh and exports on inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from hostlens.__main__ import main
from hostlens.plans import queries, runs
from hostlens.sinks import exports
from hostlens.sinks.window_store import HostWindowStore
from hostlens.operators import quality as Q
from hostlens.operators import windows as W
from hostlens.plans.analysis import EndpointAnalysis
from tests.conftest import assert_same_rows, data_root


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


# Made-up log lines for the tests, in the log's own field names.
GOOD = [
    {"@timestamp": "2024-01-01T00:00:01Z", "EventID": 1, "Hostname": "ws1", "Image": "C:\\a.exe",
     "ProcessId": 5, "Signed": False},
    {"@timestamp": "2024-01-01T00:00:02Z", "EventID": "10", "Hostname": "ws1", "TargetImage": "lsass.exe",
     "ProcessID": 7, "User": "caf\u00e9"},
]
LINES = "\n".join(json.dumps(r, ensure_ascii=i == 0) for i, r in enumerate(GOOD)) + '\n\n{"EventID": 1, "Ima\n[1, 2]\n'


@pytest.fixture(scope="module")
def listing(spark):
    good = zip_bytes({"events.json": LINES, "extra/notes.json": "not events"})
    truncated = good[: len(good) // 2]
    rows = [("file:///a.zip", good), ("file:///empty.zip", zip_bytes({})),
            ("file:///bad.zip", truncated), ("file:///text.zip", b"plain text")]
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), len(c), c) for p, c in rows],
                                 "path string, modificationTime timestamp, length long, content binary")


def simulate(requests, report):
    """Refresh outcomes decided one request at a time, for comparison."""
    ok = {p: s == "ok" for p, s, _ in report}
    lines = {p: n for p, _, n in report}
    state, out = {}, {}
    for rid, snap, at, uris, force in sorted(requests, key=lambda r: (r[2], r[0])):
        stored = state.get(snap)
        if not force and stored is not None and list(uris) == stored:
            outcome = "hit"
        elif not all(ok.get(u, False) for u in uris):
            outcome = "failed"
        else:
            outcome = "rebuild"
            state[snap] = list(uris)
        cur = state.get(snap)
        out[rid] = (outcome, None if cur is None else sum(lines[u] for u in cur))
    return out


def test_csv_round_trip(spark, tmp_path):
    # Made-up values with delimiters, quotes, line breaks and trailing blanks.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 1, 250000), "a,b", 'say "hi"', "two\nlines", "pad  ", True, None)],
        "event_time timestamp, a string, b string, c string, d string, e boolean, f string")
    path = str(tmp_path / "csv")
    exports.export_csv(df, path)
    back = exports.read_csv_text(spark, path, df.columns).first()
    assert back["event_time"] == "2024-01-01T00:00:01.250Z"
    assert (back["a"], back["b"], back["c"], back["d"], back["e"], back["f"]) == (
        "a,b", 'say "hi"', "two\nlines", "pad  ", "true", None)


def test_window_store_is_idempotent_and_matches_batch(spark, tmp_path):
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "endpoint_events.parquet"))
    cut = raw.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    early = raw.where(F.unix_micros("received_at") <= cut)
    late = raw.where(F.unix_micros("received_at") > cut)
    store = HostWindowStore(spark, str(tmp_path / "windows"))
    store.apply_batch(early, 0)
    store.apply_batch(late, 1)
    once = store.current().toPandas()
    store.apply_batch(late, 1)
    twice = store.current().toPandas()
    expected = W.host_window_features(EndpointAnalysis(raw).detected).toPandas()
    assert_same_rows(once, expected)
    assert_same_rows(twice, expected)


def test_window_store_keeps_only_what_windows_are_built_from(spark, tmp_path):
    raw = spark.read.parquet(str(data_root() / "sf0.001/endpoint_events.parquet")).limit(50)
    HostWindowStore(spark, str(tmp_path)).apply_batch(raw, 0)
    assert set(spark.read.parquet(str(tmp_path / "events")).columns) == {*W.WINDOW_INPUTS, "write", "day"}


def test_window_store_takes_batches_without_events(spark, tmp_path):
    raw = spark.read.parquet(str(data_root() / "sf0.001/endpoint_events.parquet")).where("hostname like 'DC01%'")
    # Made-up junk times: none of these rows is a valid event.
    junk = raw.limit(20).withColumn("event_time", F.lit("not a time"))
    store = HostWindowStore(spark, str(tmp_path / "windows"))
    assert store.apply_batch(junk, 0) is None
    store.apply_batch(raw.where("event_record_id % 2 = 0"), 1)
    store.apply_batch(raw.limit(0), 2)
    store.apply_batch(junk, 3)
    store.apply_batch(raw.where("event_record_id % 2 = 1"), 4)
    expected = W.host_window_features(EndpointAnalysis(raw).detected).toPandas()
    assert_same_rows(store.current().toPandas(), expected)
    plan = store.current()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Union" not in plan


def test_exports_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    path = str(tmp_path / "out")
    exports.export_json_lines(df, path)
    with pytest.raises(Exception):
        exports.export_json_lines(df, path)
    assert spark.read.json(path).count() == 1


def test_compressed_exports_hold_the_same_rows(spark, tmp_path):
    rows = [(k, f"two\nlines {k}") for k in range(50)]
    df = spark.createDataFrame(rows, "x int, text string").coalesce(1)
    exports.export_json_lines(df, str(tmp_path / "json"), compression="gzip")
    exports.export_csv(df, str(tmp_path / "csv"), "gzip")
    for kind in ("json", "csv"):
        assert [p.name.endswith(f".{kind}.gz") for p in (tmp_path / kind).glob("part-*")] == [True]
    assert {(r["x"], r["text"]) for r in spark.read.json(str(tmp_path / "json")).collect()} == set(rows)
    back = exports.read_csv_text(spark, str(tmp_path / "csv"), df.columns)
    assert {(int(r["x"]), r["text"]) for r in back.collect()} == set(rows)


def test_archives_to_graded_windows(spark, listing, tmp_path):
    graded = runs.analyze_archives(listing, str(tmp_path / "run"), strict=False).collect()
    assert [(r["_host"], r["total_events"]) for r in graded] == [("ws1", 2)]
    assert spark.read.text(str(tmp_path / "run/records")).count() == 2
    with pytest.raises(Exception, match="cannot read archive file:///"):
        runs.analyze_archives(listing, str(tmp_path / "failed"))


def test_grades_logs_from_the_command_line(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(zip_bytes({"events.json": LINES}))
    assert main(["--archives", (tmp_path / "a.zip").as_uri(), "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).first()["total_events"] == 2


def made_up_archive(lines):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("log.json", "\n".join(lines))
    return bytes(buffer.getvalue())


def test_archives_by_uri(spark, tmp_path):
    good = tmp_path / "made up.zip"
    good.write_bytes(made_up_archive(['{"@timestamp": "2026-03-02T00:00:00Z", "EventID": 1, "Hostname": "h", "Image": "cmd.exe"}'] * 2))
    (tmp_path / "bad.zip").write_bytes(b"no archive")
    graded = queries.analyze_archives(spark, "unused", [good.as_uri()]).collect()
    assert [(r["_host"], r["total_events"]) for r in graded] == [("h", 2)]
    with pytest.raises(Exception, match="cannot read archive .*bad.zip"):
        queries.analyze_archives(spark, "unused", [good.as_uri(), (tmp_path / "bad.zip").as_uri()])


def test_only_records_that_may_repeat_are_compared(spark, monkeypatch):
    rows = [(k, None if k % 3 else "x", k / 2) for k in range(500)]
    raw = spark.createDataFrame([*rows, *rows[:7], *rows[:7]], "id long, `a.b` string, v double")
    assert sorted(map(tuple, Q.dedupe_records(raw).collect()), key=lambda r: r[0]) == rows
    assert sorted(map(tuple, Q.dedupe_records(raw.limit(0)).collect())) == []
    # With a map this small, most places are taken by several records.
    monkeypatch.setattr(Q, "REPEAT_MAP_BITS", 16)
    assert sorted(map(tuple, Q.dedupe_records(raw).collect()), key=lambda r: r[0]) == rows
