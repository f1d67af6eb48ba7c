"""Incident, timing, renaming and tuning jobs against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hostlens import catalog as C
from hostlens.operators import drift, hunting
from hostlens.plans import queries
from tests.test_hunting import canon, events, folder

STEP = pd.Timedelta(minutes=5)


def test_incidents_match_union_find(spark, folder, events):
    ev = events.assign(host=events._host.map(canon), w=events.event_time.dt.floor("5min"))
    ev = ev[ev.host != "unknown"]
    flags = ["f_hack_tool", "f_attack_sig", "f_lsass_access"]
    critical = ev[ev[flags].any(axis=1)]
    kinds = critical.groupby(["w", "host"])[flags].any().sum(axis=1)
    size = critical.groupby(["w", "host"]).size()
    root = {node: node for node in kinds[kinds >= 2].index}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    def link(a, b):
        if a in root and b in root:
            low, high = sorted((find(a), find(b)))
            root[high] = low

    for w, host in list(root):
        link((w, host), (w + STEP, host))
    calls = ev[(ev.event_id == 3) & ev.destination_hostname.notna()]
    for w, host, other in zip(calls.w, calls.host, calls.destination_hostname.map(canon)):
        link((w, host), (w, other))
        link((w, host), (w + STEP, other))
    groups = collections.defaultdict(list)
    for node in root:
        groups[find(node)].append(node)
    naive = lambda t: pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t).tz_convert("UTC").tz_localize(None)
    expected = {(naive(first[0]), first[1]): (naive(max(w for w, _ in nodes)), sorted({h for _, h in nodes}), len(nodes),
                                              int(sum(size[n] for n in nodes))) for first, nodes in groups.items()}
    got = {(r.first_window, r.first_host): (r.last_window, list(r.hosts), r.windows, r.critical_events)
           for r in queries.build_incidents(spark, folder).toPandas().itertuples()}
    assert got == expected and got


def test_incidents_spread_over_connections(spark):
    # Made-up hosts: a calls b in its window, b is critical five minutes later; c stands alone.
    from hostlens.operators.incidents import build_incidents
    rows = [("A.x", "10:00", 10, None, True, False, True), ("a", "10:00", 3, "B.corp", False, False, False),
            ("b", "10:05", 1, None, True, True, False), ("c", "10:05", 1, None, True, True, False),
            ("d", "10:05", 1, None, True, False, False), ("UNKNOWN", "10:05", 1, None, True, True, False)]
    df = spark.createDataFrame(rows, "_host string, t string, event_id long, destination_hostname string, "
                                     "f_hack_tool boolean, f_attack_sig boolean, f_lsass_access boolean")
    df = df.selectExpr("*", "cast('2024-01-01 ' || t as timestamp) as time_window")
    got = sorted((r["first_host"], r["hosts"], r["windows"], r["critical_events"]) for r in build_incidents(df).collect())
    assert got == [("a", ["a", "b"], 2, 2), ("c", ["c"], 1, 1)]
    assert build_incidents(df.where("false")).count() == 0


def test_renamed_tools_share_a_hash_with_a_known_one(spark):
    # Made-up launches and hashes.
    rows = [("h1", "mimikatz.exe", "SHA256=AA", True), ("h2", "calc.exe", "sha256=aa", False), ("h2", "calc.exe", "SHA256=AA", False),
            ("h2", "notes.exe", "SHA256=BB", False), ("h3", "x.exe", "", False), ("h3", "procdump.exe", "", True),
            ("h3", "y.exe", None, False)]
    df = spark.createDataFrame(rows, "_host string, _process string, hashes string, f_hack_tool boolean").selectExpr(
        "*", "1L as event_id", "timestamp'2024-01-01' as event_time")
    got = [(r["_host"], r["_process"], r["hashes"], r["launches"], r["known_as"]) for r in hunting.renamed_hack_tools(df).collect()]
    assert got == [("h2", "calc.exe", "SHA256=AA", 2, ["mimikatz.exe"])]


def test_connection_regularity_matches_numpy(spark):
    rng = np.random.default_rng(3)
    start, rows, expected = dt.datetime(2024, 1, 1), [], {}
    for name, gaps in {"even": np.full(40, 600), "uneven": rng.integers(1, 9000, 40), "two": np.array([5])}.items():
        at = np.concatenate([[0], np.cumsum(gaps)])
        rows += [("H.corp", name, " Peer ", "10.0.0.1", start + dt.timedelta(seconds=int(s))) for s in at for _ in (0, 1)]
        if len(gaps) > 1:
            expected[name] = (len(at), gaps.mean(), gaps.std() / gaps.mean())
    rows += [("h", "no peer", " ", None, start + dt.timedelta(seconds=s)) for s in range(5)]
    df = spark.createDataFrame(rows, "_host string, _process string, destination_hostname string, destination_ip string, "
                                     "event_time timestamp").selectExpr("*", "3L as event_id")
    got = {r["_process"]: r for r in hunting.connection_regularity(df).collect()}
    assert set(got) == set(expected) and got["even"]["variation"] == 0
    for name, (count, mean, variation) in expected.items():
        row = got[name]
        assert (row["host"], row["destination"], row["connections"]) == ("h", "peer", count)
        assert (row["mean_gap"], row["variation"]) == (pytest.approx(mean), pytest.approx(variation))


@pytest.mark.parametrize("slices", [2, 200])
def test_feature_drift_is_the_exact_distance(spark, slices):
    rng = np.random.default_rng(5)
    cutoff = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    new = rng.random(500) < 0.3
    values = pd.DataFrame({"a": rng.normal(size=500) + new, "b": rng.integers(0, 3, 500).astype(float), "c": np.zeros(500)})
    frame = spark.createDataFrame(values.assign(day=np.where(new, 2, 1))).selectExpr(
        "*", "make_timestamp(2024, 1, cast(day as int), 0, 0, 0) as time_window")
    got = {r["feature"]: r for r in drift.feature_drift(frame, cutoff, ("a", "b", "c"), slices).collect()}
    for name in values:
        x = values[name].to_numpy()
        steps = np.unique(x)
        shares = [np.searchsorted(np.sort(side), steps, "right") / len(side) for side in (x[~new], x[new])]
        assert got[name]["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
        assert got[name]["new_mean"] == pytest.approx(x[new].mean())
    one_side = drift.feature_drift(frame.where("day = 1"), cutoff, ("a",)).first()
    assert one_side["training_mean"] is not None and one_side["new_mean"] is None and one_side["distance"] is None
    assert drift.feature_drift(frame.where("false"), cutoff, ("a", "b")).count() == 2


def test_sensitivity_settings_are_ordered(spark, folder):
    rows = queries.tune_sensitivity(spark, folder).toPandas().sort_values(["strict_signature", "contamination"])
    assert len(rows) == 10
    windows = queries.host_window_features(spark, folder)
    weighted = " + ".join(f"{r.weight} * {r.count}" for r in C.RULES if r.weight)
    assert set(rows[~rows.strict_signature].evidence_windows) == {windows.where(f"{weighted} > 0").count()}
    n = windows.count()
    for _, part in rows.groupby("strict_signature"):
        for column in ("threshold", "anomalous_windows", "suspicious_windows", "threat_events"):
            assert part[column].is_monotonic_increasing
        assert (part.anomalous_windows <= np.ceil(part.contamination * n)).all()


def test_busy_host_context_matches_brute_force(spark):
    # Made-up activity: one host with thousands of accesses and events within a few minutes.
    rng = np.random.default_rng(7)
    at = np.sort(rng.integers(0, 400_000, 6000)) // 10 * 10
    process, access = rng.integers(0, 9, 6000), rng.random(6000) < 0.5
    process[rng.random(6000) < 0.02] += 100
    frame = spark.createDataFrame(pd.DataFrame({"ms": at, "p": process, "f_lsass_access": access})).selectExpr(
        "'busy' as _host", "cast(p as string) as _process", "timestamp_millis(ms) as event_time", "f_lsass_access")
    expected = collections.Counter()
    for t, p in zip(at[access], process[access]):
        low, high = np.searchsorted(at, [t - 60_000, t])
        expected[int(t), str(p), int(high - low), len(set(process[low:high]))] += 1
    got = collections.Counter(tuple(r) for r in hunting.alert_context_events(frame).selectExpr(
        "unix_millis(event_time)", "_process", "prior_events", "prior_processes").collect())
    assert got == expected
