"""Graph and approximate jobs against brute-force versions on the test tables."""

from __future__ import annotations

import collections
import math

import duckdb
import pytest

from hostlens.operators import graph
from hostlens.plans import queries, reference_sql
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        path = data_root().parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path)


@pytest.fixture(scope="module")
def events(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW endpoint_events AS SELECT * FROM read_parquet('{folder}/endpoint_events.parquet')")
    sql = reference_sql.sql_for("detect_events").replace(
        "SELECT event_time, _host, event_id,", "SELECT process_guid, parent_process_guid, destination_hostname, event_time, _host, event_id,")
    return con.sql(sql).df()


def canon(host: str) -> str:
    return host.strip().lower().split(".")[0]


def test_process_lineage_matches_walk(spark, folder, events):
    creations = events[(events.event_id == 1) & events.process_guid.notna()].copy()
    creations = creations.sort_values(["event_time", "parent_process_guid", "_process"], na_position="last")
    first = creations.groupby("process_guid", sort=False).head(1).set_index("process_guid")
    alert = creations.groupby("process_guid")["is_alert"].any()
    expected = {}
    for v in first.index:
        path, cur, any_alert = [v], v, bool(alert[v])
        while True:
            p = first.at[cur, "parent_process_guid"]
            if p is None or p != p or p not in first.index or p in path:
                break
            path.append(p)
            cur = p
            any_alert |= bool(alert[p])
        expected[v] = (len(path) - 1, cur, first.at[cur, "_process"], any_alert)
    got = {r["process_guid"]: (r["depth"], r["root_guid"], r["root_process"], r["alert_in_chain"])
           for r in queries.process_lineage(spark, folder).collect()}
    assert got == expected


def test_process_lineage_with_cycle(spark):
    # Made-up GUIDs: a -> b -> c -> a is a cycle; d hangs off it; e is a self-parent.
    rows = [("a", "c", "2024-01-01 00:00:01", "pa", False), ("b", "a", "2024-01-01 00:00:02", "pb", True),
            ("c", "b", "2024-01-01 00:00:03", "pc", False), ("d", "a", "2024-01-01 00:00:04", "pd", False),
            ("e", "e", "2024-01-01 00:00:05", "pe", False)]
    df = spark.createDataFrame(rows, "process_guid string, parent_process_guid string, t string, _process string, is_alert boolean")
    df = df.selectExpr("process_guid", "parent_process_guid", "cast(t as timestamp) as event_time",
                       "_process", "is_alert", "1L as event_id")
    got = {r["process_guid"]: (r["depth"], r["root_guid"], r["alert_in_chain"])
           for r in graph.process_lineage(df).collect()}
    assert got == {"a": (2, "b", True), "b": (2, "c", True), "c": (2, "a", True),
                   "d": (3, "b", True), "e": (0, "e", False)}


def test_lateral_movement_matches_bfs(spark, folder, events):
    net = events[(events.event_id == 3) & events.destination_hostname.notna()]
    edges = collections.defaultdict(set)
    for s, d in zip(net._host, net.destination_hostname):
        s, d = canon(s), canon(d)
        if s != d and "unknown" not in (s, d):
            edges[s].add(d)
    seeds = {canon(h) for h in events[events.f_hack_tool | events.f_lsass_access]._host} - {"unknown"}
    best = {}
    for seed in seeds:
        dist, queue = {seed: 0}, collections.deque([seed])
        while queue:
            u = queue.popleft()
            for v in edges[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for host, hops in dist.items():
            if host not in best or (hops, seed) < best[host]:
                best[host] = (hops, seed)
    got = {r["host"]: (r["hops"], r["seed"]) for r in queries.lateral_movement_reach(spark, folder).collect()}
    assert got == best


def test_approx_distinct_is_close(spark, folder, events):
    events = events.assign(day=events.event_time.dt.date)
    got = {(r["_host"], r["day"]): r for r in queries.approx_distinct_per_host(spark, folder).collect()}
    exact = events.groupby(["_host", "day"]).agg(p=("_process", "nunique"), c=("_cmd", "nunique"))
    assert len(got) == len(exact)
    for (host, day), row in exact.iterrows():
        for est, true in ((got[(host, day)]["processes"], row.p), (got[(host, day)]["commands"], row.c)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.2 * true


def test_heavy_hitters_bounds(spark, folder, events):
    cmds = events[events._cmd != "UNKNOWN"]._cmd
    n = len(cmds)
    exact = cmds.value_counts()
    got = {r["_cmd"]: r["est_count"] for r in queries.heavy_hitter_command_lines(spark, folder).collect()}
    assert len(got) <= 20
    for cmd, count in exact.items():
        if count > 0.01 * n and len(exact[exact > 0.01 * n]) <= 20:
            assert cmd in got
    for cmd, est in got.items():
        assert abs(est - exact[cmd]) <= 0.001 * n
        assert exact[cmd] >= 0.005 * n


def test_cmd_length_quantiles_rank_bounds(spark, folder, events):
    lengths = events.assign(n=events._cmd.str.len()).groupby("_host")["n"].apply(sorted)
    for r in queries.cmd_length_quantiles(spark, folder).collect():
        values = lengths[r["_host"]]
        assert r["events"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = q * len(values)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks
            # The value occupies ranks [first, last]; its distance to the target rank.
            gap = 0 if ranks[0] <= target <= ranks[-1] + 1 else min(abs(ranks[0] - target), abs(ranks[-1] + 1 - target))
            assert gap <= 0.01 * len(values) + 1


def test_approx_threshold_rank_bounds(spark, folder):
    scored = queries.score_windows(spark, folder)
    scores = sorted(r[0] for r in scored.select("anomaly_score").collect())
    row = queries.approx_anomaly_threshold(spark, folder).first()
    n = len(scores)
    below = sum(1 for s in scores if s < row["threshold"])
    assert row["flagged"] == below
    lo = sum(1 for s in scores if s < scores[max(0, math.floor(0.04 * n) - 1)])
    hi = sum(1 for s in scores if s < scores[min(n - 1, math.ceil(0.06 * n))])
    assert lo <= row["flagged"] <= hi


def test_process_tree_alerts_rolls_up_lineage(spark, folder):
    lineage = queries.process_lineage(spark, folder).toPandas()
    trees = {r["root_guid"]: r for r in queries.process_tree_alerts(spark, folder).collect()}
    expected = lineage.groupby("root_guid").agg(n=("process_guid", "size"), d=("depth", "max"))
    assert set(trees) == set(expected.index)
    for root, row in expected.iterrows():
        assert (trees[root]["processes"], trees[root]["max_depth"]) == (row.n, row.d)
        assert trees[root]["alerting_processes"] <= row.n


def test_host_baseline_drift_matches_plain_rolling_stats(spark, folder):
    windows = queries.host_window_features(spark, folder).toPandas().sort_values(["_host", "time_window"])
    got = {(r["_host"], r["time_window"]): r for r in queries.host_baseline_drift(spark, folder).collect()}
    assert len(got) == len(windows)
    for host, group in windows.groupby("_host"):
        values = group["total_events"].to_numpy(dtype=float)
        for i, tw in enumerate(group["time_window"]):
            prev = values[max(0, i - 12):i]
            row = got[(host, tw.to_pydatetime())]
            assert row["history_windows"] == len(prev)
            if len(prev) >= 6 and prev.std() > 0:
                assert row["z_score"] == pytest.approx((values[i] - prev.mean()) / prev.std())
                assert row["drifted"] == (row["z_score"] >= 3)
            else:
                assert row["z_score"] is None and not row["drifted"]


def test_process_tree_activity_counts_cycles_once(spark):
    # Made-up GUIDs: a -> b -> c -> a is a cycle, d hangs off it, and e was never created.
    rows = [("a", 1, 1, "c", None, None), ("b", 1, 1, "a", None, None), ("c", 1, 1, "b", None, None), ("d", 1, 1, "b", None, None),
            ("d", None, 1, "e", None, None), ("d", 2, 3, None, "1.1.1.1", None), ("d", 2, 3, None, "1.1.1.1", None),
            ("a", 3, 3, None, None, None), ("c", 3, 3, None, "2.2.2.2", None), ("e", 4, 10, None, None, "C:\\LSASS.exe"),
            ("e", 4, 11, None, None, None), (None, 5, 3, None, "3.3.3.3", None)]
    schema = "process_guid string, event_time int, event_id long, parent_process_guid string, destination_ip string, target_image string"
    found = {r[0]: tuple(r)[1:] for r in graph.process_tree_activity(spark.createDataFrame(rows, schema)).collect()}
    cycle = (4, 4, 2, 0, 0)
    assert found == {"a": cycle, "b": cycle, "c": cycle, "d": (1, 2, 1, 0, 0), "e": (1, 0, 0, 1, 1)}
