"""Program spread and open sessions against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostlens.operators import logons, spread
from hostlens.plans import queries
from tests.conftest import data_root

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    if not (data_root() / request.param).exists():
        pytest.skip(f"no {request.param} folder")
    return str(data_root() / request.param)


def canon(host):
    return host.strip().lower().split(".")[0]


def plain_sessions(uses, sessions):
    found = defaultdict(list)
    for user, host, at in {(u.strip().lower(), canon(h), t) for u, h, t in uses}:
        if user == "unknown" or user.startswith("nt authority\\") or host == "unknown":
            continue
        for name, other, begin, end in sessions:
            if name is None or other is None or pd.isna(begin) or name.strip().lower() != user or canon(other) in (host, "unknown"):
                continue
            if begin <= at and (pd.isna(end) or at < end):
                found[user, host, at].append(canon(other))
    return {(*key, len(hosts), tuple(sorted(set(hosts)))) for key, hosts in found.items()}


def test_sessions_of_stored_events(spark, folder):
    uses = queries.analysis(spark, folder).detected.where("f_hack_tool").select("_user", "_host", "event_time").collect()
    table = spark.read.parquet(f"{folder}/logon_sessions.parquet")
    sessions = table.select("user_name", "hostname", "logon_at", "logoff_at").collect()
    got = {(*r[:4], tuple(r[4])) for r in queries.open_sessions_at_tool_use(spark, folder).collect()}
    assert got == plain_sessions(uses, sessions) and got


def test_sessions_of_any_length(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    uses = [("Corp\\Ann ", "a.x", at(h), True) for h in (0, 1, 5.5, 100, 5000)] + [("NT AUTHORITY\\SYSTEM", "a", at(1), True)]
    sessions = [("corp\\ann", f"h{k}", at(a), None if b is None else at(b)) for k, (a, b) in enumerate(
        [(0, 1), (1, 1.001), (-3, None), (-40000, 90000), (5.4, 5.6), (5.5, 5.5), (7, 3), (99, 101), (0.5, 5000), (5000, None)])]
    sessions += [("corp\\ann", "A", at(0), None), (None, "h", at(0), None), ("corp\\ann", None, at(0), None), ("nt authority\\system", "b", at(0), None)]
    got = logons.open_sessions_at_tool_use(
        spark.createDataFrame(uses, "_user string, _host string, event_time timestamp, f_hack_tool boolean"),
        spark.createDataFrame(sessions, "user_name string, hostname string, logon_at timestamp, logoff_at timestamp"))
    assert {(*r[:4], tuple(r[4])) for r in got.collect()} == plain_sessions([u[:3] for u in uses], sessions)


def test_cells_cover_each_hour_once(spark):
    spans = [(0, 0), (3, 9), (1, 1000), (7, 8), (490000, (1 << 20) - 1)]
    rows = spark.createDataFrame(spans, "a long, b long").select("a", "b", logons.covering_cells(F.col("a"), F.col("b")).alias("c"))
    for a, b, cells in rows.collect():
        hours = sorted((c["cell"] << c["size"], (c["cell"] + 1) << c["size"]) for c in cells)
        assert hours[0][0] == a and hours[-1][1] == b + 1 and len(cells) <= 40
        assert all(x[1] == y[0] for x, y in zip(hours, hours[1:]))


def test_program_spread(spark, folder):
    seen = defaultdict(set)
    for r in queries.normalize_events(spark, folder).select("_process", "_host", "event_time").collect():
        if r["_process"].lower() != "unknown" and canon(r["_host"]) != "unknown":
            seen[r["_process"].lower(), r["event_time"].date()].add(canon(r["_host"]))
    expected = {(p, d, len(h), len(h - seen.get((p, d - dt.timedelta(days=1)), set()))) for (p, d), h in list(seen.items())}
    assert {tuple(r) for r in queries.program_spread(spark, folder).collect()} == expected


def test_spread_over_very_many_hosts(spark):
    # Made-up hosts, more than a sketch can hold: 60,000 on one day and 60,000 on the next, a third of them new.
    days = spark.range(120_000).select(
        F.lit("a.exe").alias("_process"), (F.lit(START) + F.make_dt_interval(F.floor(F.col("id") / 60_000).cast("int"))).alias("event_time"),
        F.concat(F.lit("h"), (F.col("id") % 60_000 + F.floor(F.col("id") / 60_000) * 20_000).cast("string")).alias("_host"))
    first, second = spread.program_spread(spread.daily_program_hosts(days)).orderBy("day").collect()
    for got, exact, either in ((first["hosts"], 60_000, 60_000), (first["new_hosts"], 60_000, 60_000),
                               (second["hosts"], 60_000, 80_000), (second["new_hosts"], 20_000, 80_000)):
        assert abs(got - exact) <= 0.05 * either
