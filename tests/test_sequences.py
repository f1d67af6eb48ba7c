"""Attack sequences against a plain walk over made-up and stored events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hostlens.operators.sequences import attack_chains
from hostlens.plans import queries
from tests.conftest import data_root

SCHEMA = "_host string, event_time timestamp, f_encoded_cmd boolean, f_lsass_access boolean, event_id long"
HALF_HOUR = dt.timedelta(minutes=30)


def plain(rows):
    hosts = {}
    for host, at, command, access, event_id in rows:
        hosts.setdefault(host.strip().lower().split(".")[0], []).append((at, command, access, event_id == 3))
    found = set()
    for host, events in hosts.items():
        if host == "unknown":
            continue
        since = None
        commands = access = None
        # Walk in order of time, with all events of a moment seen before any counts for the next.
        last_command, last_access = None, None
        moments = {}
        for at, *kinds in events:
            moments[at] = [a or b for a, b in zip(moments.get(at, (False,) * 3), kinds)]
        for at in sorted(moments):
            command, access, connection = moments[at]
            if connection and last_access and at - last_access[1] <= HALF_HOUR:
                found.add((host, last_access[1], last_access[0], at))
                last_command = last_access = None
                continue
            if access and last_command:
                last_access = (at, last_command)
            if command:
                last_command = at
    return found


def made_up(seed, minutes, rate):
    """Many events a minute on one host, few on others; all kinds at once now and then."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for _ in range(minutes * rate):
        host = rng.choice(["busy", "BUSY.example.test", "busy ", "quiet", "UNKNOWN"])
        at = start + dt.timedelta(seconds=rng.randrange(minutes * 60))
        rows.append((host, at, rng.random() < 0.05, rng.random() < 0.05, rng.choice([3, 3, 1, None])))
    return rows + rows[:50]


@pytest.mark.parametrize("minutes, rate", [(200, 3), (600, 2), (5, 2000)])
def test_sequences_equal_a_walk(spark, minutes, rate):
    rows = made_up(minutes, minutes, rate)
    got = {tuple(r) for r in attack_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain(rows) and len(got) > 3


def test_repeats_and_events_without_host_or_time(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 1, minute)
    rows = [("a", at(0), True, False, 1), ("a", at(5), False, True, 10), ("a", at(20), False, False, 3)]
    odd = [(None, *row[1:]) for row in rows] + [(None, None, True, True, 3), ("", at(1), True, True, None)]
    found = attack_chains(spark.createDataFrame(rows + rows + odd, SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("a", at(0), at(5), at(20))]


def test_limits(spark):
    at = lambda *parts: dt.datetime(2026, 3, 2, *parts)
    rows = [("a", at(1), True, False, 1), ("a", at(1, 10), False, True, 10), ("a", at(1, 30), False, False, 3),
            ("b", at(1), True, False, 1), ("b", at(1, 10), False, True, 10), ("b", at(1, 30, 0, 1), False, False, 3),
            ("c", at(1), True, True, 3), ("c", at(1, 1), False, True, 3), ("d", at(1), False, True, 10), ("d", at(1, 1), True, False, 3)]
    assert {tuple(r) for r in attack_chains(spark.createDataFrame(rows, SCHEMA)).collect()} == {("a", at(1), at(1, 10), at(1, 30))}
    assert attack_chains(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_slices_share_python_calls(spark):
    found = attack_chains(spark.createDataFrame(made_up(1, 200, 3), SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Only the chaining of a host's slices takes a call for each group.
    assert "ArrowEvalPython" in plan and plan.count("FlatMapGroupsInPandas") == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_events(spark, name):
    if not (data_root() / name).exists():
        pytest.skip(f"no {name} folder")
    folder = str(data_root() / name)
    detected = queries.analysis(spark, folder).detected.select(*[f.split()[0] for f in SCHEMA.split(", ")])
    assert {tuple(r) for r in queries.attack_sequences(spark, folder).collect()} == plain([tuple(r) for r in detected.collect()])
