"""Properties: time parsing against a plain statement, partitioning, plan shape."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostlens.functions import parse_event_time
from hostlens.operators import windows as W
from hostlens.plans.analysis import EndpointAnalysis
from tests.conftest import assert_same_rows, data_root

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def expected_parse(text):
    """Plain-Python statement of the accepted event-time text."""
    if text is None:
        return None
    m = SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


parts = st.tuples(
    st.integers(1970, 2099), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
    st.integers(0, 59), st.integers(0, 59),
    st.one_of(st.none(), st.integers(0, 999999999).map(lambda n: "." + str(n))),
    st.sampled_from([None, "Z", "+07:00", "-03:30", "+00:00", "+14:00"]),
    st.sampled_from(["T", " "]),
)


def render(p):
    y, mo, d, h, mi, s, frac, zone, sep = p
    return f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac or ''}{zone or ''}"


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(parts.map(render), st.text(max_size=30), st.none()), min_size=1, max_size=30))
def test_parse_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time(F.col("s"))).collect()]
    assert got == [expected_parse(t) for t in texts]


def test_windows_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "endpoint_events.parquet"))
    one = W.host_window_features(EndpointAnalysis(raw.coalesce(1)).detected).toPandas()
    many = W.host_window_features(EndpointAnalysis(raw.repartition(13)).detected).toPandas()
    assert_same_rows(one, many)


def test_window_plan_stays_in_the_jvm_and_spread(spark):
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "endpoint_events.parquet"))
    plan = W.host_window_features(EndpointAnalysis(raw).detected)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan
