"""Threat-hunting views over detected events.

Designed for a host that may send a third of all rows: nothing here
partitions raw events by host alone. Per-host ordering happens only on
tables whose size per host is bounded by the time span (one row per host and
time bucket), never by the event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import canonical_host
from hostlens.functions.time import floor_to_seconds, utc_date
from hostlens.session import materialize, setting

_US = 1_000_000


def lsass_access_summary(detected: DataFrame) -> DataFrame:
    """LSASS accesses per host and accessing process: count, first/last seen, windows."""
    return (detected.where(F.col("f_lsass_access"))
            .groupBy("_host", "_process")
            .agg(F.count(F.lit(1)).alias("accesses"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"),
                 F.size(F.collect_set("time_window")).cast("long").alias("windows")))


def highest_rule_level() -> Column:
    """The highest published severity among an event's true flags ('None' if none)."""
    expr = None
    for level in C.SEVERITY_LEVELS:
        hit = None
        for rule in C.RULES:
            if rule.severity == level:
                hit = F.col(rule.flag) if hit is None else (hit | F.col(rule.flag))
        expr = F.when(hit, F.lit(level)) if expr is None else expr.when(hit, F.lit(level))
    return expr.otherwise(F.lit("None"))


def rule_severity_events(detected: DataFrame) -> DataFrame:
    """Alert events per host, graded by the highest severity of their firing rules."""
    return (detected.where(F.col("is_alert"))
            .groupBy("_host", highest_rule_level().alias("level"))
            .agg(F.count(F.lit(1)).alias("events")))


def rule_hits_rollup(detected: DataFrame) -> DataFrame:
    """Events, alerts and rule hits per (host, event ID), per host and overall.

    One ``rollup``; ``grouping_id`` tells a subtotal row from the group of
    events whose ID is null.
    """
    rolled = detected.rollup("_host", "event_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_alert").alias("alerts"),
        F.coalesce(F.sum("rule_score"), F.lit(0)).cast("long").alias("rule_hits"))
    level = (F.when(F.col("_gid") == 0, F.lit("host_event"))
             .when(F.col("_gid") == 1, F.lit("host")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "_host", "event_id", "events", "alerts", "rule_hits")


def hourly_activity_profile(detected: DataFrame) -> DataFrame:
    """Events and alerts per host and UTC hour, with each hour's share of the host."""
    hourly = detected.groupBy("_host", "hour_of_day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_alert").alias("alerts"))
    # At most 24 rows per host, so a per-host window is cheap here.
    host_total = F.sum("events").over(Window.partitionBy("_host"))
    return hourly.withColumn("share", F.col("events") / host_total)


def late_arrivals(normalized: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Collector lag per host: events, late events, maximum lag and late share.

    ``normalized`` must keep ``received_at``.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(float(_US))
    per_host = normalized.select("_host", lag.alias("lag")).groupBy("_host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
        F.max("lag").alias("max_lag_seconds"))
    return per_host.withColumn("late_share", F.col("late_events") / F.col("events"))


def new_process_images(normalized: DataFrame) -> DataFrame:
    """(host, process) pairs seen on the last day of data and never before on that host."""
    with_day = normalized.select("_host", "_process", "event_time", utc_date(F.col("event_time")).alias("day"))
    last_day = with_day.agg(F.max("day")).first()[0]
    if last_day is None:
        return with_day.select("_host", "_process", F.col("event_time").alias("first_seen"),
                               F.lit(0).cast("long").alias("events")).limit(0)
    on_last = F.col("day") == F.lit(last_day)
    pairs = with_day.groupBy("_host", "_process").agg(
        F.min("day").alias("first_day"),
        F.min(F.when(on_last, F.col("event_time"))).alias("first_seen"),
        F.count_if(on_last).alias("events"))
    return pairs.where(F.col("first_day") == F.lit(last_day)).select(
        "_host", "_process", "first_seen", "events")


def rare_process_images(normalized: DataFrame, max_hosts: int = 2) -> DataFrame:
    """Process images seen on at most ``max_hosts`` hosts, with their host list.

    Two aggregation steps: (process, host) first, then process. Only the
    smallest and largest host names are kept per process, which is the whole
    list whenever it has at most two entries.
    """
    if max_hosts > 2:
        raise ValueError("host lists are built for at most two hosts")
    pairs = (normalized.where(F.col("_process") != F.lit("UNKNOWN"))
             .groupBy("_process", "_host").agg(F.count(F.lit(1)).alias("events")))
    per_process = pairs.groupBy("_process").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("events").cast("long").alias("events"),
        F.min("_host").alias("_first"), F.max("_host").alias("_last"))
    return per_process.where(F.col("hosts") <= max_hosts).select(
        "_process", "hosts", "events",
        F.array_distinct(F.array("_first", "_last")).alias("host_list"))


def host_risk_summary(detected: DataFrame, windows: DataFrame, evidence: DataFrame) -> DataFrame:
    """One triage line per host: activity span, windows, alerts, strongest evidence."""
    per_host = detected.groupBy("_host").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"), F.count_if("is_alert").alias("alerts"),
        F.count_if("f_hack_tool").alias("hack_tool_events"),
        F.count_if("f_lsass_access").alias("lsass_accesses"))
    per_host_windows = evidence.groupBy("_host").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("rule_score") > 0).alias("evidence_windows"),
        F.max("rule_score").alias("max_rule_score"))
    return per_host.join(per_host_windows, "_host", "left").select(
        "_host", "first_seen", "last_seen", "events",
        F.coalesce("windows", F.lit(0).cast("long")).alias("windows"),
        F.coalesce("evidence_windows", F.lit(0).cast("long")).alias("evidence_windows"),
        "max_rule_score", "alerts", "hack_tool_events", "lsass_accesses")


def host_window_change(windows: DataFrame, evidence: DataFrame) -> DataFrame:
    """Each host window against the host's previous active window.

    Runs on the window table (one row per host and five minutes), so the
    per-host ordering is bounded by the time span, not by event volume.
    """
    joined = windows.select("_host", "time_window", "total_events").join(
        evidence.select("_host", "time_window", "rule_score"), ["_host", "time_window"])
    w = Window.partitionBy("_host").orderBy("time_window")
    prev = F.lag("time_window").over(w)
    return joined.select(
        "_host", "time_window", prev.alias("prev_window"),
        ((F.unix_seconds("time_window") - F.unix_seconds(prev)) / 60).cast("long").alias("gap_minutes"),
        (F.col("total_events") - F.lag("total_events").over(w)).alias("events_change"),
        (F.col("rule_score") - F.lag("rule_score").over(w)).alias("rule_score_change"),
    )


def host_baseline_drift(windows: DataFrame, history: int = 12, min_history: int = 6,
                        threshold: float = 3.0) -> DataFrame:
    """Each host window's event volume against the host's own trailing baseline.

    The baseline is the mean and (population) standard deviation of
    ``total_events`` over the host's previous ``history`` active windows.
    ``z_score`` is the distance from that mean in standard deviations (null
    with fewer than ``min_history`` earlier windows or no spread);
    ``drifted`` marks ``z_score >= threshold``. Runs on the window table, so
    the per-host ordering is bounded by the time span.
    """
    w = Window.partitionBy("_host").orderBy("time_window").rowsBetween(-history, -1)
    x = F.col("total_events").cast("double")
    base = windows.select("_host", "time_window", "total_events",
                          F.count(F.lit(1)).over(w).alias("history_windows"),
                          F.avg(x).over(w).alias("baseline_mean"),
                          F.stddev_pop(x).over(w).alias("baseline_std"))
    z = F.when((F.col("history_windows") >= min_history) & (F.col("baseline_std") > 0),
               (x - F.col("baseline_mean")) / F.col("baseline_std"))
    return base.withColumn("z_score", z).withColumn(
        "drifted", F.coalesce(F.col("z_score") >= threshold, F.lit(False)))


def host_activity_sessions(detected: DataFrame, idle_minutes: int = 15) -> DataFrame:
    """Split each host's activity into sessions separated by more than ``idle_minutes``.

    Skew-proof sessionisation. Events are first aggregated per host and
    bucket of ``idle_minutes`` (partial aggregation, so a busy host costs one
    row per bucket). Inside a bucket no gap can exceed the idle limit, so
    only a bucket's first event can open a session: it does when the
    previous non-empty bucket's last event lies more than the limit before
    it. Sessions are then runs of buckets, ordered per host over at most
    one row per bucket.
    """
    gap_us = idle_minutes * 60 * _US
    buckets = detected.groupBy("_host", floor_to_seconds(F.col("event_time"), idle_minutes * 60)
                               .alias("bucket")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if("is_alert").alias("alerts"),
        F.max("rule_score").alias("max_rule_score"))
    w = Window.partitionBy("_host").orderBy("bucket")
    prev_last = F.lag("last").over(w)
    opens = prev_last.isNull() | ((F.unix_micros("first") - F.unix_micros(prev_last)) > gap_us)
    numbered = buckets.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_host", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").cast("long").alias("events"), F.sum("alerts").cast("long").alias("alerts"),
        F.max("max_rule_score").alias("max_rule_score"),
    ).drop("_session")


def _sums_before(changes: DataFrame, points: DataFrame, sums: Sequence[str]) -> DataFrame:
    """For each ``_host, _x`` of ``points``, the ``sums`` over that host's earlier ``changes``.

    Times are in microseconds. Whole seconds are added up per host, so that
    ordering is bounded by the seconds of the span; single times are ordered
    only within the seconds that hold a point.
    """
    def second(df: DataFrame) -> DataFrame:
        return df.withColumn("_s", F.floor(F.col("_x") / _US))

    changes = second(changes)
    points = second(points.select("_host", "_x").distinct())
    nothing = [F.lit(0).cast("long").alias(c) for c in sums]
    totals = [F.sum(c).cast("long").alias(c) for c in sums]

    def earlier(window: WindowSpec, prefix: str) -> list[Column]:
        rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(rows), F.lit(0)).alias(prefix + c) for c in sums]

    seconds = changes.select("_host", "_s", *sums).unionByName(
        points.select("_host", "_s", *nothing)).groupBy("_host", "_s").agg(*totals)
    before = seconds.select("_host", "_s", *earlier(Window.partitionBy("_host").orderBy("_s"), "_whole_"))
    times = (changes.join(points.select("_host", "_s").distinct(), ["_host", "_s"], "left_semi")
             .select("_host", "_s", "_x", *sums, F.lit(False).alias("_asked"))
             .unionByName(points.select("_host", "_s", "_x", *nothing, F.lit(True).alias("_asked")))
             .groupBy("_host", "_s", "_x").agg(*totals, F.bool_or("_asked").alias("_asked")))
    inside = times.select("_host", "_s", "_x", "_asked",
                          *earlier(Window.partitionBy("_host", "_s").orderBy("_x"), "_part_"))
    return inside.where("_asked").join(before, ["_host", "_s"]).select(
        "_host", "_x", *((F.col(f"_whole_{c}") + F.col(f"_part_{c}")).alias(c) for c in sums))


def alert_context_events(detected: DataFrame, lookback_seconds: int = 60) -> DataFrame:
    """For each LSASS access at time t, host activity in ``[t - lookback, t)``.

    Accesses are never paired with events. An event at x counts for accesses
    in ``(x, x + lookback]``, so it adds one after x and takes it back after
    x + lookback; a process does the same once per run of events no further
    apart than the lookback. Both counts are then sums of the changes before
    t, looked up once per host and distinct access time.
    """
    span = lookback_seconds * _US
    # One narrow copy of the events feeds every pass below, so the raw
    # records are parsed and flagged once.
    narrow = materialize(detected.select("_host", "_process", "event_time", "f_lsass_access",
                                         F.unix_micros("event_time").alias("_x")), "context_events")
    accesses = narrow.where("f_lsass_access").select("_host", "event_time", "_process", "_x")
    events = narrow.join(accesses.select("_host").distinct(), "_host", "left_semi")

    counts = events.groupBy("_host", "_x").agg(F.count(F.lit(1)).alias("_n"))
    # Events in one bucket as wide as the lookback always belong to one run.
    buckets = events.groupBy("_host", "_process", F.floor(F.col("_x") / span).alias("_b")).agg(
        F.min("_x").alias("_first"), F.max("_x").alias("_last"))
    w = Window.partitionBy("_host", "_process").orderBy("_b")
    runs = buckets.select(
        "_host", "_first", "_last",
        F.coalesce(F.col("_first") > F.lag("_last").over(w) + span, F.lit(True)).alias("_opens"),
        F.coalesce(F.lead("_first").over(w) > F.col("_last") + span, F.lit(True)).alias("_closes"))

    def change(rows: DataFrame, at: Column, events: Column, processes: Column) -> DataFrame:
        return rows.select("_host", at.alias("_x"), events.cast("long").alias("prior_events"),
                           processes.cast("long").alias("prior_processes"))

    none, one = F.lit(0), F.lit(1)
    changes = (change(counts, F.col("_x"), F.col("_n"), none)
               .unionByName(change(counts, F.col("_x") + span, -F.col("_n"), none))
               .unionByName(change(runs.where("_opens"), F.col("_first"), none, one))
               .unionByName(change(runs.where("_closes"), F.col("_last") + span, none, -one)))
    # These rows are a few bytes each when shuffled and many times that in memory.
    with setting(detected.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"):
        found = materialize(_sums_before(changes, accesses, ("prior_events", "prior_processes")), "context_counts")
    return accesses.join(found, ["_host", "_x"]).select(
        "_host", "event_time", "_process", "prior_events", "prior_processes")


def lsass_access_context(detected: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Attach to each LSASS access the latest earlier creation of the accessing process.

    An as-of join in two levels. Creations and accesses are first reduced to
    one row per host, process and time. A running "latest creation so far"
    answers within each hour; across hours it runs on one row per host,
    process and hour. The answers are then joined to the accesses. Ties at one
    time prefer the smallest command, then the smallest parent; a creation at
    the access time counts.
    """
    key = ["_host", "_process"]
    accesses = materialize(detected.where("f_lsass_access").select(*key, "event_time"), "lsass_accesses")
    # Only creations of a (host, process) that accessed LSASS take part.
    creations = (detected.where(F.col("event_id") == C.EID_PROCESS_CREATE)
                 .join(accesses.select(*key).distinct(), key, "left_semi")
                 .select(*key, "event_time", F.struct(F.col("event_time").alias("t"), F.col("_cmd").alias("cmd"),
                                                      F.col("_parent").alias("parent")).alias("_c")))
    asked = accesses.select(*key, "event_time", F.lit(None).cast(creations.schema["_c"].dataType).alias("_c"))
    times = materialize(
        creations.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
        .groupBy(*key, "event_time").agg(F.min("_c").alias("_c"), F.bool_or("_asked").alias("_asked"))
        .withColumn("_b", floor_to_seconds(F.col("event_time"), bucket_seconds)), "lsass_process_times")
    latest = F.last("_c", ignorenulls=True)
    same_hour = times.withColumn("_same", latest.over(
        Window.partitionBy(*key, "_b").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)))
    hours = times.groupBy(*key, "_b").agg(F.max_by("_c", F.when(F.col("_c").isNotNull(), F.col("event_time"))).alias("_c"))
    hours = hours.select(*key, "_b", latest.over(
        Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    found = same_hour.where("_asked").join(hours, [*key, "_b"]).select(
        *key, "event_time", F.coalesce("_same", "_prior").alias("_c"))
    return accesses.join(found, [*key, "event_time"]).select(
        "_host", "event_time", "_process", F.col("_c.t").alias("creator_time"),
        F.col("_c.cmd").alias("creator_cmd"), F.col("_c.parent").alias("creator_parent"))


def renamed_hack_tools(detected: DataFrame) -> DataFrame:
    """Launches whose file hash belongs to a hacking tool, but whose name does not.

    A hash is a tool's if any launch under a known tool name has it, on any
    host and at any time. Both sides are grouped before they meet, so a hash
    that most launches share costs one row per host and process.
    """
    launches = detected.where((F.col("event_id") == C.EID_PROCESS_CREATE) & (F.col("hashes") != "")).select(
        "_host", "_process", F.upper("hashes").alias("hashes"), "event_time", "f_hack_tool")
    known = launches.where("f_hack_tool").groupBy("hashes").agg(
        F.sort_array(F.collect_set("_process")).alias("known_as"))
    renamed = launches.where("not f_hack_tool").groupBy("_host", "_process", "hashes").agg(
        F.count(F.lit(1)).alias("launches"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return renamed.join(known, "hashes").select(
        "_host", "_process", "hashes", "launches", "first_seen", "last_seen", "known_as")


def connection_regularity(normalized: DataFrame, min_connections: int = 3) -> DataFrame:
    """How evenly spaced each process's connections to a destination are.

    ``variation`` is the spread of the gaps between connections relative to
    their mean; implants that call home on a timer come close to 0. Gaps are
    taken within each hour, and between hours from one row per hour, so a
    busy process never has to be ordered as a whole.
    """
    key = ["host", "_process", "destination"]

    def given(column: str) -> Column:
        text = F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))
        return F.when(text != "", text)

    times = (normalized.where(F.col("event_id") == C.EID_NETWORK_CONNECT)
             .select(canonical_host(F.col("_host")).alias("host"), "_process",
                     F.coalesce(given("destination_hostname"), given("destination_ip")).alias("destination"),
                     F.unix_micros("event_time").alias("_x"))
             .where((F.col("host") != "unknown") & F.col("destination").isNotNull()).distinct()
             .withColumn("_b", F.floor(F.col("_x") / (3600 * _US))))
    hour = Window.partitionBy(*key, "_b").orderBy("_x")
    times = materialize(times.withColumn("_gap", F.col("_x") - F.lag("_x").over(hour)), "connection_times")
    hours = times.groupBy(*key, "_b").agg(F.min("_x").alias("_first"), F.max("_x").alias("_last"))
    between = hours.select(*key, F.col("_first").alias("_x"), (F.col("_first") - F.lag("_last").over(
        Window.partitionBy(*key).orderBy("_b"))).alias("_gap"), F.lit(1).alias("_n"))
    inside = times.where("_gap is not null").select(*key, "_x", "_gap", F.lit(1).alias("_n"))
    out = inside.unionByName(between).groupBy(*key).agg(
        F.sum("_n").cast("long").alias("connections"), F.min("_x").alias("_first"), F.max("_x").alias("_last"),
        F.stddev_pop(F.col("_gap") / _US).alias("_spread")).where(F.col("connections") >= min_connections)
    mean = (F.col("_last") - F.col("_first")) / _US / (F.col("connections") - 1)
    return out.select(*key, "connections", F.timestamp_micros("_first").alias("first_seen"),
                      F.timestamp_micros("_last").alias("last_seen"), mean.alias("mean_gap"),
                      (F.col("_spread") / mean).alias("variation"))
