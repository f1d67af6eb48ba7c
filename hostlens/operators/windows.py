"""Host-window summaries: the behavioural features and rule evidence.

All of these are one grouped aggregation each. Spark aggregates partially
on the map side, so a host that sends a large share of all rows (a domain
controller, say) shuffles only one partial row per window and task.
Distinct counts use ``collect_set``, which plans a single exchange; the sets
hold the distinct values of one window only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import canonical_host, floor_to_seconds

WINDOW_KEYS = ("_host", "time_window")

# What ``host_window_features`` reads of an event.
WINDOW_INPUTS = (*WINDOW_KEYS, "event_id", *C.FLAG_COLUMNS, "_process", "_parent", "_user",
                 "cmd_len", "proc_depth", "is_system_ctx")


def _distinct_count(col: str) -> Column:
    return F.size(F.collect_set(col)).cast("long")


def window_feature_aggregates() -> list[Column]:
    """The 24 feature aggregates, in model order."""
    aggs = [F.count(F.lit(1)).alias("total_events")]
    aggs += [F.count_if(F.col("event_id") == eid).alias(name) for name, eid in C.EVENT_TYPE_COUNTS]
    aggs += [F.count_if(F.col(r.flag)).alias(r.count) for r in C.RULES]
    aggs += [
        _distinct_count("_process").alias("unique_processes"),
        _distinct_count("_parent").alias("unique_parents"),
        _distinct_count("_user").alias("unique_users"),
        F.avg("cmd_len").alias("avg_cmd_len"),
        F.max("cmd_len").cast("long").alias("max_cmd_len"),
        F.avg("proc_depth").alias("avg_proc_depth"),
        F.sum("is_system_ctx").cast("long").alias("system_ctx_count"),
    ]
    return aggs


def host_window_features(events: DataFrame) -> DataFrame:
    """One row per (``_host``, ``time_window``) holding the 24 model features.

    Input: detected events with event features. Empty windows give no row;
    host names are compared exactly. No output value is null.
    """
    out = events.groupBy(*WINDOW_KEYS).agg(*window_feature_aggregates())
    return out.select(*WINDOW_KEYS, *C.MODEL_FEATURES)


def rule_evidence_columns(counts_prefix: str = "") -> dict[str, Column]:
    """Weighted rule score and the ordered reason text over rule count columns."""
    def count(rule_name: str) -> Column:
        return F.col(counts_prefix + C.RULES_BY_NAME[rule_name].count)

    score = None
    for rule in C.RULES:
        if rule.weight:
            term = count(rule.name).cast("double") * F.lit(float(rule.weight))
            score = term if score is None else score + term
    reasons = F.array_compact(F.array(*(
        F.when(count(name) > 0, F.lit(C.RULES_BY_NAME[name].reason)) for name in C.REASON_ORDER
    )))
    top = F.array_join(F.slice(reasons, 1, C.MAX_REASONS), ", ")
    return {
        "rule_score": score,
        "top_reasons": F.when(F.size(reasons) > 0, top).otherwise(F.lit(C.NO_REASON)),
    }


def window_rule_evidence(windows: DataFrame) -> DataFrame:
    """``rule_score`` and ``top_reasons`` for every host window.

    Weighted sum of the rule counts (LSASS access counts twice, PowerShell
    half, long commands not at all); reasons are the first four labels with
    hits, in the catalogue's reason order, or an em dash with none.
    """
    cols = rule_evidence_columns()
    return windows.select(*WINDOW_KEYS, cols["rule_score"].alias("rule_score"),
                          cols["top_reasons"].alias("top_reasons"))


def per_user_window_features(events: DataFrame) -> DataFrame:
    """Per host, user and window: volume, process creations, command rate, unsigned rate."""
    proc_creates = F.count_if(F.col("event_id") == C.EID_PROCESS_CREATE)
    out = events.groupBy("_host", "_user", "time_window").agg(
        F.count(F.lit(1)).alias("total_events"),
        proc_creates.alias("proc_create_count"),
        _distinct_count("_process").alias("unique_processes"),
        F.count_if(F.col("_cmd") != F.lit("UNKNOWN")).alias("cmd_events"),
        F.count_if(F.col("f_unsigned")).alias("_unsigned"),
    )
    return out.select(
        "_host", "_user", "time_window", "total_events", "proc_create_count",
        "unique_processes", "cmd_events",
        (F.col("total_events") / F.lit(C.WINDOW_SECONDS / 60.0)).alias("events_per_minute"),
        F.when(F.col("proc_create_count") > 0,
               F.col("_unsigned") / F.col("proc_create_count")).alias("unsigned_rate"),
    )


def canonical_host_windows(events: DataFrame) -> DataFrame:
    """Recount host windows after folding host-name variants into one host."""
    return (
        events.withColumn("canonical_host", canonical_host(F.col("_host")))
        .groupBy("canonical_host", "time_window")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if("is_alert").alias("alerts"),
            _distinct_count("_host").alias("name_variants"),
            _distinct_count("_process").alias("unique_processes"),
        )
    )


def sliding_window_features(events: DataFrame, width_seconds: int = 60,
                            slide_seconds: int = 10) -> DataFrame:
    """Host activity over sliding windows ``[s, s + width)``, ``s`` a multiple of the slide.

    Events are first aggregated per host and slide-long bucket (counts and
    the bucket's set of processes), with map-side partial aggregation. Buckets
    are dealt by host and span of time; only those at the edge of a span are
    sent twice. Each window comes from the first bucket in it, which looks ahead
    to the others, so buckets are sorted once and never copied into all the
    windows that hold them.
    """
    if width_seconds % slide_seconds:
        raise ValueError("the width must be a multiple of the slide")
    width, slide = width_seconds * 1_000_000, slide_seconds * 1_000_000
    reach = width - slide
    buckets = events.groupBy("_host", floor_to_seconds(F.col("event_time"), slide_seconds).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_alert").alias("_alerts"),
        F.count_if("f_lsass_access").alias("_lsass"), F.collect_set("_process").alias("_procs"))

    def span(start: Column) -> Column:
        return F.floor(start / F.lit(60 * width))

    at = F.col("_at")
    dealt = (buckets.withColumn("_at", F.unix_micros("_b")).drop("_b")
             .withColumn("_span", F.explode(F.array_distinct(F.array(span(at - reach), span(at)))))
             .repartition("_host", "_span"))
    by_time = Window.partitionBy("_host", "_span").orderBy("_at")
    ahead = F.collect_list(F.struct("_at", "_n", "_alerts", "_lsass", "_procs")).over(by_time.rangeBetween(0, reach))
    starts = F.filter(F.sequence(at - reach, at, F.lit(slide)), lambda start: (span(start) == F.col("_span"))
                      & (F.col("_before").isNull() | (start > F.col("_before"))))
    inside = F.filter("_ahead", lambda bucket: bucket["_at"] < F.col("_start") + width)

    def total(counts: str) -> Column:
        return F.aggregate(F.col(f"_inside.{counts}"), F.lit(0).cast("long"), lambda sum_, n: sum_ + n)

    return (
        dealt.select("_host", "_span", "_at", F.lag("_at").over(by_time).alias("_before"), ahead.alias("_ahead"))
        .select("_host", "_ahead", F.explode(starts).alias("_start"))
        .select("_host", "_start", inside.alias("_inside"))
        .select(
            "_host", F.timestamp_micros("_start").alias("window_start"),
            total("_n").alias("total_events"),
            total("_alerts").alias("alerts"),
            F.size(F.array_distinct(F.flatten("_inside._procs"))).cast("long").alias("unique_processes"),
            total("_lsass").alias("lsass_accesses"),
        )
    )
