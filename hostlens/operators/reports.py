"""Report tables for analysts: top-k lists, breakdowns, histograms and totals.

Top-k lists sort with a total order (explicit tie-breakers) and ``limit``,
which Spark plans as a per-partition top-k merged on one task, so only
k rows per partition ever move. Ranks are numbered after the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions.time import utc_text


def ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def threat_timeline(suspicious: DataFrame) -> DataFrame:
    """Suspicious host windows per window start, in time order, without gap filling."""
    return (suspicious.groupBy("time_window").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("time_window"))


def top_suspicious_hosts(suspicious: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most suspicious windows (ties by name)."""
    counts = suspicious.groupBy("_host").agg(F.count(F.lit(1)).alias("windows"))
    top = ranked_top(counts, [F.col("windows").desc(), F.col("_host").asc()], k)
    return top.select("rank", "_host", "windows")


def event_id_label(event_id: Column) -> Column:
    """Readable label of an event type code; unknown codes read as their digits."""
    labels = F.create_map(*(x for eid, label in C.EVENT_ID_LABELS.items()
                            for x in (F.lit(eid).cast("bigint"), F.lit(label))))
    return F.coalesce(F.try_element_at(labels, event_id), event_id.cast("string"))


def event_id_distribution(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null event IDs with counts and labels."""
    counts = (events.where(F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("count")))
    top = ranked_top(counts, [F.col("count").desc(), F.col("event_id").asc()], k)
    return top.select("rank", "event_id", "count", event_id_label(F.col("event_id")).alias("label"))


def rule_breakdown(detected: DataFrame) -> DataFrame:
    """Total hits of every rule, zeros included: one aggregate, then unpivoted."""
    totals = detected.agg(*(F.count_if(F.col(r.flag)).alias(r.flag) for r in C.RULES))
    stacked = F.explode(F.array(*(
        F.struct(F.lit(r.label).alias("rule"), F.col(r.flag).alias("hits")) for r in C.RULES)))
    return totals.select(stacked.alias("r")).select("r.rule", "r.hits").orderBy("hits", "rule")


def score_histogram(scored: DataFrame, normal_bins: int = 30, anomaly_bins: int = 20) -> DataFrame:
    """Equal-width histograms of window scores, one per class.

    Bin ``b`` of a class covers ``[lower, upper)`` of its own score range;
    the last bin also holds the maximum; a class whose scores are all equal
    has one bin with ``lower = upper``. The per-class range is a two-row
    aggregate joined back by broadcast.
    """
    cls = F.when(F.col("is_anomaly"), F.lit("anomaly")).otherwise(F.lit("normal"))
    points = scored.select(cls.alias("class"), F.col("anomaly_score").alias("s"))
    ranges = points.groupBy("class").agg(F.min("s").alias("lo"), F.max("s").alias("hi")).withColumn(
        "bins", F.when(F.col("class") == "anomaly", F.lit(anomaly_bins)).otherwise(F.lit(normal_bins)))
    # The edges are computed once; rows find their bin by comparing with them.
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    edges = F.when(F.col("hi") == F.col("lo"), F.array("lo", "hi")).otherwise(F.transform(
        F.sequence(F.lit(0), "bins"), lambda i: F.when(i == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + i * width)))
    joined = points.join(F.broadcast(ranges.select("class", edges.alias("edges"))), "class")
    reached = F.size(F.filter("edges", lambda edge: edge <= F.col("s")))
    counted = joined.withColumn("bin", F.least(reached, F.size("edges") - 1)).groupBy("class", "bin", "edges").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(
        "class", F.col("bin").cast("long").alias("bin"), F.col("edges")[F.col("bin") - 1].alias("lower"),
        F.col("edges")[F.col("bin")].alias("upper"), "count").orderBy("class", "bin")


def top_windows(scored: DataFrame, suspicious_count: int, k: int = 15) -> DataFrame:
    """The ``k`` most severe suspicious windows, formatted for the analyst table.

    With no suspicious window, all windows are ranked instead.
    """
    pool = scored
    if suspicious_count > 0:
        pool = scored.where(F.col("is_anomaly") | (F.col("rule_score") > 0))
    order = [F.col("severity_score").desc(), F.col("_host").asc(), F.col("time_window").asc()]
    top = ranked_top(pool, order, k)
    return top.select(
        "rank",
        utc_text(top, F.col("time_window"), "yyyy-MM-dd HH:mm").alias("time_window"),
        "_host", "severity",
        F.bround("severity_score", 1).alias("severity_score"),
        F.bround("anomaly_score", 3).alias("anomaly_score"),
        "top_reasons",
    )


def score_band(score: Column) -> Column:
    """``high`` above 1, ``medium`` at 1, ``low`` otherwise."""
    return F.when(score > 1, F.lit("high")).when(score == 1, F.lit("medium")).otherwise(F.lit("low"))


def top_threat_events(threats: DataFrame, detected: DataFrame, threat_count: int,
                      k: int = 20) -> DataFrame:
    """The ``k`` threat events with the highest event rule score, formatted.

    With no threat event, all detected events are ranked with severity
    shown as an em dash.
    """
    if threat_count > 0:
        pool = threats.select("event_time", "_host", "event_id", "_process", "_parent",
                              "rule_score", "severity")
    else:
        pool = detected.select("event_time", "_host", "event_id", "_process", "_parent",
                               "rule_score", F.lit(C.NO_REASON).alias("severity"))
    order = [F.col("rule_score").desc(), F.col("event_time").asc(), F.col("_host").asc(),
             F.col("event_id").asc(), F.col("_process").asc(), F.col("_parent").asc()]
    top = ranked_top(pool, order, k)
    return top.select(
        "rank",
        utc_text(top, F.col("event_time"), "yyyy-MM-dd HH:mm:ss").alias("time"),
        "event_id",
        F.right("_process", F.lit(50)).alias("process"),
        F.right("_parent", F.lit(40)).alias("parent"),
        "rule_score",
        score_band(F.col("rule_score")).alias("band"),
        "severity",
    )


def summary_kpis(scored: DataFrame) -> DataFrame:
    """One row of headline totals, all from the scored window table.

    Events, hosts and threat events are sums and a distinct count over
    windows, so no event-level scan or join is needed.
    """
    suspicious = F.col("is_anomaly") | (F.col("rule_score") > 0)
    return scored.agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.count_distinct("_host").alias("total_hosts"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if("is_anomaly").alias("anomalous_windows"),
        F.count_if(suspicious).alias("suspicious_windows"),
        F.coalesce(F.sum(F.when(suspicious, F.col("total_events"))), F.lit(0)).cast("long")
        .alias("threat_events"),
        F.coalesce(F.sum("encoded_cmd_count"), F.lit(0)).cast("long").alias("encoded_commands"),
        F.coalesce(F.sum("lsass_access_count"), F.lit(0)).cast("long").alias("lsass_accesses"),
    )


def feature_deviation(scored: DataFrame, features: Sequence[str] = C.MODEL_FEATURES) -> DataFrame:
    """Per feature, |mean over anomalous windows - mean over all windows|, ranked ascending.

    One aggregate over the window table, unpivoted into one row per
    feature. With no anomalous window every deviation is null.
    """
    aggs = []
    for f in features:
        v = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs.append(F.abs(F.avg(F.when(F.col("is_anomaly"), v)) - F.avg(v)).alias(f))
    wide = scored.agg(*aggs)
    stacked = F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("deviation")) for f in features)))
    long = wide.select(stacked.alias("d")).select("d.feature", "d.deviation")
    order = [F.col("deviation").asc_nulls_last(), F.col("feature").asc()]
    return long.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")).select(
        "rank", "feature", "deviation")


def ranked_groups(detected: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` values of ``key`` with the most events, with host spread and alerts.

    Distinct hosts are counted in two aggregation steps (key and host first,
    then key), so no group ever holds a set of hosts.
    """
    per_host = detected.groupBy(key, "_host").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_alert").alias("alerts"))
    per_key = per_host.groupBy(key).agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("alerts").cast("long").alias("alerts"))
    top = ranked_top(per_key, [F.col("events").desc(), F.col(key).asc()], k)
    return top.select("rank", key, "events", "hosts", "alerts")
