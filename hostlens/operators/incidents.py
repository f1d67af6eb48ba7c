"""Join critical host windows into incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import canonical_host
from hostlens.operators.components import connected_components
from hostlens.session import materialize

CRITICAL_FLAGS = ("f_hack_tool", "f_attack_sig", "f_lsass_access")


def build_incidents(detected: DataFrame) -> DataFrame:
    """Incidents: critical host windows that touch in time or over the network.

    A window is critical if its events set at least two of
    :data:`CRITICAL_FLAGS`. It is linked to the host's next window, and to the
    same or next window of any host that it connects to, if those are critical
    too. Only critical windows and distinct connections between hosts take
    part in joins, so the raw events are grouped and never paired.
    """
    events = detected.withColumn("host", canonical_host(F.col("_host"))).where("host != 'unknown'")
    any_flag = F.lit(False)
    for flag in CRITICAL_FLAGS:
        any_flag = any_flag | F.col(flag)
    kinds = sum((F.bool_or(flag).cast("int") for flag in CRITICAL_FLAGS), F.lit(0))
    nodes = materialize(
        events.where(any_flag).groupBy("time_window", "host")
        .agg(F.count(F.lit(1)).alias("critical_events"), kinds.alias("kinds")).where("kinds >= 2")
        .select(F.struct("time_window", "host").alias("node"), "critical_events"), "critical_windows")

    def window(start: str, host: str) -> Column:
        return F.struct(F.col(start).alias("time_window"), F.col(host).alias("host"))

    following = F.col("time_window") + F.expr(f"interval {C.WINDOW_SECONDS} seconds")
    calls = (events.where((F.col("event_id") == C.EID_NETWORK_CONNECT) & F.col("destination_hostname").isNotNull())
             .select("time_window", "host", canonical_host(F.col("destination_hostname")).alias("other")).distinct())
    own = nodes.select("node.*").select("time_window", "host", F.col("host").alias("other"))
    links = (calls.union(own).withColumn("later", F.explode(F.array(F.col("time_window"), following)))
             .select(window("time_window", "host").alias("a"), window("later", "other").alias("b")).where("a != b"))
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("node").alias(end)), end, "left_semi")
    groups = connected_components(links)
    return (nodes.join(groups, "node", "left")
            .groupBy(F.coalesce("component", "node").alias("first"))
            .agg(F.max("node.time_window").alias("last_window"),
                 F.sort_array(F.collect_set("node.host")).alias("hosts"),
                 F.count(F.lit(1)).alias("windows"), F.sum("critical_events").alias("critical_events"))
            .select(F.col("first.time_window").alias("first_window"), F.col("first.host").alias("first_host"),
                    "last_window", "hosts", "windows", "critical_events"))
