"""Graph jobs: process ancestry and lateral-movement reach.

Both iterate joins on the cluster and cut lineage after every round by
writing the round's table to the shared folder, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import canonical_host
from hostlens.session import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "graph_rounds")


def process_nodes(detected: DataFrame) -> DataFrame:
    """One row per process GUID of creation events: parent, process image, alert.

    A node's parent and image come from its earliest creation row (ties:
    smallest known parent GUID, then image); it is an alert if any of its rows is.
    """
    rows = detected.where((F.col("event_id") == C.EID_PROCESS_CREATE)
                          & F.col("process_guid").isNotNull())
    order = F.struct("event_time", F.col("parent_process_guid").isNull().alias("no_parent"),
                     "parent_process_guid", "_process")
    return rows.groupBy(F.col("process_guid").alias("guid")).agg(
        F.min_by("parent_process_guid", order).alias("parent"),
        F.min_by("_process", order).alias("process"),
        F.max(F.col("is_alert").cast("int")).cast("boolean").alias("alert"))


def process_lineage(detected: DataFrame) -> DataFrame:
    """Follow parent GUIDs from each process to its oldest known ancestor.

    Pointer doubling: every node keeps the furthest ancestor reached so far,
    the steps to it, whether any node on the way is an alert, and the next
    node after it. Each round jumps to the state of that next node, doubling
    the covered path, so a chain of depth d needs about log2(d) rounds. A
    parent that is not a node (or the node itself) ends the path. Paths that
    run into a cycle stop before revisiting a node; those rare nodes are
    finished by a bounded step-by-step walk.
    """
    nodes = process_nodes(detected).transform(_cut)
    edges = nodes.alias("n").join(
        nodes.select(F.col("guid").alias("p")).alias("q"), F.col("n.parent") == F.col("q.p"), "left")
    state = edges.select(
        F.col("guid").alias("v"), F.col("guid").alias("far"), F.lit(0).cast("long").alias("steps"),
        F.col("alert").alias("any_alert"),
        F.when(F.col("p") != F.col("guid"), F.col("p")).alias("next"),
    ).transform(_cut)
    n_nodes = state.count()
    # Finished nodes never change. Each round writes only its join result
    # (the nodes open at its start); the finished rows of all rounds are a
    # union of those tables, and the open ones a filter of the latest.
    finished = [state.where(F.col("next").isNull())]
    open_rows = state.where(F.col("next").isNotNull())
    # Steps double each round, so rows that stay open soon exceed any path without a cycle.
    while not open_rows.where(F.col("steps") <= n_nodes).isEmpty():
        known = open_rows
        for part in finished:
            known = known.unionByName(part)
        hop = known.select(
            F.col("v").alias("u"), F.col("far").alias("u_far"), F.col("steps").alias("u_steps"),
            F.col("any_alert").alias("u_alert"), F.col("next").alias("u_next"))
        advanced = open_rows.join(hop, F.col("next") == F.col("u")).select(
            "v", F.col("u_far").alias("far"), (F.col("steps") + 1 + F.col("u_steps")).alias("steps"),
            (F.col("any_alert") | F.col("u_alert")).alias("any_alert"),
            F.col("u_next").alias("next")).transform(_cut)
        finished.append(advanced.where(F.col("next").isNull()))
        open_rows = advanced.where(F.col("next").isNotNull())
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    cyclic = open_rows.select("v")
    if not cyclic.isEmpty():
        done = done.unionByName(_walk_with_path(nodes, cyclic))
    roots = nodes.select(F.col("guid").alias("far"), F.col("process").alias("root_process"))
    return done.join(roots, "far").select(
        F.col("v").alias("process_guid"), F.col("steps").alias("depth"),
        F.col("far").alias("root_guid"), "root_process",
        F.col("any_alert").alias("alert_in_chain"))


def process_tree_alerts(lineage: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per root process: tree size, depth, and how many of its processes alerted.

    ``lineage`` is ``process_lineage`` output and ``nodes`` ``process_nodes``;
    one aggregation per root, so a huge tree costs one partial row per task.
    """
    own = nodes.select(F.col("guid").alias("process_guid"), F.col("alert").alias("_own_alert"))
    return (lineage.join(own, "process_guid")
            .groupBy("root_guid", "root_process")
            .agg(F.count(F.lit(1)).alias("processes"),
                 F.max("depth").alias("max_depth"),
                 F.count_if("_own_alert").alias("alerting_processes"))
            .withColumn("has_alert", F.col("alerting_processes") > 0))


def ancestors(parents: DataFrame) -> DataFrame:
    """``node, above``: each node with itself and all nodes that following parents leads to, each once.

    ``parents`` has ``node, parent``; a parent that is no node is ignored. Every round doubles the length of the paths, so
    their number grows with the logarithm of the depth, in cycles as well.
    """
    nodes = parents.select(F.col("node").alias("parent"))
    jump = parents.join(nodes, "parent", "left_semi").select("node", "parent").transform(_cut)
    pairs = parents.select("node", F.col("node").alias("above")).transform(_cut)
    size, before = pairs.count(), -1
    while size != before:
        # Paths of up to n steps, and those that begin n steps higher.
        higher = jump.join(pairs.withColumnsRenamed({"node": "parent"}), "parent").select("node", "above")
        pairs = pairs.union(higher).distinct().transform(_cut)
        jump = jump.join(jump.select(F.col("node").alias("parent"), F.col("parent").alias("next")), "parent").select(
            "node", F.col("next").alias("parent")).transform(_cut)
        size, before = pairs.count(), size
    return pairs


def process_tree_activity(events: DataFrame) -> DataFrame:
    """What each process and everything it started did, to judge a launch by its consequences.

    ``events`` name the acting process in ``process_guid``. A process's parent
    is that of its earliest creation record; processes without one have none.
    Records are first summed up for each process, so that only sums and
    distinct addresses are handed up to its ancestors. Repeated records count.
    """
    rows = events.where(F.col("process_guid").isNotNull()).withColumn("node", F.col("process_guid"))
    code = F.col("event_id")
    order = F.struct(F.col("event_time").isNull(), "event_time", F.col("parent_process_guid").isNull(), "parent_process_guid")
    nodes = rows.groupBy("node").agg(
        F.min(F.when(code == C.EID_PROCESS_CREATE, order))["parent_process_guid"].alias("parent"),
        F.count_if(code == C.EID_NETWORK_CONNECT).alias("connections"),
        F.count_if(code == C.EID_FILE_CREATE).alias("files_created"),
        F.count_if((code == C.EID_PROCESS_ACCESS) & F.lower("target_image").contains("lsass")).alias("lsass_accesses"),
    ).transform(_cut)
    above = ancestors(nodes.select("node", "parent"))
    sums = above.join(nodes, "node").groupBy("above").agg(
        F.count("*").alias("processes"), *(F.sum(c).alias(c) for c in ("connections", "files_created", "lsass_accesses")))
    peers = rows.where((code == C.EID_NETWORK_CONNECT) & F.col("destination_ip").isNotNull()).select("node", "destination_ip")
    reached = (above.join(peers.distinct(), "node").select("above", "destination_ip").distinct()
               .groupBy("above").agg(F.count("*").alias("destinations")))
    return sums.join(reached, "above", "left").select(
        F.col("above").alias("process_guid"), "processes", "connections",
        F.coalesce("destinations", F.lit(0).cast("long")).alias("destinations"), "files_created", "lsass_accesses")


def _walk_with_path(nodes: DataFrame, start: DataFrame) -> DataFrame:
    """Step-by-step walk, remembering the path, for nodes whose chain has a cycle."""
    parent = nodes.select(F.col("guid").alias("u"), F.col("parent").alias("u_parent"),
                          F.col("alert").alias("u_alert"))
    state = start.join(nodes, F.col("v") == F.col("guid")).select(
        "v", F.col("guid").alias("far"), F.array("guid").alias("path"),
        F.col("alert").alias("any_alert"), F.col("parent").alias("next"))
    finished = None
    while True:
        step = state.join(parent, F.col("next") == F.col("u"), "left")
        stop = F.col("u").isNull() | F.array_contains("path", F.col("next"))
        ended = step.where(stop).select("v", "far", "path", "any_alert")
        finished = ended if finished is None else finished.unionByName(ended)
        state = step.where(~stop).select(
            "v", F.col("u").alias("far"), F.concat("path", F.array("u")).alias("path"),
            (F.col("any_alert") | F.col("u_alert")).alias("any_alert"),
            F.col("u_parent").alias("next")).transform(_cut)
        if state.isEmpty():
            break
    return finished.select("v", "far", (F.size("path") - 1).cast("long").alias("steps"),
                           "any_alert", F.lit(None).cast("string").alias("next"))


def lateral_movement_reach(detected: DataFrame) -> DataFrame:
    """Hosts reachable over observed network connections from compromised-looking hosts.

    Seeds are hosts with a hack-tool or LSASS-access event. Edges run from a
    host to each destination host it connected to (event 3), names folded
    to canonical form. Breadth-first search as iterated joins: each round
    extends the frontier by one hop and keeps, per newly reached host, the
    smallest seed name among its predecessors, which is the smallest of all
    nearest seeds.
    """
    src = canonical_host(F.col("_host"))
    dst = canonical_host(F.col("destination_hostname"))
    edges = (detected.where((F.col("event_id") == C.EID_NETWORK_CONNECT)
                            & F.col("destination_hostname").isNotNull())
             .select(src.alias("src"), dst.alias("dst"))
             .where((F.col("src") != F.col("dst")) & (F.col("src") != "unknown")
                    & (F.col("dst") != "unknown"))
             .distinct().transform(_cut))
    seeds = (detected.where(F.col("f_hack_tool") | F.col("f_lsass_access"))
             .select(canonical_host(F.col("_host")).alias("host"))
             .where(F.col("host") != "unknown").distinct())
    reached = seeds.select("host", F.lit(0).cast("long").alias("hops"),
                           F.col("host").alias("seed")).transform(_cut)
    frontier = reached
    for hop in count(1):
        step = frontier.join(edges, F.col("host") == F.col("src")).groupBy(
            F.col("dst").alias("host")).agg(F.min("seed").alias("seed"))
        new = step.join(reached.select("host"), "host", "left_anti").select(
            "host", F.lit(hop).cast("long").alias("hops"), "seed").transform(_cut)
        if new.isEmpty():
            break
        reached = reached.unionByName(new).transform(_cut)
        frontier = new
    return reached
