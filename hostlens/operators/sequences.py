"""Attack sequences: an encoded command, then an LSASS access, then a connection.

Sequences of a host must not overlap, and the one that ends first is taken, so
every choice depends on the one before. To keep a busy host from being one task,
time is cut into slices as long as a sequence may last. For each slice one
computes where the last sequence in it ends, for any end of the one before it.
These small tables are chained per host, and all slices then choose their
sequences independently.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import canonical_host
from hostlens.session import materialize, ship_code

NEVER = np.iinfo(np.int64).min


def possible_chains(detected: DataFrame, within: dt.timedelta) -> DataFrame:
    """``host, slice, command, access, connection``: per command, its earliest end and the latest access before that.

    Times are in microseconds. No other sequence can be the first to end after
    any given time. Rows come once per slice that a command reaches into.
    """
    span = within // dt.timedelta(microseconds=1)
    host = canonical_host(F.col("_host"))
    steps = detected.select(
        host.alias("host"), F.unix_micros("event_time").alias("t"), F.col("f_encoded_cmd").alias("is_command"),
        F.col("f_lsass_access").alias("is_access"), F.col("event_id").eqNullSafe(F.lit(C.EID_NETWORK_CONNECT)).alias("is_connection"))
    kinds = ("is_command", "is_access", "is_connection")
    # In this order, the canonical host is worked out for steps only, not for all events.
    steps = materialize(steps.where("(is_connection or is_access or is_command) and host != 'unknown'")
                        .groupBy("host", "t").agg(*[F.max(k).alias(k) for k in kinds]), "attack_steps")
    # Commands and accesses also count for connections in the next slice.
    own = F.floor(F.col("t") / span)
    openings = steps.where("is_command or is_access").select(
        "host", F.explode(F.array(own, own + 1)).alias("slice"), "t", "is_command", "is_access",
        F.lit(False).alias("is_connection"))
    open_slices = (openings.groupBy("host", "slice").agg(F.max("is_command").alias("c"), F.max("is_access").alias("a"))
                   .where("c and a").select("host", "slice"))
    endings = steps.where("is_connection").select("host", own.alias("slice"), "t", F.lit(False).alias("is_command"),
                                                  F.lit(False).alias("is_access"), "is_connection")
    earlier = Window.partitionBy("host", "slice").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    command = F.max(F.when(F.col("is_command"), F.col("t"))).over(earlier)
    access = F.max(F.when(F.col("is_access"), F.struct(F.col("t").alias("access"), "command"))).over(earlier)
    return (openings.union(endings).join(open_slices, ["host", "slice"], "left_semi")
            .withColumn("command", command).withColumn("last", access)
            .where(F.col("is_connection") & (F.col("last.command") >= F.col("t") - span))
            .groupBy("host", "slice", F.col("last.command").alias("command"))
            .agg(F.min(F.struct(F.col("t").alias("connection"), F.col("last.access").alias("access"))).alias("end"))
            .select("host", "slice", "command", "end.access", "end.connection"))


def slice_exits(commands: pd.Series, connections: pd.Series) -> pd.DataFrame:
    """When the last sequence of each slice ends, by the end of the one before: ``exits[i]`` if that is below ``untils[i]``."""
    slices = []
    for begin, end in zip(commands, connections):
        follow = np.searchsorted(begin, end, "right")
        last = end.copy()
        for i in reversed(range(len(last))):
            if follow[i] < len(last):
                last[i] = last[follow[i]]
        keep = np.append(last[1:] != last[:-1], True)
        slices.append((begin[keep], last[keep]))
    return pd.DataFrame(slices, columns=["untils", "exits"])


def slice_entries(slices: pd.DataFrame) -> pd.DataFrame:
    """When the sequence before each slice of a host ended."""
    slices, entries, entry = slices.sort_values("slice"), [], NEVER
    for untils, exits in zip(slices["untils"], slices["exits"]):
        entries.append(entry)
        at = np.searchsorted(untils, entry, "right")
        entry = int(exits[at]) if at < len(exits) else entry
    return pd.DataFrame({"host": slices["host"], "slice": slices["slice"], "entry": entries})


def chosen_chains(commands: pd.Series, connections: pd.Series, entries: pd.Series) -> pd.Series:
    """Positions of the sequences taken in each slice, each the first to end after the one before."""
    slices = []
    for begin, end, entry in zip(commands, connections, entries):
        taken, at = [], int(np.searchsorted(begin, entry, "right"))
        while at < len(begin):
            taken.append(at)
            at = int(np.searchsorted(begin, end[at], "right"))
        slices.append(taken)
    return pd.Series(slices, dtype=object)


def attack_chains(detected: DataFrame, within: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """``host, command_time, access_time, connection_time`` of all sequences, none of a host's overlapping.

    Times rise strictly, and the connection comes at most ``within`` after the
    command. Of sequences that end together, the one with the latest access is
    taken, then that with the latest command. Hosts are canonical; unknown ones
    are left out.
    """
    ship_code(detected.sparkSession)
    # One row per slice, so that Python gets many at once: a call for each would cost far more than its work.
    chains = F.sort_array(F.collect_list(F.struct("command", "connection", "access")))
    slices = materialize(possible_chains(detected, within).groupBy("host", "slice").agg(chains.alias("chains")), "attack_chains")
    exits = F.pandas_udf(slice_exits, "untils array<long>, exits array<long>")
    entries = (slices.select("host", "slice", exits("chains.command", "chains.connection").alias("last"))
               .select("host", "slice", "last.*")
               .groupBy("host").applyInPandas(slice_entries, "host string, slice long, entry long"))
    chosen = F.pandas_udf(chosen_chains, "array<int>")
    taken = (slices.join(entries, ["host", "slice"])
             .withColumn("taken", chosen("chains.command", "chains.connection", "entry"))
             .select("host", F.inline(F.transform("taken", lambda at: F.col("chains")[at]))))
    return taken.select("host", *[F.timestamp_micros(c).alias(f"{c}_time") for c in ("command", "access", "connection")])
