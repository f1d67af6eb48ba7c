"""Notify responders of streaming rule hits without repeating the same alarm."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens import catalog as C
from hostlens.session import setting, ship_code
from hostlens.streaming.events import detected_stream


def rule_hits(raw_stream: DataFrame) -> DataFrame:
    """One row per event and rule it hits, at the event's arrival in microseconds.

    Events without an arrival time can't be ordered and are left out.
    """
    # Misses are dropped after the explode: compacted before it, the rules would be tested twice.
    hit = F.array(*(F.when(F.col(flag), F.lit(flag)) for flag in C.FLAG_COLUMNS))
    arrived = detected_stream(raw_stream, keep=("received_at",)).where(F.col("received_at").isNotNull())
    hits = arrived.select("_host", F.explode(hit).alias("rule"), F.unix_micros("received_at").alias("at"))
    return hits.where(F.col("rule").isNotNull())


def throttle(times: np.ndarray, quiet: int, last: int | None, held: int) -> tuple[list[tuple[int, int]], int | None, int]:
    """Which of the sorted ``times`` notify, each with the hits held back before it.

    ``last`` is the previous notification and ``held`` what was held back since.
    Returns the notifications and both values as they stand afterwards.
    """
    sent, at = [], 0
    while at < len(times):
        following = at if last is None else at + int(np.searchsorted(times[at:], last + quiet))
        held += following - at
        if following == len(times):
            break
        last = int(times[following])
        sent.append((last, held))
        held, at = 0, following + 1
    return sent, last, held


def _per_key(quiet: int) -> Callable:
    def notify(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, held = state.get if state.exists else (None, 0)
        times = np.sort(np.concatenate([batch["at"].to_numpy(np.int64) for batch in batches]))
        sent, last, held = throttle(times, quiet, last, held)
        state.update((last, held))
        yield pd.DataFrame({"_host": key[0], "rule": key[1], "at": [s[0] for s in sent],
                            "held_back": [s[1] for s in sent]})
    return notify


def notification_stream(raw_stream: DataFrame, quiet: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per notification of a host and rule, at least ``quiet`` apart.

    Hits in between are held back and counted in the next notification. The
    state of a pair is two numbers. Micro-batches must follow arrival order;
    their sizes don't matter, nor does the order within one.
    """
    ship_code(raw_stream.sparkSession)
    sent = rule_hits(raw_stream).groupBy("_host", "rule").applyInPandasWithState(
        _per_key(quiet // dt.timedelta(microseconds=1)), "_host string, rule string, at long, held_back long",
        "last long, held long", "append", "NoTimeout")
    return sent.select("_host", "rule", F.timestamp_micros("at").alias("notified_at"), "held_back")


def start_notification_sink(notifications: DataFrame, sink_path: str, checkpoint_path: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append notifications to a Parquet folder, each exactly once across restarts.

    The state is small, but each of its partitions costs a task with a Python
    worker and a commit in every batch, so there is one per core. A restarted
    stream keeps the number it began with.
    """
    spark = notifications.sparkSession
    with setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        return (notifications.writeStream.format("parquet").option("path", sink_path)
                .option("checkpointLocation", checkpoint_path).outputMode("append")
                .trigger(**(trigger or {"availableNow": True})).start())
