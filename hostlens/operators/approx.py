"""Small-memory estimates for very large inputs.

Each estimate is a mergeable sketch aggregated partially on every task and
merged after the shuffle, so memory per group stays fixed however many rows
feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.time import utc_date


def approx_distinct_per_host(normalized: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct processes, users and command lines per host and UTC day.

    HyperLogLog sketches with 2**``lg_config_k`` buckets (about 0.8 %
    standard error at the default). Small sets stay in the sketch's exact
    list mode, so counts under a few hundred come out exact.
    """
    def est(col: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("long")

    return normalized.groupBy("_host", utc_date(F.col("event_time")).alias("day")).agg(
        est("_process").alias("processes"), est("_user").alias("users"), est("_cmd").alias("commands"))


def cmd_length_quantiles(detected: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of command length per host.

    Greenwald-Khanna summaries; each returned value is an actual command
    length whose rank is within count / ``accuracy`` of the exact rank.
    """
    q = F.percentile_approx("cmd_len", [0.5, 0.9, 0.99], accuracy)
    per_host = detected.groupBy("_host").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return per_host.select("_host", "events", *(
        F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))))


def approx_anomaly_threshold(scored: DataFrame, quantile: float = 0.05,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate ``quantile`` score threshold and the windows strictly below it.

    For window tables too large for an exact percentile: one sketch pass
    finds the threshold, one filter pass counts the flagged windows.
    """
    t = scored.agg(F.percentile_approx("anomaly_score", quantile, accuracy)).first()[0]
    return scored.agg(F.lit(t).cast("double").alias("threshold"),
                      F.count_if(F.col("anomaly_score") < F.lit(t)).alias("flagged"))


def heavy_hitter_command_lines(normalized: DataFrame, k: int = 20, min_share: float = 0.006,
                               tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` command lines whose estimated count is at least ``min_share`` of N.

    N counts the events with a known command line. One pass keeps a
    frequent-items sketch of ``tracked`` lines; its estimates are off by far
    less than 0.1 % of N, so every line above 1 % of N is found.
    """
    cmds = normalized.where(F.col("_cmd") != F.lit("UNKNOWN"))
    top = cmds.agg(F.expr(f"approx_top_k(_cmd, {k}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = top.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("_cmd"),
                                                                F.col("t.count").alias("est_count"))
    return found.where(F.col("est_count") >= F.col("n") * min_share).drop("n")
