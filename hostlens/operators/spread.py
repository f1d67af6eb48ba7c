"""How programs spread over hosts from day to day, from small stored summaries.

A day's hosts are kept per program as a theta sketch, a sample of hashed names
with a fixed maximum size. Sketches can be subtracted, so new hosts are counted
without reading the events of either day again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import canonical_host, utc_date

# Up to 2 ** 14 hosts are counted exactly; beyond, the standard error is below 1 %.
SKETCH_BITS = 14


def daily_program_hosts(normalized: DataFrame) -> DataFrame:
    """``program, day, seen``: a sketch of the hosts that ran a program on a UTC day."""
    runs = normalized.select(F.lower("_process").alias("program"), utc_date(F.col("event_time")).alias("day"),
                             canonical_host(F.col("_host")).alias("host"))
    return (runs.where("program != 'unknown' and host != 'unknown'").groupBy("program", "day")
            .agg(F.theta_sketch_agg("host", SKETCH_BITS).alias("seen")))


def program_spread(daily: DataFrame) -> DataFrame:
    """``program, day, hosts, new_hosts``: how many hosts ran a program, and how many had not the day before.

    ``daily`` holds one sketch per program and day.
    """
    order = Window.partitionBy("program").orderBy("day")
    before = F.when(F.lag("day").over(order) == F.date_sub("day", 1), F.lag("seen").over(order))
    return daily.withColumn("before", before).select(
        "program", "day", F.theta_sketch_estimate("seen").alias("hosts"),
        F.coalesce(F.theta_sketch_estimate(F.theta_difference("seen", "before")), F.theta_sketch_estimate("seen")).alias("new_hosts"))
