"""Compare the distributions of features before and after a point in time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.session import materialize


def feature_drift(windows: DataFrame, cutoff: dt.datetime, features: Sequence[str] = C.MODEL_FEATURES,
                  slices: int = 200) -> DataFrame:
    """How far each feature has moved from the windows before ``cutoff`` to the later ones.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic: the
    largest difference between the two cumulative shares. Windows are counted
    per distinct value first. Values are then ordered inside ``slices`` ranges
    of each feature, and the ranges' totals are added up, so no task orders a
    whole feature; where the ranges end has no influence on the result. Without
    windows on one side, its mean and the distance are null.
    """
    is_new = F.col("time_window") >= F.lit(cutoff)
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                 for f in features)))
    counts = materialize(
        windows.select(is_new.alias("is_new"), values.alias("v")).groupBy("v.feature", "v.value")
        .agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")), "feature_values")
    ends = [i / slices for i in range(1, slices)]
    ranges = counts.groupBy("feature").agg(
        F.percentile_approx("value", ends).alias("ends"), F.sum("old").alias("all_old"), F.sum("new").alias("all_new"),
        (F.sum(F.col("value") * F.col("old")) / F.nullif(F.sum("old"), F.lit(0))).alias("training_mean"),
        (F.sum(F.col("value") * F.col("new")) / F.nullif(F.sum("new"), F.lit(0))).alias("new_mean"))
    placed = counts.join(F.broadcast(ranges.select("feature", "ends")), "feature").withColumn(
        "slice", F.size(F.filter("ends", lambda end: end < F.col("value")))).drop("ends")
    inside = Window.partitionBy("feature", "slice").orderBy("value")
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("feature", "slice").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "feature", "slice", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")))
    upto = placed.select("feature", "slice", *(F.sum(c).over(inside).alias(c) for c in ("old", "new"))).join(
        F.broadcast(before), ["feature", "slice"]).join(F.broadcast(ranges), "feature")
    share = {c: (F.col(c) + F.col(f"{c}_before")) / F.nullif(F.col(f"all_{c}"), F.lit(0)) for c in ("old", "new")}
    found = upto.groupBy("feature").agg(F.max(F.abs(share["old"] - share["new"])).alias("distance"))
    every = windows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return every.join(ranges.join(found, "feature"), "feature", "left").select(
        "feature", "training_mean", "new_mean", "distance")
