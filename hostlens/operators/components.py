"""Connected components of large graphs by min-label stars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.session import materialize


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a``, ``b``; any order).

    A component is named by its smallest node. Edges are turned into stars
    around ever smaller neighbours until nothing changes; the number of rounds
    grows with the logarithm of the longest path. Every round is two grouped
    minimums and joins, so a node with very many edges is no burden to a task.
    ``store`` writes each round's edges and reads them back.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                  "components")
    before = None
    while True:
        # Larger neighbours move to the smallest node around.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours, and the node itself, do the same.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(small.union(least.select("u", "m")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
