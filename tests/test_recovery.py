"""Incomplete tables, odd inputs and ties that must not change or lose rows."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from hostlens.operators.graph import process_nodes
from hostlens.operators.reports import score_histogram
from hostlens.operators.stats import kth_smallest
from hostlens.session import table_exists


def test_a_table_counts_only_once_committed(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not table_exists(spark, path)
    spark.range(3).write.parquet(path)
    assert table_exists(spark, path)
    Path(path, "_SUCCESS").unlink()
    assert not table_exists(spark, path)


def test_ranks_among_values_that_repeat_often(spark):
    df = spark.range(6000).select((F.col("id") % 2).cast("double").alias("s"))
    assert kth_smallest(df, "s", [2999, 3000], collect_limit=1) == [0.0, 1.0]
    assert kth_smallest(df, "s", [0, 5999], collect_limit=50) == [0.0, 1.0]


def test_last_histogram_edge_is_the_maximum(spark):
    scores = [0.1 + 0.7 * k / 97 for k in range(98)]
    rows = score_histogram(spark.createDataFrame([(False, s) for s in scores], "is_anomaly boolean, anomaly_score double"))
    last = rows.orderBy(F.desc("bin")).first()
    assert last["upper"] == max(scores) and rows.agg(F.sum("count")).first()[0] == len(scores)


def test_a_known_parent_wins_a_tie(spark):
    rows = [(1, "g", None, "a", 5, False), (1, "g", "p", "b", 5, True)]
    nodes = process_nodes(spark.createDataFrame(
        rows, "event_id int, process_guid string, parent_process_guid string, _process string, event_time int, is_alert boolean"))
    assert [tuple(r) for r in nodes.select("guid", "parent", "process", "alert").collect()] == [("g", "p", "b", True)]
