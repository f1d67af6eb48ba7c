"""The learning anomaly model: equal results for any batches, and planted outliers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hostlens import catalog as C
from hostlens.operators.half_space import HalfSpaceTrees
from hostlens.session import setting
from hostlens.streaming.adaptive import AdaptiveScorer

START = dt.datetime(2024, 1, 1)
SMALL = HalfSpaceTrees(tuple(C.MODEL_FEATURES), trees=16, depth=6)


@pytest.fixture(scope="module")
def windows():
    """Made-up host windows of four hours; the last hour holds one far above all others."""
    rng = np.random.default_rng(1)
    rows = [(f"h{i:02d}", START + dt.timedelta(hours=hour, minutes=5 * (i % 12)), *map(float, rng.poisson(4, len(C.MODEL_FEATURES))))
            for hour in (0, 1, 2, 5) for i in range(40)]
    return rows + [("planted", START + dt.timedelta(hours=5), *[500.0] * len(C.MODEL_FEATURES))]


def apply(spark, root, batches):
    schema = "_host string, time_window timestamp, " + ", ".join(f"{f} double" for f in C.MODEL_FEATURES)
    for k, rows in enumerate(batches):
        # A scorer of its own for each batch continues from what is stored.
        scorer = AdaptiveScorer(spark, str(root), model=SMALL)
        scorer.apply_batch(spark.createDataFrame(rows, schema).repartition(1 + k % 3), k)
    scorer.apply_batch(spark.createDataFrame(batches[0], schema), 0)
    return {(r[0], r[1]): r[2] for r in scorer.scores().collect()}


def test_scores_do_not_depend_on_batches(spark, tmp_path, windows):
    whole = apply(spark, tmp_path / "whole", [windows])
    assert len(whole) == len(windows)
    assert apply(spark, tmp_path / "parts", [windows[:30], windows[30:95], [], windows[95:130], windows[:129:-1]]) == whole
    assert {t.hour for (_, t), score in whole.items() if score is None} == {0}
    last = {host: score for (host, t), score in whole.items() if t.hour == 5}
    assert min(last, key=last.get) == "planted"


def test_later_windows_change_no_score(spark, tmp_path, windows):
    whole, early = apply(spark, tmp_path / "whole", [windows]), apply(spark, tmp_path / "early", [windows[:100]])
    assert all(whole[key] == score for key, score in early.items())


def test_scores_do_not_depend_on_the_arrow_setting(spark, tmp_path, windows):
    whole = apply(spark, tmp_path / "whole", [windows])
    with setting(spark, "spark.sql.execution.arrow.pyspark.enabled", "false"):
        assert apply(spark, tmp_path / "plain", [windows[:95], windows[95:]]) == whole


def test_counts_follow_the_splits():
    x = np.random.default_rng(2).uniform(0, 3, (50, len(C.MODEL_FEATURES)))
    counts, (feature, threshold) = SMALL.count(x), SMALL.splits
    assert (counts[:, 0] == 50).all()
    for tree in range(SMALL.trees):
        expected = np.zeros(SMALL.nodes)
        for row in x:
            node = 0
            expected[0] += 1
            while node < len(feature[tree]):
                node = 2 * node + (2 if row[feature[tree, node]] > threshold[tree, node] else 1)
                expected[node] += 1
        assert (counts[tree] == expected).all()
