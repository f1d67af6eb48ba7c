"""The isolation forest, its calibration and the order statistics behind it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.operators import iforest
from hostlens.operators.stats import exact_quantile, kth_smallest

FEATS = ("a", "b", "c")


def _windows(spark, X, partitions=4):
    rows = [(f"h{i}", i, *map(float, x)) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "_host string, time_window long, a double, b double, c double")
    return df.repartition(partitions)


def _fit(spark, df, **kw):
    return iforest.fit_isolation_forest(df, FEATS, n_trees=kw.pop("n_trees", 100), **kw)


def test_planted_outliers_score_lowest_and_are_flagged(spark):
    rng = np.random.default_rng(7)
    X = np.vstack([rng.normal(0, 1, (1000, 3)), rng.normal(0, 1, (10, 3)) + 25])
    df = _windows(spark, X)
    model = _fit(spark, df)
    scored = model.transform(df).toPandas()
    assert scored["anomaly_score"].between(-1, 0, inclusive="left").all()
    outliers = scored[scored["_host"].isin([f"h{i}" for i in range(1000, 1010)])]
    assert outliers["is_anomaly"].all()
    assert set(scored.nsmallest(10, "anomaly_score")["_host"]) == set(outliers["_host"])
    flagged = scored["is_anomaly"].sum()
    assert 10 <= flagged <= 51
    assert scored["anomaly_risk"].max() == pytest.approx(10, abs=1e-6)
    assert scored["anomaly_risk"].min() == pytest.approx(0, abs=1e-6)


def test_scores_do_not_depend_on_partitioning(spark):
    X = np.random.default_rng(3).normal(0, 1, (300, 3))
    a = _fit(spark, _windows(spark, X, 1)).transform(_windows(spark, X, 1)).toPandas()
    b = _fit(spark, _windows(spark, X, 7)).transform(_windows(spark, X, 7)).toPandas()
    a = a.sort_values("_host").reset_index(drop=True)
    b = b.sort_values("_host").reset_index(drop=True)
    np.testing.assert_allclose(a["anomaly_score"], b["anomaly_score"])
    assert (a["is_anomaly"] == b["is_anomaly"]).all()


def test_degenerate_inputs(spark):
    empty = _windows(spark, np.zeros((0, 3)))
    model = _fit(spark, empty)
    assert model.transform(empty).count() == 0
    for X in (np.ones((1, 3)), np.ones((40, 3))):
        df = _windows(spark, X)
        out = _fit(spark, df).transform(df).toPandas()
        assert np.allclose(out["anomaly_score"], -0.5)
        assert not out["is_anomaly"].any()
        assert np.allclose(out["anomaly_risk"], 0)


def test_save_and_load_round_trip(spark, tmp_path):
    X = np.random.default_rng(5).normal(0, 1, (200, 3))
    df = _windows(spark, X)
    model = _fit(spark, df, n_trees=20)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = iforest.IsolationForestModel.load(spark, path)
    assert loaded.features == FEATS and loaded.score_threshold == model.score_threshold
    np.testing.assert_allclose(loaded.score_matrix(X), model.score_matrix(X))


def test_hand_built_tree_path_lengths():
    # One split on feature 0 at 0.5: left leaf of 1 row, right leaf of 3 rows.
    model = iforest.IsolationForestModel(
        ("x",), 4, 0, 1,
        feature=np.array([[0, -1, -1]]), threshold=np.array([[0.5, 0, 0]]),
        left=np.array([[1, -1, -1]]), right=np.array([[2, -1, -1]]),
        path=np.array([[0.0, 1.0, 1.0 + float(iforest.average_path_length(3))]]))
    scores = model.score_matrix(np.array([[0.0], [1.0]]))
    c4 = float(iforest.average_path_length(4))
    np.testing.assert_allclose(scores, [-(2 ** (-1 / c4)), -(2 ** (-(1 + float(iforest.average_path_length(3))) / c4))])


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    values = np.random.default_rng(11).normal(0, 1, 5000).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "s double").repartition(5)
    got = exact_quantile(df, "s", q, collect_limit=50)
    assert got == pytest.approx(float(np.quantile(values, q)), abs=1e-12)


def test_kth_smallest_with_many_ties(spark):
    values = [1.0] * 3000 + [2.0] * 10 + [0.5] * 5
    df = spark.createDataFrame([(v,) for v in values], "s double")
    ordered = sorted(values)
    assert kth_smallest(df, "s", [0, 4, 5, 3010, 3014], collect_limit=20) == [
        ordered[0], ordered[4], ordered[5], ordered[3010], ordered[3014]]
    assert df.where(F.col("s").isNull()).count() == 0
