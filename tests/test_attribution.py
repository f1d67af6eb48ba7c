"""Contributions of features to path lengths, on a tree built by hand and on fitted forests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hostlens.operators import attribution, iforest
from hostlens.operators.iforest import average_path_length


def by_hand():
    """Eight training rows: feature 0 splits off one, then feature 1 splits the others into three and four."""
    c3, c4 = (float(average_path_length(m)) for m in (3, 4))
    nodes = [(0, 0, 0, 5.0, 2, 1, 0.0), (0, 1, -1, 0.0, -1, -1, 1.0), (0, 2, 1, 2.0, 3, 4, 0.0),
             (0, 3, -1, 0.0, -1, -1, 2 + c3), (0, 4, -1, 0.0, -1, -1, 2 + c4)]
    frame = pd.DataFrame(nodes, columns=iforest.NODE_SCHEMA_COLUMNS)
    meta = {"features": ["a", "b", "c"], "sample_size": 8, "seed": 0, "max_depth": 3, "n_trees": 1}
    return iforest._model_from_nodes(frame, meta), 2 + c3, 2 + c4


def test_tree_built_by_hand():
    model, three, four = by_hand()
    inner = (3 * three + 4 * four) / 7
    root = (1 + 7 * inner) / 8
    lengths = attribution.expected_lengths(model)
    assert lengths[0] == pytest.approx([root, 1, inner, three, four])
    got = attribution.contributions(model, lengths, np.array([[9.0, 0, 0], [1, 1, 7], [1, 3, 7]]))
    assert got == pytest.approx(np.array([[root - 1, 0, 0, 1], [root - inner, inner - three, 0, three],
                                          [root - inner, inner - four, 0, four]]))


def test_fitted_forest_explains_planted_outliers(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame(rng.normal(size=(600, 4)), columns=list("abcd"))
    data["d"] = 1.0
    data.loc[5, "b"] = 40.0
    data["_host"], data["time_window"] = "h", pd.date_range("2026-01-01", periods=600, freq="5min")
    frame = spark.createDataFrame(data)
    model = iforest.fit_isolation_forest(frame, list("abcd"), n_trees=60)
    rows = attribution.explain_scores(model.add_scores(frame), model).toPandas()
    assert len(rows) == 2400
    for _, window in rows.groupby("time_window"):
        assert window["contribution"].sum() == pytest.approx((window["expected_length"] - window["path_length"]).iloc[0])
        assert list(window.sort_values("place")["contribution"]) == sorted(window["contribution"], reverse=True)
    assert (rows.loc[rows["feature"] == "d", "contribution"] == 0).all()
    outlier = rows[(rows["time_window"] == data["time_window"][5]) & (rows["place"] == 1)]
    assert list(outlier["feature"]) == ["b"] and list(outlier["value"]) == [40.0]
    scores = model.score_matrix(data[list("abcd")].to_numpy())
    lengths = rows[rows["place"] == 1].sort_values("time_window")["path_length"].to_numpy()
    assert -np.power(2.0, -lengths / float(average_path_length(256))) == pytest.approx(scores)
    assert attribution.explain_scores(frame.limit(0), model).count() == 0
