"""Which features made a window easy to isolate.

Every node of a tree has an expected path length: the mean over the training
windows that reach it. A split moves a window from one node to the next, and the
change in expected length is credited to the feature that was split on. Features
that shortened a window's path thus have positive contributions, and these add
up to the difference between the forest's expected path length and the window's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.iforest import IsolationForestModel, average_path_length
from hostlens.session import ship_code


def expected_lengths(model: IsolationForestModel) -> np.ndarray:
    """The mean path length of the training windows that reach each node, by tree and node."""
    depth = np.zeros(model.path.shape, int)
    trees, order = np.arange(model.n_trees), []
    # Children have larger numbers than their parents.
    for node in range(model.path.shape[1]):
        inner = trees[model.feature[:, node] >= 0]
        order.append(inner)
        for child in (model.left, model.right):
            depth[inner, child[inner, node]] = depth[inner, node] + 1
    # A leaf stores its depth and what its number of windows adds, which tells that number.
    added = average_path_length(np.arange(1.0, max(2, model.sample_size) + 1))
    beyond = np.where(model.feature < 0, model.path - depth, 0)
    size = np.searchsorted(added, beyond - 1e-9) + 1
    total, size = np.where(model.feature < 0, model.path, 0) * size, size.astype(float)
    for node in reversed(range(model.path.shape[1])):
        inner = order[node]
        left, right = model.left[inner, node], model.right[inner, node]
        total[inner, node] = total[inner, left] + total[inner, right]
        size[inner, node] = size[inner, left] + size[inner, right]
    return total / size


def contributions(model: IsolationForestModel, lengths: np.ndarray, X: np.ndarray) -> np.ndarray:
    """What each feature took off each row's path, averaged over all trees; the last column is the path length."""
    rows, found = np.arange(len(X)), np.zeros((len(X), len(model.features) + 1))
    for feature, threshold, left, right, length in zip(model.feature, model.threshold, model.left, model.right, lengths):
        node = np.zeros(len(X), int)
        while (inner := rows[feature[node] >= 0]).size:
            at = node[inner]
            child = np.where(X[inner, feature[at]] <= threshold[at], left[at], right[at])
            found[inner, feature[at]] += length[at] - length[child]
            node[inner] = child
        found[:, -1] += length[node]
    return found / max(1, model.n_trees)


def explain_scores(windows: DataFrame, model: IsolationForestModel) -> DataFrame:
    """One row per window and feature, with what the feature contributed to the window's score.

    Returns ``_host, time_window, feature, value, contribution, place,
    expected_length, path_length``. ``place`` 1 has the largest contribution.
    """
    ship_code(windows.sparkSession)
    lengths = expected_lengths(model)
    shared = windows.sparkSession.sparkContext.broadcast((model._arrays(), lengths))
    names = list(model.features)

    @F.pandas_udf("array<double>")
    def explain(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        arrays, lengths = shared.value
        model = IsolationForestModel._from_arrays(arrays)
        for columns in batches:
            yield pd.Series(list(contributions(model, lengths, np.column_stack([c.to_numpy(float) for c in columns]))))

    values = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in names]
    found = windows.select("_host", "time_window", F.array(*values).alias("values"), explain(*values).alias("found"))
    parts = F.array(*[F.struct((-F.col("found")[k]).alias("less"), F.lit(name).alias("feature"), F.col("values")[k].alias("value"))
                      for k, name in enumerate(names)])
    return found.select(
        "_host", "time_window", F.posexplode(F.array_sort(parts)).alias("at", "part"), F.col("found")[len(names)].alias("path_length")).select(
        "_host", "time_window", "part.feature", "part.value", (-F.col("part.less")).alias("contribution"),
        (F.col("at") + 1).cast("long").alias("place"), F.lit(float(lengths[:, 0].mean()) if model.n_trees else 0.0).alias("expected_length"),
        "path_length")
