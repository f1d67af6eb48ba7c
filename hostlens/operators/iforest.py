"""A distributed isolation forest for host-window anomaly scores.

Isolation forests (Liu, Ting and Zhou, ICDM 2008) isolate points with random
axis-parallel splits; anomalies need few splits. ``pyspark.ml`` has none, so
this module builds one from Spark primitives:

* **Sample.** Each tree needs ``psi = min(256, n)`` rows drawn without
  replacement. A seeded hash of the row key orders all rows; the pool of the
  ``n_trees * psi`` smallest hashes is a uniform sample, taken with a bounded
  top-k (at most 51,200 rows of 24 doubles by default, about 10 MB) and
  broadcast. Each tree then draws its own ``psi`` pool rows with a generator
  seeded by (seed, tree). Training cost is bounded whatever the input size,
  and the draw depends only on keys and the seed, not on partitioning.
* **Fit.** ``mapInPandas`` over the tree ids grows the trees on executors.
  Only the nodes come back: at most ``n_trees * (2 ** (depth + 1) - 1)``.
* **Score.** The trees are broadcast (size bounded as above) and an
  Arrow-batched iterator pandas UDF walks whole batches through all trees
  with NumPy.

``anomaly_score = -2 ** (-mean path length / c(psi))`` lies in [-1, 0); lower
is more anomalous. The model keeps the 5th-percentile threshold and the
score extremes of its training windows so later windows can be scored with
a frozen calibration.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Tuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators.stats import exact_quantile
from hostlens.session import materialize, ship_code

_EULER_GAMMA = 0.5772156649

NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, "
    "left_child int, right_child int, path double"
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + _EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node_id, feature, threshold, left, right, path) of one isolation tree."""
    nodes: list[list] = []
    stack = [(np.arange(X.shape[0]), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        if parent is not None:
            nodes[parent][3 if side == "left" else 4] = node_id
        sub = X[idx]
        feature, threshold = -1, 0.0
        if depth < max_depth and len(idx) > 1:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates):
                feature = int(candidates[rng.integers(len(candidates))])
                threshold = float(rng.uniform(lo[feature], hi[feature]))
                if threshold >= hi[feature]:
                    threshold = float(lo[feature])
        if feature < 0:
            path = depth + float(average_path_length(len(idx)))
            nodes.append([node_id, -1, 0.0, -1, -1, path])
            continue
        nodes.append([node_id, feature, threshold, -1, -1, 0.0])
        go_left = sub[:, feature] <= threshold
        # Right pushed first so the left child gets the next id.
        stack.append((idx[~go_left], depth + 1, node_id, "right"))
        stack.append((idx[go_left], depth + 1, node_id, "left"))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """Fitted trees plus the calibration of their training windows."""

    features: tuple[str, ...]
    sample_size: int
    seed: int
    max_depth: int
    feature: np.ndarray      # (trees, nodes) split feature, -1 at leaves
    threshold: np.ndarray    # (trees, nodes) split value; <= goes left
    left: np.ndarray         # (trees, nodes) child ids
    right: np.ndarray
    path: np.ndarray         # (trees, nodes) depth + c(size) at leaves
    contamination: float = 0.05
    score_threshold: float | None = None
    score_min: float | None = None
    score_max: float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        return int(self.feature.shape[0])

    # -- scoring -------------------------------------------------------------
    def score_matrix(self, X: np.ndarray) -> np.ndarray:
        """Anomaly scores of the rows of ``X`` (columns in feature order)."""
        n = X.shape[0]
        if self.n_trees == 0 or self.sample_size <= 1:
            return np.full(n, -0.5)
        rows = np.arange(n)
        total = np.zeros(n)
        for t in range(self.n_trees):
            feat, thr = self.feature[t], self.threshold[t]
            left, right = self.left[t], self.right[t]
            node = np.zeros(n, dtype=np.int64)
            for _ in range(self.max_depth):
                f = feat[node]
                internal = f >= 0
                if not internal.any():
                    break
                value = X[rows, np.where(internal, f, 0)]
                nxt = np.where(value <= thr[node], left[node], right[node])
                node = np.where(internal, nxt, node)
            total += self.path[t][node]
        norm = float(average_path_length(self.sample_size))
        return -np.power(2.0, -(total / self.n_trees) / norm)

    def score_column(self, spark: SparkSession) -> callable:
        """A pandas UDF ``(24 feature columns) -> anomaly_score`` over broadcast trees."""
        ship_code(spark)
        payload = spark.sparkContext.broadcast(self._arrays())

        @F.pandas_udf("double")
        def score(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            model = IsolationForestModel._from_arrays(payload.value)
            for cols in batches:
                X = np.column_stack([c.astype("float64").fillna(0.0).to_numpy() for c in cols])
                yield pd.Series(model.score_matrix(X))

        return score

    def add_scores(self, windows: DataFrame) -> DataFrame:
        """Add only ``anomaly_score`` (no calibration needed)."""
        scorer = self.score_column(windows.sparkSession)
        cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in self.features]
        return windows.withColumn("anomaly_score", scorer(*cols))

    def transform(self, windows: DataFrame, frozen: bool = False) -> DataFrame:
        """Add ``anomaly_score``, ``is_anomaly`` and ``anomaly_risk`` to feature rows.

        ``is_anomaly``: score strictly below the stored threshold.
        ``anomaly_risk``: 0 for the least and 10 for the most anomalous
        training score; ``frozen`` clamps it to [0, 10] for later windows.
        """
        scored = self.add_scores(windows)
        return scored.withColumns(self.verdict_columns(F.col("anomaly_score"), frozen))

    def verdict_columns(self, score: Column, frozen: bool = False) -> dict[str, Column]:
        """``is_anomaly`` and ``anomaly_risk`` from a score column and the stored calibration."""
        if self.score_threshold is None:
            is_anomaly = F.lit(False)
        else:
            is_anomaly = F.coalesce(score < F.lit(self.score_threshold), F.lit(False))
        if self.score_max is None:
            risk = F.lit(0.0)
        else:
            span = self.score_max - self.score_min + 1e-9
            risk = (F.lit(self.score_max) - score) / F.lit(span) * F.lit(10.0)
            if frozen:
                risk = F.least(F.greatest(risk, F.lit(0.0)), F.lit(10.0))
        return {"is_anomaly": is_anomaly, "anomaly_risk": risk}

    # -- persistence -----------------------------------------------------------
    def _arrays(self) -> dict:
        return {
            "features": list(self.features), "sample_size": self.sample_size,
            "seed": self.seed, "max_depth": self.max_depth,
            "feature": self.feature, "threshold": self.threshold,
            "left": self.left, "right": self.right, "path": self.path,
            "contamination": self.contamination, "score_threshold": self.score_threshold,
            "score_min": self.score_min, "score_max": self.score_max,
        }

    @staticmethod
    def _from_arrays(a: dict) -> "IsolationForestModel":
        return IsolationForestModel(
            tuple(a["features"]), a["sample_size"], a["seed"], a["max_depth"],
            a["feature"], a["threshold"], a["left"], a["right"], a["path"],
            a["contamination"], a["score_threshold"], a["score_min"], a["score_max"],
        )

    def metadata(self) -> dict:
        return {
            "features": list(self.features), "sample_size": self.sample_size,
            "seed": self.seed, "max_depth": self.max_depth, "n_trees": self.n_trees,
            "contamination": self.contamination, "score_threshold": self.score_threshold,
            "score_min": self.score_min, "score_max": self.score_max,
        }

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        """The trees as a table: one row per node (bounded by trees x nodes)."""
        t, node = np.nonzero(self.path >= 0)  # padding slots hold -1
        pdf = pd.DataFrame({
            "tree_id": t.astype("int32"), "node_id": node.astype("int32"),
            "feature": self.feature[t, node].astype("int32"),
            "threshold": self.threshold[t, node].astype("float64"),
            "left_child": self.left[t, node].astype("int32"),
            "right_child": self.right[t, node].astype("int32"),
            "path": self.path[t, node].astype("float64"),
        })
        return spark.createDataFrame(pdf, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes, then the metadata (feature order and calibration), to a new ``path``."""
        self.nodes_frame(spark).coalesce(1).write.parquet(f"{path}/nodes")
        meta = spark.createDataFrame([(json.dumps(self.metadata()),)], "metadata string")
        meta.coalesce(1).write.text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return _model_from_nodes(nodes, meta)


def _model_from_nodes(nodes: pd.DataFrame, meta: dict) -> IsolationForestModel:
    n_trees = int(meta.get("n_trees", nodes["tree_id"].nunique() if len(nodes) else 0))
    width = int(nodes["node_id"].max()) + 1 if len(nodes) else 1
    shape = (n_trees, width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.full(shape, -1, dtype=np.int64)
    right = np.full(shape, -1, dtype=np.int64)
    path = np.full(shape, -1.0)
    if len(nodes):
        t = nodes["tree_id"].to_numpy()
        i = nodes["node_id"].to_numpy()
        feature[t, i] = nodes["feature"].to_numpy()
        threshold[t, i] = nodes["threshold"].to_numpy()
        left[t, i] = nodes["left_child"].to_numpy()
        right[t, i] = nodes["right_child"].to_numpy()
        path[t, i] = nodes["path"].to_numpy()
    return IsolationForestModel(
        tuple(meta["features"]), int(meta["sample_size"]), int(meta["seed"]),
        int(meta["max_depth"]), feature, threshold, left, right, path,
        float(meta.get("contamination", 0.05)), meta.get("score_threshold"),
        meta.get("score_min"), meta.get("score_max"),
    )


def fit_isolation_forest(
    windows: DataFrame,
    features: Sequence[str] = C.MODEL_FEATURES,
    keys: Sequence[str] = ("_host", "time_window"),
    n_trees: int = 200,
    max_samples: int = 256,
    seed: int = 42,
    contamination: float = 0.05,
    calibrate: bool = True,
) -> IsolationForestModel:
    """Fit the forest on ``windows`` and calibrate it on the same windows.

    ``windows`` should be materialised (checkpointed or read from storage):
    the fit reads it for a count, the sample and the calibration pass.
    Missing feature values count as 0; values are not scaled.
    """
    spark = windows.sparkSession
    ship_code(spark)
    features = tuple(f for f in features if f in windows.columns)
    key_cols = [F.col(k) for k in keys]
    vec = windows.select(*key_cols, *(
        F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features))
    n = vec.count()
    psi = min(max_samples, n)
    max_depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    meta = {"features": list(features), "sample_size": psi, "seed": seed,
            "max_depth": max_depth, "n_trees": n_trees if psi > 0 else 0,
            "contamination": contamination}
    if psi == 0:
        return _model_from_nodes(pd.DataFrame(columns=NODE_SCHEMA_COLUMNS), meta)

    pool_size = min(n, n_trees * psi)
    # The pool: the pool_size rows with the smallest seeded key hash, a
    # uniform sample taken by a bounded top-k. Its size is capped by
    # n_trees * max_samples rows, so it can be broadcast whatever n is.
    # Hashes above twice the expected limit are left out before the merge, so
    # that tasks don't each send a whole pool.
    hashed, share = vec.withColumn("_pool_hash", F.xxhash64(F.lit(seed), *key_cols)), 2.0 * pool_size / n
    while True:
        low = hashed.where(F.col("_pool_hash") < int(-2**63 + share * 2**64)) if share < 1 else hashed
        pool = low.orderBy("_pool_hash", *keys).limit(pool_size).select(*features).toPandas().to_numpy(dtype=float)
        if len(pool) == pool_size or share >= 1:
            break
        share *= 4
    pool_bc = spark.sparkContext.broadcast(pool)

    def grow(batches):
        data = pool_bc.value
        for batch in batches:
            out = []
            for tree_id in batch["id"].tolist():
                # Each tree draws its own psi pool rows without replacement.
                rng = np.random.default_rng([seed, tree_id])
                pick = np.sort(rng.choice(len(data), size=psi, replace=False))
                nodes = pd.DataFrame(_grow_tree(data[pick], rng, max_depth),
                                     columns=NODE_SCHEMA_COLUMNS[1:])
                nodes.insert(0, "tree_id", tree_id)
                out.append(nodes)
            if out:
                yield pd.concat(out, ignore_index=True)

    tasks = max(1, min(n_trees, spark.sparkContext.defaultParallelism))
    tree_ids = spark.range(0, n_trees, 1, tasks)
    nodes = tree_ids.mapInPandas(grow, NODE_SCHEMA).toPandas()
    pool_bc.unpersist()
    model = _model_from_nodes(nodes, meta)
    model.contamination = contamination
    if calibrate:
        calibrate_model(model, vec)
    return model


NODE_SCHEMA_COLUMNS = ["tree_id", "node_id", "feature", "threshold", "left_child",
                       "right_child", "path"]


def calibrate_model(model: IsolationForestModel, windows: DataFrame) -> IsolationForestModel:
    """Store the contamination threshold and score extremes of ``windows``."""
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in model.features]
    scores = windows.select(model.score_column(windows.sparkSession)(*cols).alias("s"))
    return calibrate_from_scores(model, materialize(scores, "calibration_scores"), "s")


def calibrate_from_scores(model: IsolationForestModel, scores: DataFrame,
                          col: str = "anomaly_score") -> IsolationForestModel:
    """Calibrate from an already scored (and materialised) table.

    The threshold is the exact, linearly interpolated ``contamination``
    quantile of the scores, found by distributed selection; the extremes
    are one aggregate.
    """
    lo, hi = scores.agg(F.min(col), F.max(col)).first()
    model.score_min, model.score_max = lo, hi
    model.score_threshold = exact_quantile(scores, col, model.contamination)
    return model

