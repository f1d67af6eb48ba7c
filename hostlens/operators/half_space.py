"""Half-space trees: an anomaly model that learns by counting, one period at a time.

Every tree halves the space of features along a random feature, again and
again, without looking at data. Learning only counts how many windows fall
into each part, so counts of partitions and periods add up, and older ones can
fade. A window is anomalous if it soon falls into parts that hold hardly any.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.session import ship_code

# Counts and lengths up to about a million are told apart; larger ones fall into the outermost parts.
LARGEST = np.log1p(np.log1p(1e6))


@dataclass(frozen=True)
class HalfSpaceTrees:
    """The shape of the trees; the same settings always give the same trees."""

    features: tuple[str, ...]
    trees: int = 64
    depth: int = 10
    # Parts with less than this share of all learned windows aren't divided further.
    sparse: float = 0.02
    seed: int = 7

    @property
    def nodes(self) -> int:
        return (2 << self.depth) - 1

    @cached_property
    def splits(self) -> tuple[np.ndarray, np.ndarray]:
        """Feature and threshold of each inner node, one row a tree; node ``i`` has children ``2i+1`` and ``2i+2``."""
        inner, rng = (1 << self.depth) - 1, np.random.default_rng(self.seed)
        feature = rng.integers(len(self.features), size=(self.trees, inner))
        share = rng.uniform(0.25, 0.75, size=(self.trees, inner))
        threshold = np.empty((self.trees, inner))
        low = np.zeros((self.trees, self.nodes, len(self.features)))
        high = np.full_like(low, LARGEST)
        rows = np.arange(self.trees)
        for node in range(inner):
            f = feature[:, node]
            a, b = low[rows, node, f], high[rows, node, f]
            threshold[:, node] = a + share[:, node] * (b - a)
            for child, bound in ((2 * node + 1, high), (2 * node + 2, low)):
                low[:, child], high[:, child] = low[:, node], high[:, node]
                bound[rows, child, f] = threshold[:, node]
        return feature, threshold

    def paths(self, x: np.ndarray, tree: int) -> Iterator[np.ndarray]:
        """The node of every row at each depth of one tree, from the root down."""
        feature, threshold = self.splits[0][tree], self.splits[1][tree]
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        yield node
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            yield node

    def count(self, x: np.ndarray) -> np.ndarray:
        """How many rows fall into each node, one row a tree."""
        return np.stack([np.bincount(np.concatenate(list(self.paths(x, tree))), minlength=self.nodes)
                         for tree in range(self.trees)])

    def score(self, x: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """Mean density where each row's paths end, against that of the whole space; lower is more anomalous."""
        total = np.zeros(len(x))
        for tree in range(self.trees):
            density, going = np.zeros(len(x)), np.ones(len(x), bool)
            for depth, node in enumerate(self.paths(x, tree)):
                share = mass[tree, node] / mass[tree, 0]
                density = np.where(going, share * 2.0 ** depth, density)
                going &= share >= self.sparse
            total += np.log1p(density)
        return total / self.trees

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """The batch's features on a scale where small counts lie far apart; nulls and negative values are 0."""
        columns = [np.nan_to_num(batch[f].cast(pa.float64()).to_numpy(zero_copy_only=False)) for f in self.features]
        return np.log1p(np.log1p(np.maximum(np.stack(columns, 1), 0)))


def count_by_period(rows: DataFrame, model: HalfSpaceTrees, period: str) -> DataFrame:
    """``period, tree, node, n``: how many rows of each period fall into each node that has any.

    Tasks count for themselves first, so at most one line a task, period and
    node is shuffled, whatever the number of rows.
    """
    ship_code(rows.sparkSession)
    schema = T.StructType([T.StructField("period", rows.schema[period].dataType), T.StructField("tree", T.IntegerType()),
                           T.StructField("node", T.IntegerType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            periods = batch[period].dictionary_encode()
            code, x = periods.indices.to_numpy(), model.matrix(batch)
            for i, value in enumerate(periods.dictionary):
                found = model.count(x[code == i])
                tree, node = np.nonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value.as_py()] * len(tree), value.type), pa.array(tree, pa.int32()), pa.array(node, pa.int32()),
                     pa.array(found[tree, node], pa.int64())], schema.names)

    counted = rows.select(period, *model.features).mapInArrow(count, schema)
    return counted.groupBy("period", "tree", "node").agg(F.sum("n").alias("n"))


def score_by_period(rows: DataFrame, model: HalfSpaceTrees, period: str, keep: Sequence[str],
                    masses: dict[object, np.ndarray]) -> DataFrame:
    """``keep`` and ``anomaly_score`` of each row under the counts named for its period; null where these are empty."""
    ship_code(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(masses)
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("anomaly_score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            periods = batch[period].dictionary_encode()
            code, x, scores = periods.indices.to_numpy(), model.matrix(batch), np.full(batch.num_rows, np.nan)
            for i, value in enumerate(periods.dictionary.to_pylist()):
                mass = shared.value[value]
                if mass[0, 0] > 0:
                    scores[code == i] = model.score(x[code == i], mass)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(scores, from_pandas=True)], schema.names)

    return rows.select(*dict.fromkeys([*keep, period, *model.features])).mapInArrow(score, schema)
