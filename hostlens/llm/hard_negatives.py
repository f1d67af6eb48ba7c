"""Find vectors that are almost as close to an anchor as its own kind, yet labelled otherwise.

Scores are exact integer inner products. Most are never computed: every vector
stores its angles to a few reference directions. By the triangle inequality, two
vectors lie no closer than their angles to a reference differ, and no further
apart than these add up to. Times the lengths, that bounds their score. Vectors
are sorted by that angle, so those whose bounds reach an anchor's wanted scores
are one window of the order, and only windows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.common import store
from hostlens.session import ship_code

REFERENCES, SAMPLED = 16, 2048
# Far above the rounding of a stored angle, far below any that matters.
SLACK = 1e-4
# Anchors whose windows are joined and scored together.
TOGETHER = 128
LOWEST, HIGHEST = -2**63, 2**63 - 1
VECTOR = "values array<int>, length double, angles array<float>"


def whole_numbers(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component as a matrix, and which rows are usable.

    Shorter vectors end in zeros. Rows that are null, hold a null or a number
    without bounds, or are too long for a 64-bit score are not usable.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), max(1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = \
        pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float)
    with np.errstate(all="ignore"):
        matrix = np.floor(scale * matrix)
        usable = np.linalg.norm(matrix, axis=1) < 2**31
    return matrix, usable & vectors.is_valid().to_numpy(zero_copy_only=False)


def directions(sample: np.ndarray, most: int = REFERENCES) -> np.ndarray:
    """Unit vectors that are far apart, chosen one by one from a sample."""
    lengths = np.linalg.norm(sample, axis=1)
    units = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.ones((1, 1))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < most and nearest.min() < 0.99:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def with_angles(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, values, length, angles`` of the usable rows of ``vectors``."""
    sample = (vectors.where("label is not null and vector is not null")
              .orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).select("vector").toArrow()["vector"])
    matrix, usable = whole_numbers(sample.combine_chunks(), scale)
    toward = directions(matrix[usable])
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}, {VECTOR}"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, usable = whole_numbers(batch["vector"], scale)
            batch, matrix = batch.filter(pa.array(usable)), matrix[usable]
            shared = min(matrix.shape[1], toward.shape[1])
            lengths = np.linalg.norm(matrix, axis=1)
            cosines = matrix[:, :shared] @ toward[:, :shared].T / np.where(lengths > 0, lengths, 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], _lists(matrix.astype(np.int32)), pa.array(lengths),
                 _lists(np.arccos(np.clip(cosines, -1, 1)).astype(np.float32))], ["vec_id", "label", "values", "length", "angles"])

    return vectors.where("vec_id is not null and label is not null").select("vec_id", "label", "vector").mapInArrow(measure, schema)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    edges = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(matrix.ravel()))


def _matrix(lists: pa.ListArray, width: int = 1) -> np.ndarray:
    """Lists as rows of a matrix of at least ``width`` columns, zeros behind their end."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def angle_windows(angle: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray,
                  shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Between which angles to a reference vectors may lie whose score is in ``[low, high]``.

    ``angle`` is each anchor's own; the vectors' lengths lie between ``shortest`` and ``longest``.
    """
    def widest(score: np.ndarray, side: np.ndarray) -> np.ndarray:
        """The angle at which vectors of length ``side`` reach the score."""
        size = length * side
        cosine = np.where(size > 0, score / np.where(size > 0, size, 1), np.sign(score) * 2)
        return np.where(cosine > 1 + SLACK**2, -np.inf, np.arccos(np.clip(cosine, -1, 1)))

    far = widest(low, np.where(low > 0, longest, shortest))
    near = widest(high, np.where(high > 0, shortest, longest))
    # Zero vectors have no angle; they score zero.
    far = np.where((length * shortest == 0) & (low <= 0), np.pi, far)
    return np.maximum(angle - far, near - angle) - SLACK, angle + far + SLACK


class Nearest:
    """The best few rows so far of each target: score descending, then id."""

    def __init__(self, targets: int, keep: int) -> None:
        self.keep = keep
        self.score = np.full((targets, keep), LOWEST, np.int64)
        self.id = np.full((targets, keep), HIGHEST, np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Take the ``wanted`` cells of a matrix of scores, whose rows are targets from ``first`` on."""
        last_score, last_id = (x[first:first + len(scores), -1:] for x in (self.score, self.id))
        wanted &= (scores > last_score) | ((scores == last_score) & (ids < last_id))
        if np.count_nonzero(wanted) > 8 * self.keep * len(scores):
            masked = np.where(wanted, scores, -np.inf)
            wanted &= scores >= np.partition(masked, -self.keep, axis=1)[:, -self.keep, None]
        row, column = np.nonzero(wanted)
        if not len(row):
            return
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.keep)]) + first
        touched += first
        score = np.concatenate([scores[wanted].astype(np.int64), self.score[touched].ravel()])
        found = np.concatenate([ids[column], self.id[touched].ravel()])
        order = np.lexsort((found, ~score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.keep
        self.score[row[best], place[best]], self.id[row[best], place[best]] = score[best], found[best]


def search_tile(anchors: pa.Table, rows: pa.Table, keep: int, same_label: bool) -> pa.Table:
    """Of the rows with the same or another label, the best of every anchor's targets."""
    targets = anchors["targets"].combine_chunks()
    per_anchor = pc.list_value_length(targets).to_numpy()
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    width = max(pc.max(pc.list_value_length(t["values"])).as_py() or 1 for t in (anchors, rows))
    left, right = (_matrix(t["values"].combine_chunks(), width) for t in (anchors, rows))
    angles, row_angles = (_matrix(t["angles"].combine_chunks()) for t in (anchors, rows))
    lengths, row_lengths = anchors["length"].to_numpy(), rows["length"].to_numpy()
    labels = pa.concat_arrays([t["label"].combine_chunks() for t in (anchors, rows)]).dictionary_encode().indices.to_numpy()
    label, row_label = labels[:len(left)], labels[len(left):]

    # Runs of rows with the same nearest reference and about the same length, sorted by that angle.
    cell, band = row_angles.argmin(1), np.frexp(row_lengths)[1]
    group = row_label if same_label else np.zeros(len(ids), int)
    order = np.lexsort((ids, row_angles[np.arange(len(ids)), cell], band, cell, group))
    ids, right, row_angles, row_lengths, row_label, cell, band, group = (
        x[order] for x in (ids, right, row_angles, row_lengths, row_label, cell, band, group))
    change = (np.diff(cell) != 0) | (np.diff(band) != 0) | (np.diff(group) != 0)
    begin = np.concatenate([[0], np.flatnonzero(change) + 1])
    end = np.append(begin[1:], len(ids))
    least, most = np.minimum.reduceat(row_angles, begin), np.maximum.reduceat(row_angles, begin)
    short, long = np.minimum.reduceat(row_lengths, begin), np.maximum.reduceat(row_lengths, begin)

    # Anchors that look alike are scored together.
    own = angles.argmin(1)
    order = np.lexsort((angles[np.arange(len(own)), own], own, label if same_label else np.zeros(len(own), int)))
    offsets = np.concatenate([[0], np.cumsum(per_anchor[order])])
    flat = pc.list_flatten(targets.take(pa.array(order)))
    low, high = (pc.struct_field(flat, name).to_numpy() for name in ("low", "high"))
    best = Nearest(len(low), keep)
    edges = [0, *(np.flatnonzero(np.diff(label[order])) + 1 if same_label else []), len(order)]
    blocks = [(a, min(a + TOGETHER, stop)) for start, stop in zip(edges, edges[1:]) for a in range(start, stop, TOGETHER)]
    for a, b in blocks:
        block, (first, last) = order[a:b], offsets[[a, b]]
        anchor = np.repeat(np.arange(b - a), np.diff(offsets[a:b + 1]))
        near = np.arange(len(begin))
        if same_label:
            near = np.flatnonzero(group[begin] == label[block[0]])
        # How far each run is from each anchor, seen from any reference.
        gap = np.zeros((b - a, len(near)))
        for k in range(angles.shape[1]):
            mine = angles[block, k, None]
            np.maximum(gap, np.maximum(least[near, k] - mine, mine - most[near, k]), out=gap)
        for at in np.argsort(gap.mean(0), kind="stable"):
            run = near[at]
            needed = np.maximum(low[first:last], best.score[first:last, -1])
            c = cell[begin[run]]
            from_angle, to_angle = angle_windows(
                angles[block, c][anchor], lengths[block][anchor], needed.astype(float), high[first:last].astype(float),
                short[run], long[run])
            mine = angles[block, c][anchor]
            open_ = (gap[anchor, at] <= to_angle - mine) & (from_angle <= to_angle)
            if not open_.any():
                continue
            span = row_angles[begin[run]:end[run], c]
            i = begin[run] + np.searchsorted(span, from_angle[open_].min(), "left")
            j = begin[run] + np.searchsorted(span, to_angle[open_].max(), "right")
            if i >= j:
                continue
            # Doubles hold these sums exactly; longer vectors take the slow way.
            exact = float if lengths[block].max() * long[run] < 2**53 else np.int64
            scores = (left[block].astype(exact) @ right[i:j].astype(exact).T)[anchor]
            fits = (label[block][anchor, None] == row_label[i:j]) == same_label
            fits &= (ids[i:j] != anchor_ids[block][anchor, None]) & (scores >= low[first:last, None]) & (scores <= high[first:last, None])
            best.add(first, scores, ids[i:j], fits)

    found = best.id != HIGHEST
    target, place = np.nonzero(found)
    return pa.table({
        "anchor_id": pa.array(np.repeat(anchor_ids[order], per_anchor[order])[target]),
        "positive_id": pc.struct_field(flat, "positive_id").take(pa.array(target)),
        "positive_score": pc.struct_field(flat, "score").take(pa.array(target)),
        "row_id": pa.array(best.id[target, place]), "score": pa.array(best.score[target, place])})


def best_rows(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool, tile: int) -> DataFrame:
    """The best ``keep`` rows of every anchor's targets, and their ``rank``.

    Anchors and rows are dealt into tiles of about ``tile`` each by a hash, and
    every tile of anchors meets every tile of rows in a task of its own.
    """
    across, down = (-(-max(1, side.count()) // tile) for side in (rows, anchors))

    def dealt(side: DataFrame, name: str, parts: int, other: str, others: int) -> DataFrame:
        # Columns are named anew, as both sides may come from one table.
        return (side.select(*[F.col(c).alias(c) for c in side.columns]).withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty
        return search_tile(left, right, keep, same_label)

    schema = "anchor_id long, positive_id long, positive_score long, row_id long, score long"
    empty = pa.table({name.split()[0]: pa.array([], pa.int64()) for name in schema.split(", ")})
    found = (dealt(anchors, "down", down, "across", across).groupBy("across", "down")
             .cogroup(dealt(rows, "across", across, "down", down).groupBy("across", "down")).applyInArrow(search, schema))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100, scale: int = 256, tile: int = 16384) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vectors`` has ``vec_id`` (whole numbers), ``label`` and ``vector``; anchors
    are its rows where ``is_anchor`` holds. A score is the inner product of
    ``floor(scale * x)``; higher scores come first, ties by smaller ``vec_id``. An
    anchor's positives are the first rows of its label, and their negatives the
    first rows of other labels that score ``low`` to ``high`` percent of the
    positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null id, label, vector or component, a component that isn't
    finite, or a scaled length of 2**31 or more take no part. Shorter vectors
    count as if zeros followed. Of rows that share a ``vec_id``, the smallest by
    label and vector counts. Positives with a negative score have no negatives.
    Other columns are ignored.
    """
    ship_code(vectors.sparkSession)
    rows = with_angles(vectors, scale)
    rows = store(rows.groupBy("vec_id").agg(F.min(F.struct("label", "values", "length", "angles")).alias("row"))
                 .select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)

    def target(**columns: Column) -> Column:
        return F.struct(*[value.cast("long").alias(name) for name, value in columns.items()])

    anything = target(positive_id=F.lit(None), score=F.lit(None), low=F.lit(LOWEST), high=F.lit(HIGHEST))
    near = store(best_rows(anchors.withColumn("targets", F.array(anything)), rows, positives, True, tile)
                 .select("anchor_id", "row_id", "score"), "positives")
    share = lambda percent: F.col("score").cast("decimal(19,0)") * percent / 100
    targets = (near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(target(positive_id=F.col("row_id"), score=F.col("score"), low=F.ceil(share(low)),
                                          high=F.floor(share(high)))).alias("targets")))
    found = best_rows(anchors.join(targets, "vec_id"), rows, negatives, False, tile)
    return found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
