"""Hard negatives against a plain search, on made-up vectors with odd ones among them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm.hard_negatives import angle_windows, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string, row string"


def plain(rows, divisor, keep=5):
    kept = {}
    for i, label, vector, *_ in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    found = set()
    for a in kept:
        if a % divisor:
            continue
        ranked = sorted((b for b in kept if b != a), key=lambda b: (-score(a, b), b))
        for p in [b for b in ranked if kept[b][0] == kept[a][0]][:keep]:
            s = score(a, p)
            hard = [b for b in ranked if kept[b][0] != kept[a][0] and 80 * s <= 100 * score(a, b) <= 100 * s][:keep]
            found |= {(a, p, rank, b, s, score(a, b)) for rank, b in enumerate(hard, 1)}
    return found


def made_up(seed, n=400, dims=8, spread=0.4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = []
    for i in range(n):
        vector = centres[rng.integers(6)] + spread * rng.normal(size=dims)
        if i % 3:
            vector /= np.linalg.norm(vector)
        rows.append((i, int(rng.integers(4)), vector.astype(np.float32).tolist(), "clash", "clash"))
    same = rows[7][2]
    for i in range(20, 60):
        rows[i] = (i, i % 2, same, None, None)
    odd = [(None, same), (1, None), (1, [None] * dims), (1, [math.nan] * dims), (1, [math.inf] + same[1:]), (0, [0.0] * dims),
           (1, [0.0] * dims), (2, []), (2, same[:3]), (1, [30000.0] * dims), (2, [30001.0] * dims), (1, [-0.5] * dims)]
    rows += [(n + 7 * k, label, vector, None, None) for k, (label, vector) in enumerate(odd)]
    return rows


@pytest.mark.parametrize("tile", [16384, 60])
def test_hard_negatives_equal_a_plain_search(spark, tile):
    rows = made_up(tile)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0, tile=tile).collect()
    assert {tuple(r) for r in got} == plain(rows, 9) and len(got) > 300


def test_tables_without_results(spark):
    frame = spark.createDataFrame(made_up(1)[:3], SCHEMA)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_rows_that_share_an_id_count_once(spark):
    rows = made_up(2, 80)
    frame = spark.createDataFrame(rows + rows[:40], SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 9 == 0).collect()} == plain(rows, 9)


def test_windows_hold_every_wanted_vector():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, x, reference = rng.normal(size=(3, 4)) * rng.choice([0.5, 1, 300], (3, 1))
        angle = lambda v: math.acos(np.clip(v @ reference / np.linalg.norm(v) / np.linalg.norm(reference), -1, 1))
        size, score = np.linalg.norm(x), a @ x
        low, high = score - abs(score) * rng.choice([0, 0.3]), score + abs(score) * rng.choice([0, 0.3])
        start, stop = angle_windows(np.array([angle(a)]), np.array([np.linalg.norm(a)]), np.array([low]), np.array([high]),
                                    size * 0.9, size * 1.1)
        assert start[0] <= angle(x) <= stop[0]
