"""Order statistics computed without gathering a column in one place."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, ranks: Sequence[int],
                 collect_limit: int = 100_000, accuracy: int = 10_000) -> list[float]:
    """Exact values at 0-based ``ranks`` of the non-null ``col`` in ascending order.

    Selection by narrowing: approximate quantiles (a mergeable sketch with
    partial aggregation) bracket the wanted ranks, rows below the bracket are
    only counted, and the search repeats on the bracket until at most
    ``collect_limit`` candidates remain. Those are ordered with a bounded
    top-k. Each round is a distributed pass; no task or driver ever holds
    more than ``collect_limit`` values or one sketch.
    """
    c = F.col(col)
    cand = df.select(c.alias("v")).where(F.col("v").isNotNull())
    v = F.col("v")
    ranks = sorted(ranks)
    below = 0
    eps = 4.0 / accuracy
    while True:
        m = cand.count()
        if m == 0:
            raise ValueError("rank out of range")
        if m <= collect_limit:
            need = ranks[-1] - below + 1
            vals = [row[0] for row in cand.orderBy(v).limit(need).collect()]
            return [vals[r - below] for r in ranks]
        lo_q = max(0.0, (ranks[0] - below) / (m - 1) - eps)
        hi_q = min(1.0, (ranks[-1] - below) / (m - 1) + eps)
        lo_v, hi_v = cand.agg(F.percentile_approx(v, [lo_q, hi_q], accuracy)).first()[0]
        n_below, n_upto = cand.agg(F.count_if(v < lo_v), F.count_if(v <= hi_v)).first()
        if below + n_below > ranks[0] or below + n_upto <= ranks[-1]:
            eps *= 2  # the sketch missed; widen the bracket and retry
            continue
        if lo_v == hi_v:
            return [float(lo_v)] * len(ranks)
        if n_upto - n_below == m:
            # A few values repeat so often that no bracket separates them:
            # read the ranks from the number of rows per value.
            found, after = {}, None
            while len(found) < len(ranks):
                rest = cand if after is None else cand.where(v > after)
                for value, rows in rest.groupBy("v").count().orderBy("v").limit(collect_limit).collect():
                    found |= {r: value for r in ranks if below <= r < below + rows}
                    below, after = below + rows, value
            return [found[r] for r in ranks]
        below += n_below
        cand = cand.where((v >= lo_v) & (v <= hi_v))


def exact_quantile(df: DataFrame, col: str, q: float, **kwargs) -> float | None:
    """The linearly interpolated ``q`` quantile of ``col`` (null for no rows).

    Interpolates between the values at ranks floor(q (n - 1)) and the next
    one, as the common "linear" definition does.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k0 = int(math.floor(pos))
    k1 = min(k0 + 1, n - 1)
    lo, hi = kth_smallest(df, col, [k0, k1], **kwargs)
    return lo + (hi - lo) * (pos - k0)
