"""Scoring host windows as they arrive with a model that keeps learning.

The model of an hour has learned from the windows of earlier hours, and
these fade with a half-life. After each hour it is stored as two counts a tree
node: the faded ones from before the hour and those of the hour itself. No
window is ever read again, and a restart continues from the stored counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens import catalog as C
from hostlens.operators.half_space import HalfSpaceTrees, count_by_period, score_by_period
from hostlens.operators.windows import WINDOW_KEYS
from hostlens.session import table_exists

STATE_SCHEMA = "hour long, tree int, before array<double>, seen array<long>"
# Models sent to the tasks at once, about a megabyte each.
HOURS_AT_ONCE = 24


class AdaptiveScorer:
    """Scores and learned counts under ``root``, one folder a batch."""

    def __init__(self, spark: SparkSession, root: str, half_life_hours: float = 24.0,
                 model: HalfSpaceTrees = HalfSpaceTrees(tuple(C.MODEL_FEATURES))):
        self.spark, self.root, self.half_life, self.model = spark, root.rstrip("/"), half_life_hours, model

    def _state_before(self, batch_id: int) -> tuple[int | None, np.ndarray, np.ndarray]:
        """The last hour that earlier batches reached, with its two counts."""
        shape = (self.model.trees, self.model.nodes)
        while (batch_id := batch_id - 1) >= 0:
            path = f"{self.root}/model/batch={batch_id}"
            # A batch without windows stores no model.
            if table_exists(self.spark, path):
                stored = self.spark.read.schema(STATE_SCHEMA).parquet(path)
                last = stored.agg(F.max("hour")).first()[0]
                rows = stored.where(F.col("hour") == last).orderBy("tree").collect()
                return last, np.array([r["before"] for r in rows]), np.array([r["seen"] for r in rows])
        return None, np.zeros(shape), np.zeros(shape, np.int64)

    def apply_batch(self, windows: DataFrame, batch_id: int) -> None:
        """Score a batch of host windows and learn from it.

        Windows come in order of time; an hour may be spread over batches. One
        that arrives after a later hour has begun is scored and learned with
        that hour. A batch that was applied before changes nothing.
        """
        scores, learned = f"{self.root}/scores/batch={batch_id}", f"{self.root}/model/batch={batch_id}"
        if table_exists(self.spark, learned):
            return
        hour, before, seen = self._state_before(batch_id)
        own = F.floor(F.unix_micros("time_window") / 3_600_000_000)
        rows = windows.withColumn("_hour", own if hour is None else F.greatest(own, F.lit(hour)))
        hours = sorted(r[0] for r in rows.select("_hour").distinct().collect())
        for first in range(0, len(hours), HOURS_AT_ONCE):
            some = hours[first:first + HOURS_AT_ONCE]
            part = rows.where(F.col("_hour").between(some[0], some[-1]))
            counts = {h: np.zeros_like(seen) for h in some}
            # As Arrow tables, counts come and go as arrays whatever the session's settings.
            table = count_by_period(part, self.model, "_hour").toArrow().to_pandas()
            for h, of_hour in table.groupby("period"):
                counts[h][of_hour["tree"], of_hour["node"]] = of_hour["n"]
            models, states = {}, []
            for h in some:
                if h != hour:
                    fade = 1.0 if hour is None else 0.5 ** ((h - hour) / self.half_life)
                    hour, before, seen = h, (before + seen) * fade, np.zeros_like(seen)
                models[h], seen = before, seen + counts[h]
                states.append(pa.table({"hour": [h] * self.model.trees, "tree": pa.array(range(self.model.trees), pa.int32()),
                                        "before": list(before), "seen": list(seen)}))
            # Only what a failed attempt at this same batch left can be here.
            mode = "append" if first else "overwrite"
            score_by_period(part, self.model, "_hour", WINDOW_KEYS, models).write.mode(mode).parquet(scores)
            self.spark.createDataFrame(pa.concat_tables(states), STATE_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{learned}-parts")
        if hours:
            # The batch counts as done once its model is complete.
            self.spark.read.schema(STATE_SCHEMA).parquet(f"{learned}-parts").write.mode("overwrite").parquet(learned)

    def scores(self) -> DataFrame:
        """``_host, time_window, anomaly_score`` of all windows so far."""
        return self.spark.read.parquet(f"{self.root}/scores").select(*WINDOW_KEYS, "anomaly_score")


def start_adaptive_sink(windows: DataFrame, scorer: AdaptiveScorer, checkpoint_path: str,
                        trigger: dict | None = None) -> StreamingQuery:
    return (windows.writeStream.foreachBatch(scorer.apply_batch).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())
