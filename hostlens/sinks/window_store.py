"""A stored host-window feature table kept current batch by batch.

Distinct counts cannot be merged from partial results, so a window touched
by a new batch (late rows included) is recomputed from all of its stored
events. Events are kept per batch and UTC day, stored once, so re-applying a
batch reuses its stored events. A batch is listed with its days, and a recompute
reads only the folders of the days it touches, in one scan. The table is versioned per UTC day: a batch
writes new versions of only the days it touched, then manifest lines
naming them; readers always go through the manifest, so a partly written
version is never seen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens import catalog as C
from hostlens.functions.time import utc_date
from hostlens.operators.windows import WINDOW_INPUTS, WINDOW_KEYS, host_window_features
from hostlens.plans.analysis import EndpointAnalysis
from hostlens.session import table_exists


class HostWindowStore:
    """Host-window features under ``root``: events, day versions and a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _manifest(self) -> str:
        return f"{self.root}/manifest"

    def versions(self) -> DataFrame:
        """One manifest line per (version, day) written; the latest version of a day is current."""
        return self._lines(self._manifest, MANIFEST_SCHEMA)

    def _lines(self, path: str, schema: str) -> DataFrame:
        if table_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _read_days(self, kind: str, folders: dict[str, list], schema: T.StructType) -> DataFrame:
        """One scan of the named days of each write, whatever their number."""
        paths = [f"{self.root}/{kind}/write={write}/day={day}" for write, days in folders.items() for day in days]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(T.StructType([*schema, T.StructField("write", T.StringType())]))
        return reader.option("basePath", f"{self.root}/{kind}").parquet(*paths).drop("write")

    def current(self) -> DataFrame | None:
        """The table: for every day, the rows of its latest version."""
        latest = self.versions().groupBy("day").agg(F.max_by(F.struct("write", "columns"), "version").alias("v")).collect()
        if not latest:
            return None
        folders: dict[str, list] = {}
        for row in latest:
            folders.setdefault(row["v"]["write"], []).append(row["day"])
        schema = T.StructType.fromJson(json.loads(latest[0]["v"]["columns"]))
        return self._read_days("table", folders, schema).select(*WINDOW_KEYS, *C.MODEL_FEATURES)

    def apply_batch(self, raw_batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge one batch of raw records; returns the new current table.

        New windows are inserted; windows that gain events are replaced by
        their values over all their events so far. Only the UTC days the
        batch touches are rewritten, as a new version of those days.
        Applying the same batch again changes nothing, nor does one without
        valid events.
        """
        detected = EndpointAnalysis(raw_batch).detected.select(*WINDOW_INPUTS).withColumn("day", utc_date(F.col("time_window")))
        # Every attempt writes to a folder of its own; only finished ones are listed.
        listed = f"{self.root}/batches"
        batches = {r["batch_id"]: r for r in self._lines(listed, BATCH_SCHEMA).collect()}
        if batch_id not in batches:
            # A batch is stored once; applying it again reuses the stored copy.
            write = uuid.uuid4().hex
            folder = f"{self.root}/events/write={write}"
            detected.write.partitionBy("day").parquet(folder)
            days = [r[0] for r in self.spark.read.schema(detected.schema).parquet(folder).select("day").distinct().collect()]
            entry = self.spark.createDataFrame([(batch_id, write, days)], BATCH_SCHEMA)
            entry.write.mode("append").parquet(listed)
            batches[batch_id] = entry.first()
        days = batches[batch_id]["days"]
        if not days:
            return self.current()

        def events(of: Iterable[Row]) -> DataFrame:
            return self._read_days("events", {b["write"]: [d for d in days if d in b["days"]] for b in of}, detected.schema)

        touched = events([batches[batch_id]]).select(*WINDOW_KEYS).distinct()
        recomputed = host_window_features(
            events(batches.values()).join(touched, list(WINDOW_KEYS), "left_semi")
        ).withColumn("day", utc_date(F.col("time_window")))
        merged, previous = recomputed, self.current()
        if previous is not None:
            kept = (previous.withColumn("day", utc_date(F.col("time_window")))
                    .where(F.col("day").isin(days)).join(touched, list(WINDOW_KEYS), "left_anti"))
            merged = kept.unionByName(recomputed)
        version = self.versions().agg(F.max("version")).first()[0]
        version, write = 0 if version is None else version + 1, uuid.uuid4().hex
        merged = merged.select(*WINDOW_KEYS, *C.MODEL_FEATURES, "day")
        merged.write.partitionBy("day").parquet(f"{self.root}/table/write={write}")
        entries = [(version, batch_id, day, write, merged.schema.json()) for day in days]
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).write.mode("append").parquet(self._manifest)
        return self.current()


BATCH_SCHEMA = "batch_id long, write string, days array<date>"
MANIFEST_SCHEMA = "version long, batch_id long, day date, write string, columns string"
