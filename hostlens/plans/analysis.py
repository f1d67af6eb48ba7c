"""The end-to-end analysis as a chain of lazily built, shared stages.

``EndpointAnalysis`` wires the operators together the way every report
needs them: raw records -> normalised -> detected events with features ->
host windows -> forest -> scored windows -> suspicious windows -> threat
events. Event-level stages stay lazy, so each report prunes them to the
columns it reads. The window tables are small compared with the events and
are read several times (model fit, calibration, reports), so they are
written once as Parquet tables in the shared folder and read back, which
also cuts their lineage back to the event scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators import detect, features, iforest, normalize, severity, threats, windows
from hostlens.session import materialize, small_scans


class EndpointAnalysis:
    """All stages of one analysis run over one raw event table."""

    def __init__(self, raw_events: DataFrame, *, alias_mode: str = "column",
                 keep: Sequence[str] = (), n_trees: int = 200, max_samples: int = 256,
                 seed: int = 42, contamination: float = 0.05,
                 model: iforest.IsolationForestModel | None = None,
                 strict_signature: bool = False, input_partitions: int | None = None):
        self.spark: SparkSession = raw_events.sparkSession
        # A table stored in a few row groups can be spread over more tasks.
        self.raw = raw_events.repartition(input_partitions) if input_partitions else raw_events
        self.strict_signature = strict_signature
        self.alias_mode = alias_mode
        self.keep = tuple(keep)
        self.forest_params = dict(n_trees=n_trees, max_samples=max_samples, seed=seed,
                                  contamination=contamination)
        self._model = model

    # -- event level (lazy) ------------------------------------------------------
    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.normalize_events(self.raw, self.alias_mode, self.keep)

    @cached_property
    def detected(self) -> DataFrame:
        """Detected events with the five event features."""
        return features.event_features(detect.detect_events(self.normalized, self.strict_signature))

    # -- window level (materialised) -------------------------------------------------
    @cached_property
    def windows(self) -> DataFrame:
        # Beyond a few windows, a task sorts its events by window.
        with small_scans(self.spark):
            return materialize(windows.host_window_features(self.detected), "host_windows")

    @cached_property
    def evidence(self) -> DataFrame:
        return windows.window_rule_evidence(self.windows)

    @property
    def model(self) -> iforest.IsolationForestModel:
        """The forest, calibrated on these windows (fitted and scored on first use)."""
        if self._model is None:
            self.scored
        return self._model

    @cached_property
    def scored(self) -> DataFrame:
        """Every host window with its score, flag, risk, severity and reasons.

        Windows are scored once: the scores are written, the calibration
        (threshold and extremes) is read off that table, and the verdicts
        are projections of it.
        """
        model = self._model
        if model is None:
            model = iforest.fit_isolation_forest(self.windows, C.MODEL_FEATURES,
                                                 calibrate=False, **self.forest_params)
            with_scores = materialize(model.add_scores(self.windows), "window_scores")
            iforest.calibrate_from_scores(model, with_scores)
            self._model = model
        else:
            with_scores = materialize(model.add_scores(self.windows), "window_scores")
        # Verdicts, severity and reasons are projections of the written scores.
        verdicts = with_scores.withColumns(model.verdict_columns(F.col("anomaly_score")))
        return severity.grade_windows(verdicts).select(*severity.SCORED_WINDOW_COLUMNS)

    @cached_property
    def suspicious(self) -> DataFrame:
        return threats.suspicious_windows(self.scored)

    @cached_property
    def threats(self) -> DataFrame:
        return threats.threat_events(self.detected, self.suspicious)
