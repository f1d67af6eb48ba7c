"""Window verdicts: weighted evidence plus anomaly risk, graded and explained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators.windows import rule_evidence_columns


def severity_label(score: Column) -> Column:
    """``High`` at 12 or more, ``Medium`` at 6 or more, otherwise ``Low``."""
    return (F.when(score >= C.HIGH_AT, F.lit("High"))
            .when(score >= C.MEDIUM_AT, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def grade_windows(scored: DataFrame) -> DataFrame:
    """Add ``rule_score``, ``severity_score``, ``severity`` and ``top_reasons``.

    Input: window features with ``anomaly_score``, ``is_anomaly`` and
    ``anomaly_risk``. A window without rule reasons reads
    ``Behavioral deviation`` when anomalous, else an em dash.
    """
    ev = rule_evidence_columns()
    with_evidence = scored.withColumns({"rule_score": ev["rule_score"], "_reasons": ev["top_reasons"]})
    return with_evidence.withColumns({
        "severity_score": F.col("rule_score") + F.col("anomaly_risk"),
        "severity": severity_label(F.col("rule_score") + F.col("anomaly_risk")),
        "top_reasons": F.when(
            (F.col("_reasons") == F.lit(C.NO_REASON)) & F.col("is_anomaly"),
            F.lit(C.ANOMALY_REASON)).otherwise(F.col("_reasons")),
    }).drop("_reasons")


SCORED_WINDOW_COLUMNS = (
    "_host", "time_window", *C.MODEL_FEATURES, "anomaly_score", "is_anomaly",
    "rule_score", "anomaly_risk", "severity_score", "severity", "top_reasons",
)
