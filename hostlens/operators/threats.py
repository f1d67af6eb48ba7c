"""Suspicious windows and the threat events inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C

VERDICT_COLUMNS = ("severity", "severity_score", "anomaly_score", "top_reasons", "is_anomaly")

THREAT_EVENT_COLUMNS = (
    "event_time", "_host", "event_id", "_process", "_parent", "_cmd", "rule_score",
    "is_alert", "anomaly_score", "severity", "top_reasons", "hashes", "signed",
    "signature_status", *C.FLAG_COLUMNS,
)


def suspicious_windows(scored: DataFrame) -> DataFrame:
    """Windows that are anomalous or carry positive weighted rule evidence."""
    return (
        scored.where(F.col("is_anomaly") | (F.col("rule_score") > 0))
        .select("_host", "time_window", *VERDICT_COLUMNS)
    )


def threat_events(events: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Every event of a suspicious window, with that window's verdict.

    ``events`` are detected events with features. Benign events in a
    flagged window are kept, and the event keeps its own integer
    ``rule_score``. Spark broadcasts the suspicious side if its bytes allow it;
    otherwise adaptive execution splits skewed host windows.
    """
    verdicts = suspicious.select("_host", "time_window", "anomaly_score", "severity", "top_reasons")
    joined = events.join(verdicts, ["_host", "time_window"])
    return joined.select(*THREAT_EVENT_COLUMNS)
