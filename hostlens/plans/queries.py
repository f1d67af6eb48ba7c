"""Named analysis jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected. Jobs that must
also write outputs (exports, side tables, snapshots) write them under a fresh
folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.operators import approx as A
from hostlens.operators import drift as D
from hostlens.operators import graph as G
from hostlens.operators import hunting as H
from hostlens.operators import incidents as I
from hostlens.operators import logons as L
from hostlens.operators import normalize as N
from hostlens.operators import quality as Q
from hostlens.operators import reports as R
from hostlens.operators import spread as S
from hostlens.operators import windows as W
from hostlens.operators.attribution import explain_scores
from hostlens.operators.pseudonyms import pseudonymize
from hostlens.operators.sequences import attack_chains
from hostlens.plans import runs as RUN
from hostlens.plans.analysis import EndpointAnalysis
from hostlens.session import fresh_dir, materialize, small_side_hashed
from hostlens.sinks import exports as X
from hostlens.sources import tables
from hostlens.sources.fetch import fetch_archives


def analysis(spark: SparkSession, data_dir: str, **kwargs) -> EndpointAnalysis:
    """The analysis stages over ``<data_dir>/endpoint_events``."""
    return EndpointAnalysis(tables.endpoint_events(spark, data_dir), **kwargs)


# -- event level -----------------------------------------------------------------

def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with times parsed to UTC and the eight normalised text fields."""
    return analysis(spark, data_dir).normalized.select(*N.NORMALIZED_COLUMNS)


DETECT_COLUMNS = ("event_time", "_host", "event_id", "_process", "_parent", "_cmd",
                  *C.FLAG_COLUMNS, "rule_score", "is_alert")


def detect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its ten rule flags, rule score and alert mark."""
    return analysis(spark, data_dir).detected.select(*DETECT_COLUMNS)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event's command length, path depth, hour, System32 context and window."""
    return analysis(spark, data_dir).detected.select(
        "event_time", "_host", "_process", "_cmd", "cmd_len", "proc_depth",
        "hour_of_day", "is_system_ctx", "time_window")


# -- window level ----------------------------------------------------------------

def host_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 behavioural features of every (host, five-minute window)."""
    return analysis(spark, data_dir).windows


def window_rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted rule evidence and explaining reasons of every host window."""
    return analysis(spark, data_dir).evidence


def window_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host window's 24 model features as one fixed-order array of doubles."""
    win = analysis(spark, data_dir).windows
    vec = F.array(*(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in C.MODEL_FEATURES))
    return win.select("_host", "time_window", vec.alias("features"))


def per_user_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, user and window: volume, creations, distinct processes and rates."""
    return W.per_user_window_features(analysis(spark, data_dir).detected)


def canonical_host_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host windows recounted after folding host-name variants together."""
    return W.canonical_host_windows(analysis(spark, data_dir).detected)


def sliding_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host activity over 60-second windows sliding every 10 seconds."""
    return W.sliding_window_features(analysis(spark, data_dir).detected, 60, 10)


# -- model and verdicts --------------------------------------------------------------

def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All host windows scored by the forest, flagged, graded and explained.

    Also stores the model (trees, feature order, threshold, score extremes)
    and exports every scored window as JSON lines with epoch-millisecond
    times. The scored table itself is persisted in the shared folder.
    """
    a = analysis(spark, data_dir)
    out = fresh_dir(spark, "score_windows")
    a.model.save(spark, f"{out}/model")
    X.export_json_lines(a.scored, f"{out}/windows_json", ("time_window",))
    return a.scored


def suspicious_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host windows that are anomalous or carry weighted rule evidence."""
    return analysis(spark, data_dir).suspicious


def threat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event inside a suspicious window, with that window's verdict.

    Writes the suspicious windows as a side table and exports the records as
    gzipped JSON lines (event time in epoch milliseconds, nulls written), then
    returns the records read back from the written table.
    """
    a = analysis(spark, data_dir)
    out = fresh_dir(spark, "threat_events")
    a.suspicious.write.parquet(f"{out}/suspicious_windows")
    with small_side_hashed(spark):
        a.threats.write.parquet(f"{out}/records", compression="zstd")
    records = spark.read.parquet(f"{out}/records")
    X.export_json_lines(records, f"{out}/records_json", ("event_time",), "gzip")
    return records


# -- reports ---------------------------------------------------------------------

def rule_evidence_top_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen host windows with the most weighted rule evidence, and why."""
    a = analysis(spark, data_dir)
    ranked = R.ranked_top(
        a.evidence.join(a.windows.select("_host", "time_window", "total_events"),
                        ["_host", "time_window"]),
        [F.col("rule_score").desc(), F.col("_host").asc(), F.col("time_window").asc()], 15)
    return ranked.select("rank", "_host", "time_window", "rule_score", "top_reasons", "total_events")


def top_windows_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's three windows with the most weighted rule evidence."""
    ev = analysis(spark, data_dir).evidence
    # The window table has one row per host and five minutes, so ranking
    # within a host is bounded by the time span.
    w = Window.partitionBy("_host").orderBy(F.col("rule_score").desc(), F.col("time_window").asc())
    return (ev.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= 3)
            .select("_host", "rank", "time_window", "rule_score", "top_reasons"))


def threat_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious host windows per five-minute window start."""
    return R.threat_timeline(analysis(spark, data_dir).suspicious)


def top_suspicious_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hosts with the most suspicious windows."""
    return R.top_suspicious_hosts(analysis(spark, data_dir).suspicious)


def event_id_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent event IDs among valid events, labelled."""
    return R.event_id_distribution(analysis(spark, data_dir).normalized)


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits of each detection rule over all valid events."""
    return R.rule_breakdown(analysis(spark, data_dir).detected)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of window anomaly scores for normal and anomalous windows."""
    return R.score_histogram(analysis(spark, data_dir).scored)


def top_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most severe suspicious windows, formatted for analysts."""
    a = analysis(spark, data_dir)
    return R.top_windows(a.scored, a.suspicious.count())


def top_threat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty threat events with the highest event rule score, formatted."""
    a = analysis(spark, data_dir)
    # Every suspicious window holds at least one event, so threat events
    # exist exactly when suspicious windows do.
    return R.top_threat_events(a.threats, a.detected, a.suspicious.count())


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the run."""
    return R.summary_kpis(analysis(spark, data_dir).scored)


def feature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's mean over anomalous windows lies from its overall mean."""
    return R.feature_deviation(analysis(spark, data_dir).scored)


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten process images with the most valid events."""
    return R.ranked_groups(analysis(spark, data_dir).detected, "_process")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most valid events."""
    return R.ranked_groups(analysis(spark, data_dir).detected, "_user")


# -- hunting -----------------------------------------------------------------------

def lsass_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """LSASS accesses per host and accessing process."""
    return H.lsass_access_summary(analysis(spark, data_dir).detected)


def rule_severity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert events per host graded by their highest rule severity."""
    return H.rule_severity_events(analysis(spark, data_dir).detected)


def rule_hits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, alerts and rule hits per host and event ID with subtotals."""
    return H.rule_hits_rollup(analysis(spark, data_dir).detected)


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's events and alerts by UTC hour of day."""
    return H.hourly_activity_profile(analysis(spark, data_dir).detected)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector lag per host, to tune stream lateness bounds."""
    return H.late_arrivals(analysis(spark, data_dir, keep=("received_at",)).normalized)


def new_process_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process images new to a host on the last day of data."""
    return H.new_process_images(analysis(spark, data_dir).normalized)


def rare_process_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process images seen on at most two hosts."""
    return H.rare_process_images(analysis(spark, data_dir).normalized)


def host_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triage line per host."""
    a = analysis(spark, data_dir)
    return H.host_risk_summary(a.detected, a.windows, a.evidence)


def host_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host window against the host's previous active window."""
    a = analysis(spark, data_dir)
    return H.host_window_change(a.windows, a.evidence)


def host_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host windows whose volume departs from the host's own recent baseline."""
    return H.host_baseline_drift(analysis(spark, data_dir).windows)


def host_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host activity split into sessions by fifteen idle minutes."""
    return H.host_activity_sessions(analysis(spark, data_dir).detected, 15)


def alert_context_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host activity in the minute before each LSASS access."""
    return H.alert_context_events(analysis(spark, data_dir).detected, 60)


def lsass_access_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest earlier creation of the process behind each LSASS access."""
    return H.lsass_access_context(analysis(spark, data_dir).detected)


def renamed_hack_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches of known hacking tools under another name, given away by the file hash."""
    return H.renamed_hack_tools(analysis(spark, data_dir).detected)


def connection_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly spaced each process's connections to a destination are."""
    keep = ("destination_hostname", "destination_ip")
    return H.connection_regularity(analysis(spark, data_dir, keep=keep).normalized)


def build_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical host windows joined into incidents over time and network connections."""
    return I.build_incidents(analysis(spark, data_dir, keep=("destination_hostname",)).detected)


def attack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts where an encoded command, an LSASS access and a connection follow within half an hour."""
    return attack_chains(analysis(spark, data_dir).detected)


def open_sessions_at_tool_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each use of a hacking tool, the other hosts where its user was logged on."""
    return L.open_sessions_at_tool_use(analysis(spark, data_dir).detected, tables.read_table(spark, data_dir, "logon_sessions"))


def process_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ancestry to the oldest known ancestor."""
    a = analysis(spark, data_dir, keep=("process_guid", "parent_process_guid"))
    return G.process_lineage(a.detected)


def process_tree_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process tree root: size, depth and alerting processes."""
    a = analysis(spark, data_dir, keep=("process_guid", "parent_process_guid"))
    return G.process_tree_alerts(G.process_lineage(a.detected), G.process_nodes(a.detected))


def process_tree_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each process and everything it started did: connections, files and LSASS accesses."""
    return G.process_tree_activity(tables.read_table(spark, data_dir, "process_events"))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts reachable over network connections from compromised-looking hosts."""
    a = analysis(spark, data_dir, keep=("destination_hostname",))
    return G.lateral_movement_reach(a.detected)


# -- approximate -------------------------------------------------------------------

def approx_distinct_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct processes, users and command lines per host and day."""
    return A.approx_distinct_per_host(analysis(spark, data_dir).normalized)


def program_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program and day, about how many hosts ran it and how many of them are new; stores the daily summaries."""
    return S.program_spread(materialize(S.daily_program_hosts(analysis(spark, data_dir).normalized), "program_hosts"))


def heavy_hitter_command_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent command lines, estimated in one pass."""
    return A.heavy_hitter_command_lines(analysis(spark, data_dir).normalized)


def cmd_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate command-length percentiles per host."""
    return A.cmd_length_quantiles(analysis(spark, data_dir).detected)


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th-percentile anomaly threshold and the windows below it."""
    return A.approx_anomaly_threshold(analysis(spark, data_dir).scored)


# -- input quality -------------------------------------------------------------------

def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with repeated deliveries removed, written and normalised."""
    raw = tables.endpoint_events(spark, data_dir)
    out = fresh_dir(spark, "dedupe_events")
    Q.dedupe_records(raw).write.parquet(out)
    deduped = spark.read.parquet(out)
    return N.normalize_events(deduped, keep=("received_at", "event_record_id")).select(
        "event_time", "received_at", "event_record_id", "event_id", "_process", "_parent",
        "_cmd", "_host", "_user", "_image_loaded", "_target_image", "_target_filename",
        "signed", "signature_status", "hashes")


def pseudonymize_events(spark: SparkSession, data_dir: str, secret: str = "secret") -> DataFrame:
    """Events with every name of a person or machine replaced; writes them as a table fit to share."""
    return materialize(pseudonymize(tables.endpoint_events(spark, data_dir), secret), "pseudonymized_events")


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the analysis drops or defaults, with reasons; writes clean and quarantine tables."""
    raw = tables.endpoint_events(spark, data_dir)
    out = fresh_dir(spark, "quarantine")
    Q.valid_records(raw).write.parquet(f"{out}/clean")
    Q.quarantine_reasons(raw).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def field_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source fields are filled per channel and event type."""
    return Q.field_coverage_profile(tables.endpoint_events(spark, data_dir))


# -- archives and snapshots ------------------------------------------------------------


ARCHIVE_WINDOW_COLUMNS = ("_host", "time_window", "total_events", "rule_score", "anomaly_score", "is_anomaly",
                          "anomaly_risk", "severity_score", "severity", "top_reasons")


def analyze_archives(spark: SparkSession, data_dir: str, uris: Sequence[str] | None = None) -> DataFrame:
    """Graded host windows of the logs in archives, kept as JSON lines on the way.

    Takes the archives at ``uris``, each of which must be readable, or else all
    readable ones of the listing.
    """
    listing = tables.archive_files(spark, data_dir) if uris is None else fetch_archives(
        spark.createDataFrame([(uri,) for uri in uris], "uri string"))
    graded = RUN.analyze_archives(listing, fresh_dir(spark, "archive_analysis"), strict=uris is not None)
    return graded.select(*ARCHIVE_WINDOW_COLUMNS)


# -- exports -----------------------------------------------------------------------------

def export_alerts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat-event alert records written as gzipped CSV, returned as read back."""
    records = analysis(spark, data_dir).threats.select(*EXPORT_CSV_COLUMNS)
    out = fresh_dir(spark, "alerts_csv")
    with small_side_hashed(spark):
        X.export_csv(records, out, "gzip")
    return X.read_csv_text(spark, out, EXPORT_CSV_COLUMNS)


EXPORT_CSV_COLUMNS = ("event_time", "_host", "event_id", "_process", "_parent", "_cmd",
                      "rule_score", "is_alert", "anomaly_score", "severity", "top_reasons")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature contributed to the score of every anomalous host window."""
    a = analysis(spark, data_dir)
    return explain_scores(a.scored.where("is_anomaly"), a.model)


# -- models and whole runs -------------------------------------------------------------

FROZEN_MODEL_CUTOFF = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def score_new_windows_frozen_model(spark: SparkSession, data_dir: str,
                                   cutoff: dt.datetime = FROZEN_MODEL_CUTOFF) -> DataFrame:
    """Train on windows before the cutoff once, score later windows with the stored model."""
    windows = analysis(spark, data_dir).windows
    return RUN.frozen_model_scores(windows, cutoff, fresh_dir(spark, "models"))


def model_feature_drift(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FROZEN_MODEL_CUTOFF) -> DataFrame:
    """How far each model feature has moved since the windows before the cutoff."""
    return D.feature_drift(analysis(spark, data_dir).windows, cutoff)


def tune_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each contamination setting would flag, with and without strict signature checks."""
    return RUN.sensitivity(tables.endpoint_events(spark, data_dir))


def iforest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the 200-tree forest over all host windows; return its node table."""
    path = fresh_dir(spark, "models")
    RUN.train_and_store_model(analysis(spark, data_dir).windows, path)
    return RUN.model_nodes(spark, path)


def endpoint_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from refresh requests to exports and report tables; lists its outputs."""
    return RUN.run_endpoint_analysis(
        spark, tables.endpoint_events(spark, data_dir), tables.archive_files(spark, data_dir),
        tables.refresh_requests(spark, data_dir), fresh_dir(spark, "runs"))
