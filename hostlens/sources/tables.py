"""Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.session import join_path

ENDPOINT_EVENTS = "endpoint_events"
ARCHIVE_FILES = "archive_files"
REFRESH_REQUESTS = "refresh_requests"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Nothing is projected here: Catalyst prunes the scan to the columns the
    query uses and pushes its filters into the Parquet reader.
    """
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def endpoint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw endpoint log records (Sysmon and Security), one row per record."""
    return read_table(spark, data_dir, ENDPOINT_EVENTS)


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published log archives as a binary-file listing (path, content, ...)."""
    return read_table(spark, data_dir, ARCHIVE_FILES)


def refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to refresh a named raw snapshot from an ordered archive list."""
    return read_table(spark, data_dir, REFRESH_REQUESTS)
