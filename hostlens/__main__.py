"""Run one named job over a data folder and write its result.

    python -m hostlens score_windows /data/endpoint /data/out/scored --format parquet
    python -m hostlens --list

Or grade the host windows of log archives (URIs) or of JSON-lines logs:

    python -m hostlens --archives file:///logs/a.zip file:///logs/b.zip --output /data/out/graded
    python -m hostlens --json-lines /logs/plain --output /data/out/graded --contamination 0.02
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hostlens.plans import queries


def jobs() -> dict:
    """Job name -> function of (spark, data_dir), as defined in ``hostlens.plans.queries``."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_") or name == "analysis":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def _grade_logs(spark, args: argparse.Namespace):
    from hostlens.plans import runs
    from hostlens.session import fresh_dir
    from hostlens.sources.fetch import fetch_archives

    settings = {"contamination": args.contamination, "strict_signature": args.strict_signature}
    if args.json_lines:
        return runs.analyze_json_lines(spark, args.json_lines, **settings)
    listing = fetch_archives(spark.createDataFrame([(uri,) for uri in args.archives], "uri string"))
    return runs.analyze_archives(listing, fresh_dir(spark, "archive_analysis"), **settings)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hostlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding endpoint_events.parquet and friends")
    parser.add_argument("result", nargs="?", help="where to write the job's result")
    logs = parser.add_mutually_exclusive_group()
    logs.add_argument("--archives", nargs="+", metavar="URI", help="grade the host windows of these ZIP archives")
    logs.add_argument("--json-lines", metavar="PATH", help="grade the host windows of these JSON-lines logs")
    parser.add_argument("--output", help="where to write graded windows")
    parser.add_argument("--contamination", type=float, default=0.05, help="share of windows to call anomalous when grading")
    parser.add_argument("--strict-signature", action="store_true", help="missing signature data is no evidence when grading")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    from_logs = bool(args.archives or args.json_lines)
    if args.list or not (args.job or from_logs):
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if from_logs and (args.job or not args.output):
        parser.error("logs are graded without a job name and need --output")
    if not from_logs and (args.job not in available or not args.data_dir or not args.result):
        parser.error("give a known job, a data folder and an output path")

    from pyspark.sql import SparkSession

    from hostlens.session import build_session

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(f"hostlens-{args.job or 'logs'}", master=args.master)
    result = _grade_logs(spark, args) if from_logs else available[args.job](spark, args.data_dir)
    writer = result.write  # refuses an existing output path
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output if from_logs else args.result)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
