"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest

from hostlens import __main__ as cli
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    names = [line.split()[0] for line in out.splitlines() if line.strip()]
    assert "score_windows" in names and "threat_events" in names and "analysis" not in names


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "rb")
    cli.main(["rule_breakdown", str(data_root() / "sf0.001"), out])
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        cli.main(["rule_breakdown", str(data_root() / "sf0.001"), out])
