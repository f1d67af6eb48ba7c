"""Each job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import duckdb
import pytest

from hostlens.plans import queries, reference_sql
from tests.conftest import assert_same_rows, data_root

TABLES = ("endpoint_events", "archive_files", "refresh_requests", "process_events")
JOBS = sorted(reference_sql.all_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        path = data_root().parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, folder, duck, job):
    actual = getattr(queries, job)(spark, folder).toPandas()
    expected = duck.sql(reference_sql.sql_for(job)).df()
    assert_same_rows(actual, expected)
