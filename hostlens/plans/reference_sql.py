"""DuckDB statements that state what some jobs return, for testing them.

Each ``<job>.sql`` file beside this module is one statement over the raw
tables registered as views under their own names (``endpoint_events``,
...). A line ``-- @events`` stands for the shared common table expressions
of ``events_base.sql`` (normalised, detected and featured events, host
windows and rule evidence) over ``endpoint_events``, or over another
common table expression when named after the marker; each job's file then
only states its own part.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE_MARKER = "-- @events"


def _base(source: str) -> str:
    text = (_HERE / "events_base.sql").read_text().strip().rstrip(",")
    return text.replace("@source", source)


def sql_for(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    before, marker, after = text.partition(_BASE_MARKER)
    if not marker:
        return text
    # "-- @events" reads endpoint_events; "-- @events <cte>" reads another CTE.
    first_line, _, after = after.partition("\n")
    source = first_line.strip() or "endpoint_events"
    joiner = "\n" if after.lstrip().upper().startswith("SELECT") else ",\n"
    return before + _base(source) + joiner + after


def all_sql() -> dict[str, str]:
    """Every job that has a statement, by job name."""
    return {p.stem: sql_for(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "events_base"}
