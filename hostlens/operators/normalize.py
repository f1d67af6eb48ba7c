"""Normalisation: parse event times and map Sysmon and Security field names.

Sysmon and the Windows Security channel name the same facts differently
(``image`` versus ``new_process_name``, ``hostname`` versus ``computer``).
Normalisation adds eight fixed text columns that the rules and features
read, whatever the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import first_present, parse_event_time

UNKNOWN = "UNKNOWN"

# Output column -> (source fields in order of preference, fill for null).
FIELD_MAP = {
    "_process": (("image", "new_process_name"), UNKNOWN),
    "_parent": (("parent_image", "parent_process_name"), UNKNOWN),
    "_cmd": (("command_line",), UNKNOWN),
    "_host": (("hostname", "computer"), UNKNOWN),
    "_user": (("user_name",), UNKNOWN),
    "_image_loaded": (("image_loaded",), ""),
    "_target_image": (("target_image",), ""),
    "_target_filename": (("target_filename",), ""),
}

# Fields passed through unchanged (typed nulls when the source lacks them).
PASSTHROUGH = (("signed", "string"), ("signature_status", "string"), ("hashes", "string"))

NORMALIZED_COLUMNS = (
    "event_time", "event_id", *FIELD_MAP, *(name for name, _ in PASSTHROUGH),
)


def resolved_field(raw: DataFrame, output: str, mode: str = "column") -> Column:
    """The normalised text column ``output`` of ``raw``.

    ``mode="column"`` takes the first source field that exists in the table
    (one choice per table). ``mode="row"`` takes, per row, the first source
    field that is not null; use it for explicit schemas and streams, where
    every field exists whether or not the log type fills it.
    """
    sources, fill = FIELD_MAP[output]
    if mode == "row":
        present = [F.col(f"`{s}`") for s in sources if s in raw.columns]
        value = F.coalesce(*present) if present else F.lit(None).cast("string")
    elif mode == "column":
        value = first_present(raw, sources)
    else:
        raise ValueError(f"unknown alias mode {mode!r}")
    return F.coalesce(value.cast("string"), F.lit(fill))


def normalized_columns(raw: DataFrame, mode: str = "column") -> dict[str, Column]:
    """The normalised columns as expressions over ``raw`` (event time unfiltered)."""
    cols = {
        "event_time": parse_event_time(first_present(raw, ("event_time",))),
        "event_id": first_present(raw, ("event_id",), "bigint").try_cast("bigint"),
    }
    for output in FIELD_MAP:
        cols[output] = resolved_field(raw, output, mode)
    for name, data_type in PASSTHROUGH:
        cols[name] = first_present(raw, (name,), data_type).cast(data_type)
    return cols


def normalize_events(raw: DataFrame, mode: str = "column",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Valid events with the normalised columns, plus any ``keep`` columns.

    Rows whose event time does not parse are dropped; everything else,
    repeated rows included, is kept. Values are not trimmed or re-cased.
    """
    cols = normalized_columns(raw, mode)
    extra = [F.col(f"`{c}`") for c in keep if c not in cols]
    return (
        raw.select(*(expr.alias(name) for name, expr in cols.items()), *extra)
        .where(F.col("event_time").isNotNull())
    )
