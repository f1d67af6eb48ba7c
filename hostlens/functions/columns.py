"""Column resolution against whatever fields a log source happens to carry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_present(df: DataFrame, names: Sequence[str], data_type: str = "string") -> Column:
    """The first of ``names`` that is a column of ``df``, else a typed null.

    Resolution happens once, at plan time, per table and not per row: a log
    that carries ``image`` keeps it even where a row only has
    ``new_process_name``. Never use ``F.col`` directly on an optional field,
    since a missing name such as ``user`` could resolve to a SQL function.
    """
    present = set(df.columns)
    for name in names:
        if name in present:
            return F.col(f"`{name}`")
    return F.lit(None).cast(data_type)
