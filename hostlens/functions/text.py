"""Text predicates and helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """True when ``col`` contains any needle, ignoring (Unicode) case.

    Needles are literal text (backslashes included). A null value gives
    false, never null. Lower-casing once and testing plain substrings keeps
    the work inside generated code, with no regex engine per row.
    """
    lowered = F.lower(col)
    test = None
    for needle in needles:
        hit = lowered.contains(needle.lower())
        test = hit if test is None else (test | hit)
    if test is None:
        return F.lit(False)
    return F.coalesce(test, F.lit(False))


def count_char(col: Column, char: str) -> Column:
    """Number of occurrences of a single character in ``col`` (0 for null)."""
    return F.coalesce(
        (F.length(col) - F.length(F.replace(col, F.lit(char), F.lit("")))).cast("long"),
        F.lit(0).cast("long"),
    )


def canonical_host(col: Column) -> Column:
    """Fold host-name variants: trim white space, lower-case, cut the domain.

    ``'WKS-1.corp.x'``, ``'wks-1'`` and ``'WKS-1 '`` all become ``'wks-1'``.
    """
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.substring_index(F.lower(trimmed), ".", 1)


def last_chars(col: Column, n: int) -> Column:
    """The last ``n`` characters of ``col`` (the whole value if shorter)."""
    return F.right(col, F.lit(n))
