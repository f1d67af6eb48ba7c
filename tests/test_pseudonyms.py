"""Names are replaced everywhere, as a plain search over all names would do it."""

from __future__ import annotations

from hashlib import sha256

import pytest

from hostlens.operators.pseudonyms import pseudonymize

SCHEMA = ("event_time string, channel string, event_id long, user_name string, hostname string, computer string, "
          "destination_hostname string, command_line string")
# Made-up people and machines.
ROWS = [
    ("anna", "Anna", 1, "CORP\\Anna", "WS01.example.test", None, None, "copy C:\\Users\\ANNA\\x \\\\ws01\\c$ Annabel _anna_ anna2"),
    ("t", "c", 3, "CORP\\Anna Berg", " ws01 ", "", "db-1.example.test", "anna berg; anna-berg, DB-1.example.test db-12 xdb-1"),
    ("t", "c", None, "NT AUTHORITY\\SYSTEM", None, "DB", ".x", "system db db-1-db"),
    ("t", "c", None, "CORP\\Jörg.Ås", None, "$-", "Berg Anna", "JÖRG.ÅS anna berg anna a$-b $-$- \n $-"),
    (None,) * 8,
    (None,) * 8,
]
NAMES = {"anna", "anna berg", "jörg.ås", "ws01", "db-1", "db", "$-", "berg anna"}


def plain(text, secret):
    """Search every name at every place."""
    if text is None:
        return None
    low, out, i = text.lower(), "", 0
    while i < len(text):
        ends = [i + len(n) for n in NAMES if low.startswith(n, i) and not (i and low[i - 1].isalnum())
                and not low[i + len(n):i + len(n) + 1].isalnum()]
        if ends:
            out += "id-" + sha256((secret + low[i:max(ends)]).encode()).hexdigest()[:16]
            i = max(ends)
        else:
            out, i = out + text[i], i + 1
    return out


@pytest.mark.parametrize("at_once", [100, 3])
def test_equals_plain_search(spark, at_once):
    found = pseudonymize(spark.createDataFrame(ROWS, SCHEMA), "key", at_once).collect()
    expected = [(*r[:3], *(plain(t, "key") for t in r[3:])) for r in ROWS]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_without_names(spark):
    rows = [("t", "c", 1, None, None, "", " ", "plain text")]
    assert [tuple(r) for r in pseudonymize(spark.createDataFrame(rows, SCHEMA), "key").collect()] == rows
