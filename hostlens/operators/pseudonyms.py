"""Replace the names of people and machines wherever they stand in event records.

Names are taken from the fields that hold them and then searched in every
text, command lines and paths included. Each is replaced by a keyed hash, so
equal names stay equal and records can still be joined and counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.session import materialize, ship_code

USER_FIELDS = ("user_name",)
HOST_FIELDS = ("hostname", "computer", "destination_hostname")
# Fields that hold no names: a time and a fixed word.
UNTOUCHED = ("event_time", "channel")
# Names that one task holds in memory; more are searched in several passes.
NAMES_AT_ONCE = 500_000

_RUN = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case, sign by sign, so that every place stays where it is."""
    low = text.lower()
    return low if len(low) == len(text) and "Σ" not in text else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def names_in(events: DataFrame) -> DataFrame:
    """``name``: the distinct users and hosts of ``events``, without domains; built-in accounts have none."""
    def user(c: Column) -> Column:
        return F.when(~F.upper(c).startswith("NT AUTHORITY\\"), F.substring_index(c, "\\", -1))

    found = F.array(*(user(F.col(c)) for c in USER_FIELDS), *(F.substring_index(c, ".", 1) for c in HOST_FIELDS))
    names = events.select(F.explode(found).alias("name")).distinct()
    return names.select(F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name")).where("name != ''").distinct()


class NameFinder:
    """Finds names in texts by their first run of letters and digits."""

    def __init__(self, names: Iterable[str]):
        self.by_run: dict[str, list[tuple[int, str]]] = {}
        self.signs: list[str] = []
        for name in sorted({fold(n) for n in names}):
            run = _RUN.search(name)
            if run:
                self.by_run.setdefault(run[0], []).append((run.start(), name))
            else:
                self.signs.append(name)

    def find(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every name with no letter or digit directly before or after it."""
        low, hits = fold(text), []
        for run in _RUN.finditer(low):
            for offset, name in self.by_run.get(run[0], ()):
                start = run.start() - offset
                if start >= 0 and low.startswith(name, start):
                    hits.append((start, start + len(name)))
        for name in self.signs:
            start = low.find(name)
            while start >= 0:
                hits.append((start, start + len(name)))
                start = low.find(name, start + 1)
        free = lambda i: not 0 <= i < len(low) or not _RUN.match(low[i])
        return [(a, b) for a, b in hits if free(a - 1) and free(b)]


def replace_names(text: str, hits: Iterable[tuple[int, int]], secret: str) -> str:
    """``text`` with a keyed hash for each hit; of overlapping ones the first and then the longest counts."""
    parts, done = [], 0
    for a, b in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if a >= done:
            parts += [text[done:a], "id-", sha256((secret + fold(text[a:b])).encode()).hexdigest()[:16]]
            done = b
    return "".join(parts) + text[done:]


def _each_text(rows: DataFrame, columns: Sequence[str], change: Callable[[str], str]) -> DataFrame:
    """``rows`` with every distinct text of a batch changed once."""
    places = [rows.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = list(batch.columns)
            for place in places:
                texts = arrays[place].dictionary_encode()
                arrays[place] = pa.array(map(change, texts.dictionary.to_pylist()), pa.string()).take(texts.indices)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return rows.mapInArrow(run, rows.schema)


def pseudonymize(events: DataFrame, secret: str, names_at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """``events`` with every name of a user or host replaced, in any spelling and column.

    A name becomes ``id-`` and 16 hexadecimal digits that depend on ``secret``
    and the name in lower case only. Rows, columns and all other text stay as
    they are, nulls included. Names go to all tasks, ``names_at_once`` at a time;
    with more of them, places found so far are stored between passes.
    """
    spark = events.sparkSession
    ship_code(spark)
    names = materialize(names_in(events), "names")
    parts = -(-names.count() // names_at_once)
    columns = [f.name for f in events.schema if isinstance(f.dataType, T.StringType) and f.name not in UNTOUCHED]
    part = lambda k: [r[0] for r in names.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == k).collect()]
    if parts == 0:
        return events
    if parts == 1:
        finder = spark.sparkContext.broadcast(NameFinder(part(0)))
        return _each_text(events, columns, lambda t: t and replace_names(t, finder.value.find(t), secret))

    # Each text carries the places found so far in front of it.
    rows = events.select(*(F.concat(F.lit("|"), c).alias(c) if c in columns else F.col(c) for c in events.columns))

    def split(marked: str) -> tuple[list[tuple[int, int]], str]:
        places, _, text = marked.partition("|")
        numbers = [int(n) for n in places.split()]
        return list(zip(numbers[::2], numbers[1::2])), text

    def searching(finder) -> Callable[[str], str]:
        def search(marked: str) -> str:
            hits, text = split(marked)
            return " ".join(f"{a} {b}" for a, b in hits + finder.value.find(text)) + "|" + text
        return search

    for k in range(parts):
        finder = spark.sparkContext.broadcast(NameFinder(part(k)))
        rows = materialize(_each_text(rows, columns, searching(finder)), "names_found")
        finder.destroy()

    def finish(marked: str) -> str:
        hits, text = split(marked)
        return replace_names(text, hits, secret)

    return _each_text(rows, columns, finish)
