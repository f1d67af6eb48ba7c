"""Rearrange texts so that a model learns to fill in their middle.

A text is a piece table: a list of pieces, each a range of an immutable buffer.
One buffer holds the text, another the sentinels that mark its parts. Cutting
splits a piece, an arrangement permutes the pieces, and the inverse permutation
restores the text. Characters are copied only when the output is written.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import text_of
from hostlens.session import ship_code

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
# Where each piece of an output comes from: the text's prefix, middle and suffix are
# pieces 0 to 2, the sentinels pieces 3 to 5.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
# Rows leave a task in batches of about this many bytes.
BATCH_BYTES = 16_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass(frozen=True)
class PieceTable:
    """Text as ``(buffer, start, stop)`` ranges of buffers that never change."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, *buffers: bytes) -> PieceTable:
        return cls(tuple(map(memoryview, buffers)), tuple((k, 0, len(b)) for k, b in enumerate(buffers)))

    def cut(self, piece: int, *places: int) -> PieceTable:
        """Split one piece at places counted from its start."""
        buffer, start, stop = self.pieces[piece]
        edges = [start, *(start + p for p in places), stop]
        parts = [(buffer, a, b) for a, b in zip(edges, edges[1:])]
        return PieceTable(self.buffers, (*self.pieces[:piece], *parts, *self.pieces[piece + 1:]))

    def arrange(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def restore(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arrange(order)``."""
        return self.arrange(tuple(np.argsort(order).tolist()))

    def views(self) -> Iterator[memoryview]:
        return (self.buffers[k][a:b] for k, a, b in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.views())


def token_starts(text: bytes) -> np.ndarray:
    """Byte positions where tokens begin: a run of ASCII letters, or any other character."""
    data = np.frombuffer(text, np.uint8)
    starts = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def characters(text: memoryview) -> int:
    """Code points in UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(text: bytes, starts: np.ndarray, draws: tuple[int, ...], moved: int, suffix_first: int) -> tuple[str, PieceTable]:
    """The form that the draws choose for a text, and its pieces in that form."""
    if not text or draws[2] % 100 >= moved or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", PieceTable.of(text)
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    edges = np.append(starts, len(text))
    a, b = sorted(int(edges[d % len(edges)]) for d in draws[:2])
    return form, PieceTable.of(text, SENTINELS).cut(1, 3, 6).cut(0, a, b).arrange(ORDERS[form])


def original(output: bytes, form: str) -> bytes:
    """The text behind an output, found from its sentinels alone."""
    if form == "plain":
        return output
    first, second = (SUFFIX, MIDDLE) if form == "psm" else (PREFIX, MIDDLE)
    a = output.index(first, 3)
    b = output.index(second, a + 3)
    table = PieceTable.of(output).cut(0, 3, a, a + 3, b, b + 3).restore(ORDERS[form])
    return b"".join([*table.views()][:3])


def fill_in_middle(docs: DataFrame, seed: str = "1", moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every text in the form that its ``doc_id`` draws.

    Returns ``doc_id, n`` (tokens), ``form, prefix_chars, middle_chars, output,
    output_sha256``. ``moved`` percent of the texts are cut at two tokens into
    prefix, middle and suffix; of these, ``suffix_first`` percent start with the
    suffix (``spm``), others with the prefix (``psm``). The rest stay ``plain``,
    as do empty and null texts and those that hold a sentinel; they have no
    lengths. Draws depend on ``seed`` and ``doc_id`` only, so repeated rows get
    the same output, and a null ``doc_id`` draws like an empty one. Other
    columns are ignored.
    """
    ship_code(docs.sparkSession)
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()), T.StructField("output_sha256", T.StringType())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, found in _in_parts(batch, "doc_id", lambda text, key: row(text.as_py().encode(), key.as_py())):
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(c, t) for c, t in zip(zip(*found), types)]], schema.names)

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def row(text: bytes, key: object) -> tuple:
        draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])
        starts = token_starts(text)
        form, table = rearranged(text, starts, draws, moved, suffix_first)
        lengths = (None, None)
        if form != "plain":
            prefix, middle, *_ = table.restore(ORDERS[form]).views()
            lengths = characters(prefix), characters(middle)
        return len(starts), form, *lengths, bytes(table).decode(), table.sha256()

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(rearrange, schema)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` (with ``form`` and ``output``) with the original texts as ``text``."""
    ship_code(outputs.sparkSession)
    rows = outputs.select(*[c for c in outputs.columns if c not in ("text", "output")], F.col("output").alias("text"))
    schema = T.StructType(rows.schema.fields)

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, found in _in_parts(batch, "form", lambda text, form: original(text.as_py().encode(), form.as_py()).decode()):
                part = batch.slice(at, len(found))
                at += len(found)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], schema.names)

    return rows.mapInArrow(read_back, schema)


def _in_parts(batch: pa.RecordBatch, beside: str, make) -> Iterator[tuple[pa.Array, list]]:
    """Results of ``make(text, other)`` for the rows of a batch, in parts of bounded size."""
    found, size, first = [], 0, 0
    for k, (text, other) in enumerate(zip(batch["text"], batch[beside])):
        found.append(make(text, other))
        size += len(text.as_buffer())
        if size > BATCH_BYTES:
            yield batch[beside].slice(first, k + 1 - first), found
            found, size, first = [], 0, k + 1
    if found:
        yield batch[beside].slice(first), found
