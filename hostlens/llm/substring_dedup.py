"""Remove passages that an earlier document already has.

A passage is a window of consecutive words. Counting every window exactly would
move the corpus several times over, so a count-min sketch comes first: each
partition counts in a sketch of its own, the merged sketch never counts too
little, and only windows that may occur twice are grouped exactly afterwards.
A window is counted by an anchor, one of the shorter word runs inside it, which
equal windows share and neighbouring windows mostly have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of
from hostlens.llm.words import shingles, split_words, windows_inside
from hostlens.session import ship_code

ANCHOR = 8
ROWS = 2
BLOCK_BITS = 20
# Candidate windows that a task compares among themselves before they are moved.
GROUPED = 1_500_000


def _anchors(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the smallest of its runs, and every such run once per place."""
    run = min(ANCHOR, width)
    runs = shingles(hashes, run, 5)
    least = runs[starts].copy()
    for k in range(1, width - run + 1):
        np.minimum(least, runs[starts + k], out=least)
    chosen = np.zeros(len(runs), bool)
    for k in range(width - run + 1):
        chosen[starts[runs[starts + k] == least] + k] = True
    return least, runs[chosen]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """An anchor's cell in each row of the sketch; rows lie one after another."""
    row_bits = bits - 1
    return [(anchors >> np.uint64(64 - row_bits * (r + 1)) & np.uint64((1 << row_bits) - 1)).astype(np.int64)
            + (r << row_bits) for r in range(ROWS)]


def repeated_cells(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """A bit for each cell of the merged sketch: whether it counted two or more."""
    size = 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for words in split_words(batch["text"]):
                starts = windows_inside(words.offsets, width)
                if len(starts):
                    found += [c.astype(np.uint32) for c in _cells(_anchors(words.hashes, starts, width)[1], bits)]
        if not found:
            return
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
        marked = (cells & (size - 1)) << 1 | (counts > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int32)), pa.array([part.astype("<u4").tobytes() for part in np.split(marked, first[1:])])],
            ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                marked = np.frombuffer(cells.as_buffer(), "<u4")
                seen = once.setdefault(block, np.zeros(size, bool))
                more = twice.setdefault(block, np.zeros(size, bool))
                cell = marked >> 1
                more[cell] |= seen[cell] | (marked & 1).astype(bool)
                seen[cell] = True
        if once:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(twice), pa.int32()), pa.array([np.packbits(b, bitorder="little").tobytes() for b in twice.values()])],
                ["block", "cells"])

    schema = "block int, cells binary"
    merged = np.zeros(1 << (bits - 3), np.uint8)
    blocks = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema)
    for row in store(blocks, "window-sketch").toLocalIterator():
        merged[row["block"] * size // 8:][:size // 8] = np.frombuffer(row["cells"], np.uint8)
    return merged


def repeated_windows(docs: DataFrame, width: int = 13, sketch_bits: int = 28) -> DataFrame:
    """``doc_id, at``: windows whose words also start in a document with a smaller id.

    The sketch has ``2 ** sketch_bits`` cells (at least 2**21), of which one bit
    each is sent to every executor. More windows than cells cost time, not
    results: the exact pass then groups more of them. It tells windows apart by
    two 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.where("doc_id is not null").select("doc_id", text_of().alias("text"))
    shared = spark.sparkContext.broadcast(repeated_cells(docs, width, sketch_bits))
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), docs.schema["doc_id"],
                           T.StructField("at", T.IntegerType()), T.StructField("later", T.BooleanType())])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, found, rows = shared.value, [], 0
        for batch in batches:
            for words in split_words(batch["text"]):
                starts = windows_inside(words.offsets, width)
                if not len(starts):
                    continue
                anchors, maybe = _anchors(words.hashes, starts, width)[0], np.ones(len(starts), bool)
                for cell in _cells(anchors, sketch_bits):
                    maybe &= (bitmap[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                starts = starts[maybe]
                text = np.searchsorted(words.offsets, starts, "right") - 1
                found.append(pa.RecordBatch.from_arrays(
                    [*[pa.array(shingles(words.hashes, width, seed)[starts].view(np.int64)) for seed in (1, 2)],
                     batch["doc_id"].take(pa.array(text + words.first)),
                     pa.array((starts - words.offsets[text]).astype(np.int32))], schema.names[:4]))
                rows += len(starts)
                if rows > GROUPED:
                    yield from _settle(found)
                    found, rows = [], 0
        yield from _settle(found)

    windows = docs.mapInArrow(candidates, schema)
    # What is left of a window is one document for each part of a partition, however common it is.
    first = F.min("doc_id").over(Window.partitionBy("a", "b"))
    return (windows.where("not later").withColumn("first", first).where("doc_id > first").select("doc_id", "at")
            .union(windows.where("later").select("doc_id", "at")))


def _settle(found: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows that an earlier document among the same rows has as well."""
    if not found:
        return
    table = pa.Table.from_batches(found).combine_chunks()
    if not table.num_rows:
        return
    a, b = table["a"].to_numpy(), table["b"].to_numpy()
    rank = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(a, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(a[order]) != 0]))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(a))))
    # Windows that share only one of their hashes are left to the exact pass.
    same = np.minimum.reduceat(b[order], starts) == np.maximum.reduceat(b[order], starts)
    later = np.empty(len(a), bool)
    later[order] = same[group] & (rank[order] > np.minimum.reduceat(rank[order], starts)[group])
    yield from table.append_column("later", pa.array(later)).to_batches(max_chunksize=100_000)


def remove_repeats(docs: DataFrame, width: int = 13, sketch_bits: int = 28) -> DataFrame:
    """Texts without the words that windows of earlier documents cover.

    Returns ``doc_id, n_words, n_removed, text``, the words that stay joined by
    one space. Windows are judged on the texts as given, not on what is left of
    earlier ones. The document with the smallest ``doc_id`` keeps a passage,
    also where it repeats it itself. Null texts are empty; a row without
    ``doc_id`` stays whole, and rows that share one must share their text.
    Other columns are ignored.
    """
    places = store(repeated_windows(docs, width, sketch_bits).groupBy("doc_id")
                   .agg(F.collect_set("at").alias("at")), "repeated-windows")
    rows = docs.select("doc_id", text_of().alias("text")).join(places, "doc_id", "left")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, at in zip(batch["text"], batch["at"]):
                words = text.as_py().encode().split()
                total.append(len(words))
                if at.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    at = at.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + width, -1)
                    words = list(compress(words, np.cumsum(change[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                schema.names)

    return rows.mapInArrow(remove, schema)
