"""Find equal texts by comparing recipes of content-defined chunks.

Texts are cut where their content says so, and each distinct chunk is moved and
compared once. After that a chunk stands for its identifier, and texts are equal
if their ordered lists of identifiers are. Long documents are thus never moved
or sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of, without_space
from hostlens.llm.words import texts
from hostlens.session import ship_code

# One position in 1024 ends a chunk; runs without one are cut at 64 KiB.
MEAN_BITS, MOST = 10, 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of all texts: text ends, and where eight bytes say so."""
    n = len(data)
    cuts = [offsets[1:]]
    step = 1 << 22
    for at in range(0, max(n - 7, 0), step):
        size = min(step, n - 7 - at)
        eight = np.ndarray((size,), np.dtype("<u8"), data, at, (1,))
        hit = np.flatnonzero(eight * _ODD >> np.uint64(64 - MEAN_BITS) == 0) + at + 8
        # The eight bytes must belong to one text.
        cuts.append(hit[np.searchsorted(offsets, hit - 8, "right") == np.searchsorted(offsets, hit - 1, "right")])
    ends = np.unique(np.concatenate(cuts))
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]])
    long = np.flatnonzero(ends - starts > MOST)
    forced = [np.arange(starts[i] + MOST, ends[i], MOST) for i in long]
    return np.unique(np.concatenate([ends, *forced])).astype(np.int64)


def chunked(rows: DataFrame) -> DataFrame:
    """``rows`` with its ``text`` replaced by ``chunks``, an array of bytes."""
    ship_code(rows.sparkSession)
    names = [c for c in rows.columns if c != "text"]
    schema = T.StructType([*[rows.schema[c] for c in names], T.StructField("chunks", T.ArrayType(T.BinaryType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch["text"])
            data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
            ends = chunk_ends(data, offsets)
            edges = np.concatenate([[0], ends]).astype(np.int32)
            pieces = pa.BinaryArray.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(np.ascontiguousarray(data))])
            lists = np.searchsorted(ends, offsets, "right").astype(np.int32)
            lists[offsets == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], pa.ListArray.from_arrays(pa.array(lists), pieces)], schema.names)

    return rows.mapInArrow(cut, schema)


def recipes(rows: DataFrame, hash_bits: int = 64) -> DataFrame:
    """``rows`` with its ``text`` replaced by ``recipe``, an array of chunk identifiers.

    A chunk's identifier is its hash, once all chunks with that hash have
    proved to be equal. Where they differ, a running number tells them apart.
    """
    hashed = lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - hash_bits) if hash_bits < 64 else F.xxhash64(c)
    cut = chunked(rows)
    names = [c for c in cut.columns if c != "chunks"]
    distinct = (cut.select(F.explode("chunks").alias("chunk")).select(hashed("chunk").alias("h"), "chunk").distinct())
    clashes = store(distinct.groupBy("h").count().where("count > 1").select("h"), "chunk-clashes")
    if clashes.isEmpty():
        return cut.select(*names, F.transform("chunks", hashed).alias("recipe"))
    numbers = store(distinct.join(clashes, "h").withColumn(
        "number", F.row_number().over(Window.partitionBy("h").orderBy("chunk"))), "chunk-numbers")
    # Identifiers are assigned per chunk; a row number of its own brings them back together.
    cut = store(cut.withColumn("_row", F.monotonically_increasing_id()), "chunks")
    parts = cut.select("_row", F.posexplode("chunks").alias("at", "chunk")).withColumn("h", hashed("chunk"))
    lists = (parts.join(numbers, ["h", "chunk"], "left").groupBy("_row")
             .agg(F.array_sort(F.collect_list(F.struct("at", "h", F.coalesce("number", F.lit(0)).alias("number")))).alias("p")))
    return cut.join(lists, "_row", "left").select(
        *names, F.coalesce(F.flatten(F.transform("p", lambda x: F.array(x["h"], x["number"].cast("long")))),
                           F.expr("cast(array() as array<bigint>)")).alias("recipe"))


def find_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """For every row the document that stays of those with an equal text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are
    compared without ASCII white space; null counts as empty, and all empty
    texts are equal. The longest original text stays, then the smallest
    ``doc_id``. Rows that repeat a ``doc_id`` and its text count as copies and
    get the same verdict; a null ``doc_id`` comes before all others. Other
    columns are ignored.
    """
    text = without_space(text_of())
    rows = store(recipes(docs.select(
        "doc_id", F.length(text_of()).alias("chars"), F.sha2(text, 256).alias("text_sha256"), text.alias("text")),
        hash_bits), "recipes")
    groups = (rows.groupBy("recipe").agg(F.count("*").alias("group_size"),
                                         F.min(F.struct(-F.col("chars"), "doc_id")).alias("best"))
              .where("group_size > 1").select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"),
                                              F.lit(True).alias("copies")))
    keep = F.when(F.col("copies"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return rows.join(groups, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
