"""Group texts whose SimHash fingerprints differ in few bits.

Distinct fingerprints are compared exactly, tile by tile. The fingerprints of a
tile agree in how many bits each quarter has set. Two fingerprints differ in at
least as many bits as these counts do, so tiles whose counts are further apart
than the radius never meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of
from hostlens.operators.components import connected_components
from hostlens.session import ship_code

# A fingerprint's four 16-bit quarters have 0 to 16 bits set each.
QUARTERS, COUNTS = 4, 17
# Pairs that are compared at once, and hashes whose bits are.
AT_ONCE = 1 << 21


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> bytes:
    """The eight bytes in which a bit is set if over half of all shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(width, len(words))
    starts = np.concatenate([[0], ends[:len(ends) - width]])
    ends = ends[width - 1:] - 1
    n, total = len(starts), np.zeros(64, np.int64)
    for at in range(0, n, AT_ONCE // 64):
        spans = zip(starts[at:at + AT_ONCE // 64].tolist(), ends[at:at + AT_ONCE // 64].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in spans])
        total += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * total > n).tobytes()


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, bits``: every text's fingerprint as a signed 64-bit number."""
    ship_code(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("bits", T.LongType())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(text.as_py().encode(), width, seed) for text in batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.frombuffer(found, ">i8").astype(np.int64))], schema.names)

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(summarise, schema)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what ``a[i] - b[i]`` connect among ``n`` nodes."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, before[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which are at most ``radius`` apart.

    Nodes are numbered through both tiles. Only links that hold a group together
    are kept, so there are fewer than nodes, however many pairs are close.
    """
    n, step = len(left) + len(right), max(1, AT_ONCE // max(1, len(right)))
    a = b = np.empty(0, np.int64)
    for at in range(0, len(left), step):
        close = np.bitwise_count(left[at:at + step, None] ^ right) <= radius
        i, j = np.nonzero(close)
        if len(i):
            a, b = np.concatenate([a, i + at]), np.concatenate([b, j + len(left)])
            if len(a) > 2 * n:
                a, b = spanning_links(a, b, n)
    return spanning_links(a, b, n) if len(a) else (a, b)


def fingerprint_links(heads: DataFrame, radius: int = 3, tile_size: int = 8192) -> DataFrame:
    """``a, b``: links that connect all ``head`` whose distinct ``bits`` are close.

    Tiles hold about ``tile_size`` fingerprints. A task sees two at a time.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    heads = heads.withColumn("counts", F.array(*quarters))
    # At most 17 ** 4 rows, however many fingerprints there are.
    sizes = store(heads.groupBy("counts").agg(F.ceil(F.count("*") / tile_size).cast("int").alias("tiles")), "fingerprint-counts")
    tiles = store(heads.join(F.broadcast(sizes), "counts")
                  .groupBy("counts", F.pmod(F.xxhash64("bits"), "tiles").cast("int").alias("tile"))
                  .agg(F.collect_list(F.struct("bits", "head")).alias("nodes")), "fingerprint-tiles")
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    # Which tiles meet is settled by their counts; their contents follow afterwards.
    pairs = (tiles.select("counts", "tile", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step"))
             .select("counts", "tile", F.zip_with("counts", "step", lambda x, y: x + y).alias("other_counts"))
             .join(F.broadcast(sizes.withColumnRenamed("counts", "other_counts")), "other_counts")
             .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .where("counts != other_counts or tile <= other_tile").drop("tiles"))
    others = tiles.select(F.col("counts").alias("other_counts"), F.col("tile").alias("other_tile"), F.col("nodes").alias("others"))
    met = pairs.join(tiles, ["counts", "tile"]).join(others, ["other_counts", "other_tile"]).select("nodes", "others")
    kind = heads.schema["head"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["nodes"], batch["others"]):
                left, right = left.values, right.values
                a, b = near_links(*[pc.struct_field(side, "bits").to_numpy().view(np.uint64) for side in (left, right)], radius)
                if len(a):
                    names = pa.concat_arrays([pc.struct_field(side, "head") for side in (left, right)])
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], ["a", "b"])

    return met.mapInArrow(compare, schema)


def group_documents(docs: DataFrame, width: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents link if their fingerprints differ in at most ``radius`` bits; a
    component is named by the smallest ``doc_id`` that links lead to. Texts
    without a word (null and empty ones too) have fingerprint zero and link like
    any other. Repeated rows share their fingerprint. A null ``doc_id`` names no
    component and connects no others. Other columns are ignored.
    """
    rows = store(fingerprints(docs, width, seed), "fingerprints")
    heads = store(rows.groupBy("bits").agg(F.min("doc_id").alias("head")), "fingerprint-heads")
    groups = connected_components(fingerprint_links(heads.where("head is not null"), radius), store)
    named = (heads.join(groups, heads["head"] == groups["node"], "left")
             .select("bits", F.coalesce("component", "head").alias("component_id")))
    return rows.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
