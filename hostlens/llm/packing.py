"""Tokenise documents and pack them into sequences by minimum bin slack.

Each sequence starts with the longest piece left and is filled with the fullest
feasible combination of the other lengths, found by subset sums in a bitset.
Only lengths matter for that, so the search works on the number of pieces per
length, a table no larger than a sequence, and repeats each combination as
often as there are pieces for it. Spark counts the pieces, ranks those of equal
length and looks up every piece's place.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import re
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of
from hostlens.session import ship_code

# How a byte-level vocabulary splits texts before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<|endoftext|>",)
_MARK = re.compile(f"({'|'.join(map(re.escape, MARKS))})")
_ODD_SPACE = re.compile(r" (?!\S)")
_CACHED = 400_000
_RANKED = 4096


class Encoder:
    """Token ids as little-endian 32-bit numbers, with a memory of recent words.

    The split pattern never crosses a space that a visible character follows,
    so texts without other spaces are encoded word by word. The ids equal those
    of encoding the whole text. Marks that a text holds are one token each,
    numbered from the end of the vocabulary.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._plain = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}
        self._marks = {mark: np.array([len(ranks) + k], "<u4").tobytes() for k, mark in enumerate(MARKS)}

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in MARKS):
            return b"".join(self._marks.get(part) or self._encode(part) for part in _MARK.split(text) if part)
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known, ids = self._words, []
        for word in words:
            found = known.get(word)
            if found is None:
                if len(known) >= _CACHED:
                    known.clear()
                found = self._ids(" " + word)
                if len(word) < 40:
                    known[word] = found
            ids.append(found)
        return self._ids(first) + b"".join(ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self._plain(text), "<u4").tobytes()


_ENCODERS: dict[int, Encoder] = {}


def tokenize(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    Every document ends with ``end_id``. Only longer ones are cut; their first
    piece takes what is left over, so all others are full. ``vocabulary`` is
    the content of a rank file of a byte-level vocabulary. A null or empty
    text is one piece with the end token alone.
    """
    ship_code(docs.sparkSession)
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), zlib.crc32(vocabulary)
    doc_id = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", doc_id), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, Encoder(shared.value))
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append((k, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            if rows:
                k, a, n, crc = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(k, pa.int32()), pa.array(a, pa.int64()),
                     pa.array(n, pa.int64()), pa.array(crc, pa.int64())], names=schema.names)

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << (length * copies) & mask
            left, copies = left - copies, copies * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``(length, first rank, in each sequence, first sequence, offset)``.

    Pieces of one length are ranked from 0; an entry holds from its first rank
    to the next entry of that length.
    """
    left, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in combination.items()), 0
        for length, copies in sorted(combination.items(), reverse=True):
            plan.append((length, used[length], copies, sequence, offset))
            offset += length * copies
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is 1 to ``capacity``.

    Pieces that share all of ``doc_id`` and ``piece`` are placed each for
    themselves. An empty table stays empty.
    """
    pieces = store(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)) or np.empty((0, 5)), np.int64)

    # Ranks within a length: rows are spread over groups of bounded size, and
    # each group starts where the ones before it end.
    groups = F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, -(-c // _RANKED))]) if counts else F.lit(None)
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(groups, F.col("length")) if counts else F.lit(1))
    pieces = pieces.withColumn("_group", spread)
    sizes = pieces.groupBy("length", "_group").count()
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_rank", F.row_number().over(own) - 1).join(sizes, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_group", "_base"))

    names = [c for c in ranked.columns if c != "_rank"]
    schema = T.StructType([*[ranked.schema[c] for c in names], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            _, first, copies, sequence, offset = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            nth, copy = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], pa.array(sequence + nth), pa.array(offset + copy * length)], schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    The columns of :func:`tokenize`, ``sequence_id``, and ``offset``, which
    leaves no gap in a sequence. Other columns of ``docs`` are ignored.
    """
    return pack_pieces(tokenize(docs, vocabulary, capacity, end_id), capacity)
