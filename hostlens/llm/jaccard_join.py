"""Link documents whose word shingles overlap, and find the groups they form.

An exact set-similarity join in three steps that use how sets relate:

* Equal sets share one representative; all others take over its answer.
* An index lists sets by their rarest shingles. In every list, sets are first
  compared with one pivot only. What links to the same pivot is one group, so
  none of its pairs needs an answer of its own.
* Lists are divided into blocks of equal set size and position. Between
  different groups, sets in order of size end each scan, and a block whose
  position leaves too few shingles is skipped as a whole, as are a block's sets of
  the same group. A fingerprint of each set bounds how much two of them differ.
* What links to a pivot is kept as the shingles in which it differs. The overlap
  of two pivots is computed once, and those of the sets around them are derived
  from it and these differences, without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of
from hostlens.llm.words import mix, shingles, split_words, windows_inside
from hostlens.operators.components import connected_components
from hostlens.session import ship_code

# Shingle frequencies are kept in this many counters, whatever the corpus.
COUNTERS = 1 << 20
PRINT_BITS = 512
# Bits of the filter that finds the documents of some pairs.
FILTER_BITS = 1 << 26
# Lists longer than this are compared block by block, in different tasks.
LIST_BLOCK = 4096


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes; a shorter text is one shingle."""
    for words in split_words(column, lower=True):
        runs, starts = shingles(words.hashes, width, 3), windows_inside(words.offsets, width)
        first = np.searchsorted(starts, words.offsets)
        for i, count in enumerate(words.counts()):
            if count >= width:
                yield words.first + i, np.unique(runs[starts[first[i]:first[i + 1]]])
            elif count:
                # Seeds differ by length, so that short texts equal each other only.
                yield words.first + i, shingles(words.hashes[words.offsets[i]:words.offsets[i + 1]], count, 100 + count)
            else:
                yield words.first + i, np.empty(0, np.uint64)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets have a shingle in each counter."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, found in shingle_sets(batch["text"], width):
                np.add.at(total, (found >> np.uint64(44)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array([p.astype("<i4").tobytes() for p in np.split(total, parts)])],
            ["part", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<i4").astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()])], ["part", "counts"])

    schema, merged = "part int, counts binary", np.zeros((parts, COUNTERS // parts), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(merge, schema).collect():
        merged[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return merged.ravel()


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n, key, prefix, print, wide`` of each document's set.

    ``key`` tells sets apart (two 64-bit sums), ``prefix`` holds the rarest
    shingles, one of which any two linked sets share. ``wide`` is the parity of
    the set's shingles in two to four places for each, and ``print`` the same
    in :data:`PRINT_BITS` places.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("key", T.ArrayType(T.LongType())),
        T.StructField("prefix", T.ArrayType(T.LongType())), T.StructField("print", T.ArrayType(T.LongType())), T.StructField("wide", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            sizes, keys, prefixes, prints, wides = [], [], [], [], []
            for _, found in shingle_sets(batch["text"], width):
                n = len(found)
                often = frequency[(found >> np.uint64(44)).astype(np.int64)]
                keep = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(found[np.lexsort((found, often))[:keep]].view(np.int64))
                for bits, out in ((PRINT_BITS, prints), (max(PRINT_BITS, 1 << (2 * n).bit_length()), wides)):
                    places = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
                    out.append(np.packbits(places & 1).view(np.int64))
                sizes.append(n)
                keys.append([int(k.view(np.int64)) for k in (found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(prefixes, pa.list_(pa.int64())), *[pa.array(x, pa.list_(pa.int64())) for x in (prints, wides)]], schema.names)

    return docs.mapInArrow(describe, schema)


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents in ``pairs`` and, by chance, some others.

    A bitmap of hashed identifiers, 8 MB at most, goes to every task, so that
    the texts of all other documents needn't be moved.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place("id").alias("x"))
    bitmap = ids.groupBy(F.bitmap_bucket_number("x").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("x")).alias("bits"))
    at = F.bitmap_bit_position(F.col("x"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("x", place("doc_id")).withColumn("bucket", F.bitmap_bucket_number("x"))
            .join(F.broadcast(bitmap), "bucket").where(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1)
            .select("doc_id", "text"))


def compare(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``a, b`` of ``pairs`` whose whole sets reach the similarity, and how they differ.

    ``less`` lists the shingles that only ``b`` has, ``more`` those that only ``a`` has.
    """
    texts = _texts_of(pairs, docs)
    both = (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"))
    node, hashes = docs.schema["doc_id"].dataType, T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("a", node), T.StructField("b", node), T.StructField("less", hashes), T.StructField("more", hashes)])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                linked, less, more = [], [], []
                for (_, a), (_, b) in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width)):
                    common = np.intersect1d(a, b, assume_unique=True)
                    linked.append(100 * len(common) >= percent * (len(a) + len(b) - len(common)))
                    if linked[-1]:
                        less.append(np.setdiff1d(b, common, assume_unique=True).view(np.int64))
                        more.append(np.setdiff1d(a, common, assume_unique=True).view(np.int64))
                ids = batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, *(pa.array(x, pa.list_(pa.int64())) for x in (less, more))], schema.names)

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, schema)


def _shared(part: np.ndarray, whole: np.ndarray) -> int:
    """How many of ``part`` stand in ``whole``, which is sorted."""
    if not len(part) or not len(whole):
        return 0
    return int((whole[np.minimum(np.searchsorted(whole, part), len(whole) - 1)] == part).sum())


def derive_links(pairs: DataFrame, stars: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``a, b`` of ``pairs`` that are linked, derived from the sets that they resemble.

    ``stars`` tells by which shingles ``a`` differs from a similar ``b``, for
    one ``b`` each; sets that it doesn't list stand for themselves. The sets at
    both centres are read once for up to :data:`LIST_BLOCK` pairs around them.
    """
    pivot = lambda of, name: stars.select(F.col("a").alias(of), F.col("b").alias(name))
    named = (pairs.join(pivot("a", "x"), "a", "left").join(pivot("b", "y"), "b", "left")
             .select("a", "b", F.coalesce("x", "a").alias("x"), F.coalesce("y", "b").alias("y")))
    named = store(named, "pairs-by-centre")
    centres = named.groupBy("x", "y").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("parts"))
    texts = _texts_of(centres.select(F.col("x").alias("a"), F.col("y").alias("b")), docs)
    heads = (centres.join(texts.withColumnsRenamed({"doc_id": "x", "text": "text_x"}), "x")
             .join(texts.withColumnsRenamed({"doc_id": "y", "text": "text_y"}), "y")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    differs = lambda of: stars.select(F.col("a").alias(of), F.col("less").alias(f"less_{of}"), F.col("more").alias(f"more_{of}"))
    rows = (named.join(centres, ["x", "y"]).withColumn("part", F.pmod(F.xxhash64("a", "b"), "parts").cast("int")).drop("parts")
            .join(differs("a"), "a", "left").join(differs("b"), "b", "left"))
    node = docs.schema["doc_id"].dataType
    changes = ("less_a", "more_a", "less_b", "more_b")

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = y = np.empty(0, np.uint64)
        common = 0
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            is_head = batch["a"].is_null().to_numpy(zero_copy_only=False)
            for i in range(batch.num_rows):
                if is_head[i]:
                    (_, x), (_, y) = (next(shingle_sets(batch[c].slice(i, 1), width)) for c in ("text_x", "text_y"))
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    continue
                less_a, more_a, less_b, more_b = (
                    np.asarray(batch[c][i].values if batch[c][i].is_valid else [], np.int64).view(np.uint64) for c in changes)
                # What a lost and gained, counted in b = y - less_b + more_b.
                in_b = lambda part: _shared(part, y) - _shared(part, less_b) + _shared(part, more_b)
                both = common - _shared(less_b, x) + _shared(more_b, x) - in_b(less_a) + in_b(more_a)
                total = len(x) - len(less_a) + len(more_a) + len(y) - len(less_b) + len(more_b)
                linked[i] = 100 * both >= percent * (total - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    # The centres' texts come before the pairs around them.
    return (heads.unionByName(rows, allowMissingColumns=True).repartition("x", "y", "part")
            .sortWithinPartitions("x", "y", "part", F.col("a").asc_nulls_first())
            .select("a", "b", "text_x", "text_y", *changes)
            .mapInArrow(derive, T.StructType([T.StructField("a", node), T.StructField("b", node)])))


def pairs_between_groups(lists: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list and different groups that may be linked.

    ``lists`` has ``token, doc_id, n, at, group``, and ``prints`` the
    fingerprint of each ``doc_id``. Lists are read in order of size, and each
    set meets the ones after it until they are too large. Blocks of equal size
    and position are skipped where these leave too few shingles, and so are
    runs of the set's own group. Fingerprints of the others mustn't differ in
    more places than linked sets could.
    """
    blocks = F.ceil(F.count("*") / LIST_BLOCK).cast("int")
    open_lists = (lists.groupBy("token").agg(blocks.alias("blocks"), F.min("group").alias("low"), F.max("group").alias("high"))
                  .where("low < high").select("token", "blocks"))
    # Every two blocks of a long list meet in one task.
    rows = (lists.join(open_lists, "token").withColumn("part", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("token", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                    "part", "doc_id", "n", "at", "group")
            .join(prints.select("doc_id", "print"), "doc_id"))
    node = lists.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", node), T.StructField("b", node)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in _with_end(batches):
            if batch is None:
                if carried is not None and carried.num_rows:
                    yield _pairs_in(carried, percent, schema.names)
                return
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([carried, table]) if carried is not None else table
            key = np.stack([table[c].to_numpy() for c in ("token", "x", "y")])
            # The last list may go on in the next batch.
            changes = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            carried = table.slice(cut)
            if cut:
                yield _pairs_in(table.slice(0, cut), percent, schema.names)

    return (rows.repartition("token", "x", "y").sortWithinPartitions("token", "x", "y", "n", "at", "group", "doc_id")
            .mapInArrow(search, schema).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _pairs_in(table: pa.Table, percent: int, names: list[str]) -> pa.RecordBatch:
    """Candidates in whole lists sorted by size, position and group: each row with those after it."""
    table = table.combine_chunks()
    token, x, y, part, n, at, group = (table[c].to_numpy() for c in ("token", "x", "y", "part", "n", "at", "group"))
    prints = table["print"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)

    def next_run(*columns: np.ndarray) -> np.ndarray:
        """Where the run of equal values ends that each row is in."""
        ends = np.append(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1, len(n))
        return np.repeat(ends, np.diff(ends, prepend=0))

    list_end = next_run(token, x, y)
    block_end = next_run(token, x, y, n, at)
    group_end = next_run(token, x, y, n, at, group)
    left, right, i = [], [], np.arange(len(n))
    j = i + 1
    while True:
        go = j < list_end[i]
        i, j = i[go], j[go]
        # Later rows of the list are larger still, so a set that stops here is done.
        go = percent * n[j] <= 100 * n[i]
        i, j = i[go], j[go]
        if not len(i):
            break
        need = -(-percent * (n[i] + n[j]) // (100 + percent))
        reach, other = np.minimum(n[i] - at[i], n[j] - at[j]) >= need, group[i] != group[j]
        fits = reach & other & ((x[i] == y[i]) | (part[i] != part[j]))
        a, b, most = i[fits], j[fits], (n[i] + n[j] - 2 * need)[fits]
        close = np.bitwise_count(prints[a] ^ prints[b]).sum(1, dtype=np.int64) <= most
        left.append(a[close])
        right.append(b[close])
        j = np.where(reach, np.where(other, j + 1, group_end[j]), block_end[j])
    ids = table["doc_id"].combine_chunks()
    take = lambda rows: ids.take(pa.array(np.concatenate(rows) if rows else np.empty(0, np.int64)))
    return pa.RecordBatch.from_arrays([take(left), take(right)], names)


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose sizes and wide fingerprints allow a link."""
    n = F.col("s.n") + F.col("t.n")

    def folded(a: str, b: str) -> Column:
        # Linked sets are of similar size: one print is at most twice as wide.
        half = F.size(f"{a}.wide") / 2
        parts = [F.slice(f"{a}.wide", (half * k + 1).cast("int"), half.cast("int")) for k in (0, 1)]
        return F.when(F.size(f"{a}.wide") > F.size(f"{b}.wide"), F.zip_with(*parts, lambda x, y: x.bitwiseXOR(y))).otherwise(
            F.col(f"{a}.wide"))

    differ = F.aggregate(F.zip_with(folded("s", "t"), folded("t", "s"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, x: total + x)
    near = (F.col("s.n") * percent <= 100 * F.col("t.n")) & (F.col("t.n") * percent <= 100 * F.col("s.n"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.struct("n", "wide").alias("s")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.struct("n", "wide").alias("t")), "b")
            .where(near).where(differ <= n - 2 * F.ceil(percent * n / (100 + percent))).select("a", "b"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document under links of ``percent`` Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` that
    links lead to. Words end at ASCII white space, and A-Z count as lower
    case. A text with fewer than ``width`` words is one shingle; a text without
    words, null included, is linked with nothing. ``doc_id`` should be unique:
    rows that share one count as one document of both texts' links. Rows
    without one form no links. Other columns are ignored.
    """
    ship_code(docs.sparkSession)
    docs = docs.select("doc_id", text_of().alias("text"))
    sets = store(describe_sets(docs, width, percent), "shingle-sets")
    known = sets.where("n > 0 and doc_id is not null")
    equal = known.groupBy("key", "n").agg(F.min("doc_id").alias("same"))
    owners = store(known.select("doc_id", "key", "n").join(equal, ["key", "n"]).select("doc_id", "same"), "equal-sets")
    single = known.join(owners.where("doc_id = same").select("doc_id").distinct(), "doc_id", "left_semi")

    # The index: only shingles that two different sets have in their prefixes.
    entries = single.select("doc_id", "n", F.posexplode("prefix").alias("at", "token"))
    common = entries.groupBy("token").count().where("count > 1").select("token")
    index = store(entries.join(common, "token"), "shingle-index")

    # The set with the largest share of its prefix in lists is the likeliest centre of a group.
    shares = index.groupBy("doc_id").agg((-F.count("*") / F.first("n")).alias("rank"))
    ranked = index.join(shares, "doc_id").select("token", "doc_id", F.struct("rank", "doc_id").alias("r"))
    pivots = ranked.groupBy("token").agg(F.min("r").alias("p")).select("token", F.col("p.doc_id").alias("b"))
    stars = ranked.join(pivots, "token").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    linked = store(compare(store(_may_link(stars, single, percent), "star-pairs"), docs, width, percent), "star-links")
    groups = connected_components(linked, store)

    lists = (index.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
    others = _may_link(pairs_between_groups(lists, single, percent), single, percent)
    others = store(others, "other-pairs")
    # Rows that share an identifier have several sets, which are compared one by one.
    repeated = store(sets.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    stars = linked
    for end in ("a", "b"):
        stars = stars.join(repeated.withColumnRenamed("doc_id", end), end, "left_anti")
    stars = stars.join(stars.groupBy("a").agg(F.min("b").alias("b")), ["a", "b"], "left_semi")
    for end in ("a", "b"):
        others = others.join(repeated.select(F.col("doc_id").alias(end), F.lit(True).alias(f"{end}_repeated")), end, "left")
    unclear = F.coalesce("a_repeated", "b_repeated", F.lit(False))
    others = store(derive_links(others.where(~unclear).select("a", "b"), stars, docs, width, percent).union(
        compare(others.where(unclear).select("a", "b"), docs, width, percent).select("a", "b")), "other-links")
    groups = connected_components(linked.select("a", "b").union(others), store).withColumnRenamed("node", "same")
    found = owners.join(groups, "same", "left").select("doc_id", F.coalesce("component", "same").alias("component_id"))
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(found.distinct(), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
