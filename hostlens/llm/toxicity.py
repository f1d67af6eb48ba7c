"""Score toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the first letters of their words, so that one stem
counts as one term whatever its ending. How rare a term is comes from all
documents. The closest examples by exact cosine vote, nearer ones with more
weight, and also serve as evidence.

Examples lie in an inverted index. Terms that many examples hold are multiplied
out at once. The others are read in blocks, and a block whose best possible
similarity can't reach the nearest found so far is skipped, which changes no
result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, unit_hash
from hostlens.llm.words import NOT_LETTER, beginnings, split_words
from hostlens.session import ship_code

BLOCK = 64
# Letters of a word that make its term.
LETTERS = 4
# Terms in more than one of so many examples are multiplied out.
COMMON = 8


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last`` (exclusive), one range after another."""
    length = last - first
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def known_terms(column: pa.Array, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Places in the sorted ``hashes`` of each text's different terms, and how often they occur.

    Comes in slices of texts, with the numbers of their first and last text;
    texts are counted from the first.
    """
    for words in split_words(column, between=NOT_LETTER):
        found = beginnings(words, LETTERS)
        place = np.searchsorted(hashes, found)
        hits = np.flatnonzero(hashes[np.minimum(place, len(hashes) - 1)] == found) if len(hashes) else np.empty(0, int)
        text = np.repeat(np.arange(words.last - words.first), words.counts())[hits]
        pairs, n = np.unique(text * max(1, len(hashes)) + place[hits], return_counts=True)
        yield words.first, words.last, pairs // max(1, len(hashes)), pairs % max(1, len(hashes)), n


class BlockMaxIndex:
    """Unit vectors by term: a matrix for common terms, blocks with their largest weight for others.

    Vectors come as entries: ``weight[i]`` is that of ``term[i]`` in vector ``row[i]``.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int, n_terms: int):
        self.size, self.n_blocks = size, -(-size // BLOCK)
        common = np.bincount(term, minlength=n_terms) * COMMON > size
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), size))
        dense = common[term]
        self.matrix[self.column[term[dense]], row[dense]] = weight[dense]
        row, term, weight = row[~dense], term[~dense], weight[~dense]
        order = np.lexsort((row, term))
        self.rows, self.weights, term = row[order], weight[order], term[order]
        # A posting block is the part of a term's entries that lies in one block of vectors.
        block = self.rows // BLOCK
        begins = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.first, self.blocks = np.append(begins, len(term)), block[begins]
        self.most = np.maximum.reduceat(self.weights, begins) if len(begins) else np.empty(0)
        self.of_term = np.searchsorted(term[begins], np.arange(n_terms + 1))

    def begun(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every vector with what its common terms add to each row's similarity, many at a time."""
        vectors = iter(vectors)
        while some := [*itertools.islice(vectors, BLOCK)]:
            queries = np.zeros((len(some), len(self.matrix)))
            for query, (term, weight) in zip(queries, some):
                column = self.column[term]
                query[column[column >= 0]] = weight[column >= 0]
            yield from ((*vector, scores) for vector, scores in zip(some, queries @ self.matrix))

    def nearest(self, term: np.ndarray, weight: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and similarities of the ``k`` best, and of all that equal the last, for a vector from ``begun``."""
        rare = self.column[term] < 0
        term, weight = term[rare], weight[rare]
        entry = _ranges(self.of_term[term], self.of_term[term + 1])
        weight = np.repeat(weight, self.of_term[term + 1] - self.of_term[term])
        block = self.blocks[entry]
        bound = (np.maximum.reduceat(scores, np.arange(0, self.size, BLOCK))
                 + np.bincount(block, weight * self.most[entry], self.n_blocks))
        order, done, step, least = np.argsort(-bound, kind="stable"), 0, 4, 1e-9
        read = np.zeros(self.n_blocks, bool)
        while done < self.n_blocks and bound[order[done]] >= least - 1e-9:
            chosen = np.zeros(self.n_blocks, bool)
            chosen[order[done:done + step]] = True
            use = chosen[block]
            first, last = self.first[entry[use]], self.first[entry[use] + 1]
            at = _ranges(first, last)
            scores += np.bincount(self.rows[at], np.repeat(weight[use], last - first) * self.weights[at], self.size)
            read |= chosen
            done, step = done + step, 4 * step
            full = scores[np.repeat(read, BLOCK)[:self.size]]
            if len(full) >= k:
                least = max(least, np.partition(full, -k)[-k])
        rows = np.flatnonzero(np.repeat(read, BLOCK)[:self.size] & (scores > 1e-9) & (scores >= least - 1e-9))
        return rows, scores[rows]


def rising_rate(share: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often texts are toxic at each share of toxic votes: the best fit that never falls.

    Returns the points of a line; neighbouring shares are pooled while their rates fall.
    """
    pools: list[list[float]] = []
    for value in np.unique(share):
        at = share == value
        pools.append([value, value, float((weight * toxic)[at].sum()), float(weight[at].sum())])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, hits, total = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + hits, pools[-1][3] + total]
    ends = np.array([[x for p in pools for x in p[:2]], [p[2] / p[3] for p in pools for _ in range(2)]])
    return ends[0], ends[1]


class ToxicityModel:
    """Terms with their weights, the indexed examples, and what a share of votes means."""

    def __init__(self, hashes: np.ndarray, idf: np.ndarray, k: int):
        self.hashes, self.idf, self.k = hashes, idf, k
        self.index: BlockMaxIndex | None = None
        self.ids, self.toxic, self.voice = [], np.empty(0), np.empty(0)
        self.rate, self.curve = 0.0, (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def vectors(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of the unit vector of each whole text; none without a known term."""
        for first, last, text, term, n in known_terms(column, self.hashes):
            weight = n * self.idf[term]
            weight /= np.sqrt(np.bincount(text, weight * weight, last - first))[text]
            edges = np.searchsorted(text, np.arange(last - first + 1))
            yield from ((term[a:b], weight[a:b]) for a, b in zip(edges, edges[1:]))

    def shares(self, column: pa.Array, own: Iterable[object] = itertools.repeat(None)) -> Iterator[
            tuple[float | None, list[tuple[object, float]]]]:
        """For each text the toxic share of its neighbours' votes, and the nearest of them.

        The example named in ``own`` has no vote.
        """
        if self.index is None:
            return iter([(None, [])] * len(column))
        return (self._share(*query, name) for query, name in zip(self.index.begun(self.vectors(column)), own))

    def _share(self, term: np.ndarray, weight: np.ndarray, scores: np.ndarray, own: object) -> tuple[
            float | None, list[tuple[object, float]]]:
        if not len(term):
            return None, []
        rows, similar = self.index.nearest(term, weight, scores, self.k + (own is not None))
        if own is not None:
            others = np.array([self.ids[r] != own for r in rows], bool)
            rows, similar = rows[others], similar[others]
        if not len(rows):
            return None, []
        votes = similar / (1.05 - np.minimum(similar, 1.0)) * self.voice[rows]
        best = np.lexsort((rows, -similar))[:3]
        return float(votes @ self.toxic[rows] / votes.sum()), [(self.ids[r], float(similar[i])) for i, r in zip(best, rows[best])]

    def score(self, share: float | None) -> float:
        """The rate of toxic texts among those with such a share of toxic votes."""
        return self.rate if share is None else float(np.interp(share, *self.curve))


def _examples(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id, toxic, text`` of up to ``per_label`` labelled documents each, and how many there are of each label."""
    # Only ids are matched with all labels; texts of the chosen few follow.
    known = docs.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").distinct()
    rows = store(known.withColumn("luck", unit_hash(F.col("doc_id"))), "toxicity-labels")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, 2 * per_label / max(counts.get(1, 0), 1)).otherwise(2 * per_label / max(counts.get(0, 0), 1))
    order = Window.partitionBy("toxic").orderBy("luck", "doc_id")
    chosen = (rows.where(F.col("luck") < chance).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_label).select("doc_id", "toxic"))
    # Two times ``per_label`` ids at most.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    return store(sample, "toxicity-sample"), counts


def _term_weights(docs: DataFrame, sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the examples' terms, and how rare each is among all documents."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], between=NOT_LETTER):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(beginnings(words, LETTERS)).view(np.int64))], ["term"])

    hashes = np.sort(sample.select("text").mapInArrow(terms, "term long").distinct().toArrow()["term"].to_numpy().view(np.uint64))
    if not len(hashes):
        return hashes, np.empty(0)
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the documents.
        n = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            n[-1] += batch.num_rows
            for _, _, _, term, _ in known_terms(batch["text"], shared.value):
                n[:-1] += np.bincount(term, minlength=len(n) - 1)
        place = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n[place])], ["place", "n"])

    found = docs.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.ones(len(hashes) + 1)
    held[found["place"].to_numpy()] = found["n"].to_numpy()
    return hashes, np.log(1 + held[-1] / held[:-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1600, k: int = 15) -> ToxicityModel:
    """Learn from ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``toxic`` (0 or 1) of ``labels``.

    At most ``per_label`` documents of each label become examples, chosen by a
    hash of ``doc_id``; both labels have the same say in a vote. Each example is
    then scored by the others, which shows how often texts with such votes are
    toxic; there it stands for its share of all labelled documents. Repeated
    rows count once; of different texts with the same ``doc_id``, the smallest
    is used. Term weights come from all of ``docs``.
    """
    ship_code(docs.sparkSession)
    sample, counts = _examples(docs, labels, per_label)
    model = ToxicityModel(*_term_weights(docs, sample), k)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t.astype("<i4").tobytes(), w.astype("<f8").tobytes()) for t, w in shared.value.vectors(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], *[pa.array(side, pa.binary()) for side in zip(*found)]], schema.names)

    kept = [sample.schema["doc_id"], T.StructField("toxic", sample.schema["toxic"].dataType)]
    schema = T.StructType([*kept, T.StructField("terms", T.BinaryType()), T.StructField("weights", T.BinaryType())])
    found = sample.mapInArrow(vectors, schema).orderBy("doc_id").toArrow()
    if not found.num_rows:
        return model
    term, weight = (np.frombuffer(b"".join(found[c].to_pylist()), kind) for c, kind in (("terms", "<i4"), ("weights", "<f8")))
    edges = np.concatenate([[0], np.cumsum([len(t) // 4 for t in found["terms"].to_pylist()])])
    # Examples with the same weightiest term stand together, so that whole blocks can be skipped.
    top = np.array([term[a:b][weight[a:b].argmax()] if b > a else -1 for a, b in zip(edges, edges[1:])])
    order = np.argsort(top, kind="stable")
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    model.index = BlockMaxIndex(np.repeat(place, np.diff(edges)), term, weight, len(order), len(model.hashes))
    model.ids = found["doc_id"].take(pa.array(order)).to_pylist()
    model.toxic = found["toxic"].to_numpy().astype(float)[order]
    used = np.bincount(model.toxic.astype(int), minlength=2)
    model.voice = 1 / used[model.toxic.astype(int)]
    model.rate = counts.get(1, 0) / sum(counts.values())

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [share for share, _ in shared.value.shares(batch["text"], batch["doc_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(shares, pa.float64())], ["toxic", "share"])

    votes = (sample.repartition("doc_id").mapInArrow(kept_back, T.StructType([kept[1], T.StructField("share", T.DoubleType())]))
             .where("share is not null").toArrow())
    if votes.num_rows:
        toxic = votes["toxic"].to_numpy().astype(int)
        stands_for = np.array([counts.get(label, 0) for label in (0, 1)]) / np.maximum(used, 1)
        model.curve = rising_rate(votes["share"].to_numpy(), toxic, stands_for[toxic])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` of each whole text.

    ``score`` is the rate at which such texts are toxic. ``evidence`` lists up to
    three nearest examples with their similarity. A text without terms of the
    examples, null and empty ones included, gets the rate of all labelled
    documents. Without toxic examples all scores are 0.
    """
    ship_code(docs.sparkSession)
    shared, doc_id = docs.sparkSession.sparkContext.broadcast(model), docs.schema["doc_id"].dataType
    near = T.ArrayType(T.StructType([T.StructField("doc_id", doc_id), T.StructField("similarity", T.DoubleType())]))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("evidence", near)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            kind = pa.list_(pa.struct([("doc_id", batch["doc_id"].type), ("similarity", pa.float64())]))
            scores, evidence = [], []
            for share, nearest in model.shares(batch["text"]):
                scores.append(model.score(share))
                evidence.append([{"doc_id": i, "similarity": s} for i, s in nearest])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, kind)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(score, schema)
