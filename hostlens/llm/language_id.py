"""Identify languages in two steps: the family first, then the language in it.

Linear support vector machines decide one against one, both between families
and between the languages of a family, where texts look most alike. Each
machine is trained in a task of its own on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.common import store, text_of, unit_hash
from hostlens.llm.words import texts
from hostlens.session import ship_code

FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
    "indic": ("hi", "bn", "mr", "ne", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "ky", "uz"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "semitic": ("ar", "he", "mt"),
}
UNKNOWN = "und"
LETTER = r"\p{L}"
DIMENSIONS = 4096

# ASCII letters in lower case, one sign for all other ASCII, other bytes as they are.
_SIGN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def features(column: pa.Array) -> np.ndarray:
    """Shares of hashed runs of one to three bytes, one row a text."""
    data, offsets = texts(column)
    rows = np.zeros((len(column), DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        sign, code = _SIGN[data[a:b]], np.zeros(b - a, np.uint32)
        for width in range(1, 4):
            n = b - a - width + 1
            if n > 0:
                code = code[:n] * np.uint32(0x01000193) + sign[width - 1:] + np.uint32(width)
                place = code * np.uint32(0x9E3779B1) >> np.uint32(20)
                rows[i] += np.bincount(place, minlength=DIMENSIONS) / np.float32(n)
    # Square roots keep the most frequent runs from deciding alone.
    return np.sqrt(rows)


def train_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss; ``y`` is 1 or -1."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 2 * cost * float((x * x).sum(1).max()))
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * cost * ((share * slack * y) @ x))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


class LanguageModel:
    """Machines between families and within them."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], tuple[np.ndarray, float]],
                 family: Mapping[str, str]):
        self.machines = machines
        self.groups: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.groups.setdefault(family.get(language, language), []).append(language)

    def _choose(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The name with most duels won, then the largest margins, and its weakest duel."""
        won, worst = np.zeros((len(x), len(names))), np.full((len(x), len(names)), 20.0)
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w, bias = self.machines[a, b]
            margin = x @ w + bias
            for k, m in ((i, margin), (j, -margin)):
                won[:, k] += (m > 0) + 1e-3 * np.tanh(m)
                worst[:, k] = np.minimum(worst[:, k], m)
        best = won.argmax(1)
        return best, 1 / (1 + np.exp(-3 * np.clip(worst[np.arange(len(x)), best], -20, 20)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families = sorted(self.groups)
        chosen, score = self._choose(x, families)
        names = np.empty(len(x), object)
        for k, family in enumerate(families):
            rows = np.flatnonzero(chosen == k)
            best, sure = self._choose(x[rows], self.groups[family])
            names[rows] = np.array(self.groups[family], object)[best]
            score[rows] *= sure
        return names, score


def fit_languages(labelled: DataFrame, per_language: int = 600,
                  families: Mapping[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``.

    At most ``per_language`` texts of each language are used, chosen by a hash
    of ``doc_id``. Rows without a language or a letter are left out. A language
    that ``families`` doesn't list is a family of its own. Only features of
    fixed size leave the tasks that read the texts, so long texts cost a
    machine no more memory than short ones.
    """
    ship_code(labelled.sparkSession)
    family = {language: name for name, members in families.items() for language in members}
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select(
        "text", "lang", unit_hash(F.col("doc_id")).alias("luck"))
    counts = rows.groupBy("lang").count()
    # One row for each language, which the model lists too; texts then stay where they are.
    likely = rows.join(F.broadcast(counts), "lang").where(F.col("luck") * F.col("count") < 2 * per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                x = pa.array([row.tobytes() for row in features(batch["text"])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["lang"], batch["luck"], x], ["lang", "luck", "x"])

    described = likely.select("lang", "luck", "text").mapInArrow(describe, "lang string, luck double, x binary")
    order = Window.partitionBy("lang").orderBy("luck", "x")
    sample = store(described.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
                   .select("lang", "x"), "language-sample")
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    groups: dict[str, list[str]] = {}
    for language in languages:
        groups.setdefault(family.get(language, language), []).append(language)
    duels = [(a, b, x, side) for a, b in combinations(sorted(groups), 2) for side, f in ((1, a), (-1, b)) for x in groups[f]]
    duels += [(a, b, x, side) for members in groups.values() for a, b in combinations(members, 2)
              for side, x in ((1, a), (-1, b))]
    if not duels:
        return LanguageModel(languages, {}, family)

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        w, bias = train_machine(np.stack([np.frombuffer(x, np.float32) for x in rows["x"]]), rows["side"].to_numpy(np.float32))
        return pd.DataFrame({"a": [key[0]], "b": [key[1]], "w": [w.astype("<f4").tobytes()], "bias": [bias]})

    pairs = labelled.sparkSession.createDataFrame(duels, "a string, b string, lang string, side int")
    trained = sample.join(F.broadcast(pairs), "lang").groupBy("a", "b").applyInPandas(
        train, "a string, b string, w binary, bias double").collect()
    return LanguageModel(languages, {(r["a"], r["b"]): (np.frombuffer(r["w"], "<f4"), r["bias"]) for r in trained}, family)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    Texts that are null or have no letter, and all texts if the model knows no
    language, get ``und`` and 0. Columns of those names are replaced.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("_letter", F.coalesce(text_of().rlike(LETTER), F.lit(False)))
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
                rows = np.flatnonzero(batch["_letter"].to_numpy(zero_copy_only=False))
                if len(rows) and shared.value.groups:
                    names[rows], score[rows] = shared.value.predict(features(batch["text"].take(pa.array(rows))))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score)], schema.names)

    return docs.mapInArrow(predict, schema)
