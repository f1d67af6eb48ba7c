"""Text statistics and a learned list of quality rules.

Sequential covering learns from labelled statistics: it grows a conjunction of
thresholds that singles out bad documents, prunes it on rows kept back, sets
the documents it covers aside and looks for the next. The result is an ordered
list of plain Spark conditions that anyone can read and change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import SPACE, store, text_of, without_space

GRAM = 5
SYMBOLS = r"[#*$%&|<>]"

# Ratios that rules may test; all lie between 0 and about 1, whatever the length.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1) / 20",
}


def _ratios() -> dict[str, Column]:
    return {name: F.expr(f"least({ratio}, 1.0D)") for name, ratio in RATIOS.items()}


def _repeated_words(words: Column) -> Column:
    """Words inside ``GRAM``-word windows that occur at least twice."""
    last = F.size(words) - GRAM
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]))
    return F.when(last >= 0, grams)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every row.

    Returns ``doc_id`` and one long column per count. A null text counts as
    empty, and an empty one has zeros. Words end at ASCII white space only.
    Repeated windows are told apart by 64-bit hashes within one text. Rows are
    counted one by one; other columns are ignored.
    """
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    rows = docs.select("doc_id", text_of().alias("_text"))
    rows = rows.withColumn("_words", F.filter(F.split("_text", SPACE + "+"), lambda w: w != ""))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(without_space(F.col("_text"))).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        count(r"\p{Lu}").alias("n_capitals"), count("!").alias("n_exclamations"), count(r"\p{N}").alias("n_digits"),
        _repeated_words(F.col("_words")).alias("_grams"))
    # Sorted with their places, equal windows are neighbours; most texts have none.
    placed = F.array_sort(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), placed))
    twin = F.filter("_sorted", lambda x, i: (F.get(F.col("_sorted"), i + 1)["g"] == x["g"])
                    | (F.get(F.col("_sorted"), i - 1)["g"] == x["g"]))
    rows = rows.withColumn("_places", F.array_sort(F.transform(twin, lambda x: x["i"])))
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + GRAM).alias("end"), (s["n"] + i + GRAM - F.greatest(s["end"], i)).alias("n")))["n"]
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_grams", "_sorted", "_places")


@dataclass(frozen=True)
class Test:
    """``ratio >= threshold``, or below it."""

    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.ratio)
        return value >= self.threshold if self.above else value < self.threshold


def _all(tests: tuple[Test, ...]) -> Column:
    condition = F.lit(True)
    for test in tests:
        condition = condition & test.column()
    return condition


def _counts(rows: DataFrame, bins: int) -> list:
    """Bad and good rows per ratio and bin: a summary of fixed size."""
    melted = rows.select("bad", F.explode(F.array(*[
        F.struct(F.lit(name).alias("ratio"), F.least(F.floor(F.col(name) * bins), F.lit(bins)).cast("int").alias("bin"))
        for name in RATIOS])).alias("x"))
    return melted.groupBy("x.ratio", "x.bin").agg(
        F.sum(F.col("bad").cast("long")).alias("bad"), F.sum((~F.col("bad")).cast("long")).alias("good")).collect()


def _best_test(counts: list, bins: int) -> tuple[float, Test | None]:
    """The threshold with the most information gained about bad rows."""
    bad, good = ({(r["ratio"], r["bin"]): r[k] for r in counts} for k in ("bad", "good"))
    best: tuple[float, Test | None] = (0.0, None)
    for name in sorted(RATIOS):
        p_all, n_all = (sum(v for (r, _), v in side.items() if r == name) for side in (bad, good))
        p = n = 0
        for b in range(1, bins + 1):
            p, n = p + bad.get((name, b - 1), 0), n + good.get((name, b - 1), 0)
            for above, x, y in ((False, p, n), (True, p_all - p, n_all - n)):
                if x:
                    gain = x * (math.log2(x / (x + y)) - math.log2(p_all / (p_all + n_all)))
                    if gain > best[0] + 1e-9:
                        best = gain, Test(name, above, b / bins)
    return best


def learn_rules(labelled: DataFrame, precision: float = 0.98, most_rules: int = 12, most_tests: int = 4,
                bins: int = 200) -> list[tuple[Test, ...]]:
    """Ordered conjunctions that mark bad documents.

    ``labelled`` holds :func:`text_statistics` and ``quality`` (1 good, 0 bad;
    null rows are left out). Every count runs over all labelled rows; only the
    tallies per ratio and bin reach the driver. A third of the rows, by hash of
    ``doc_id``, is kept back to prune each rule. A rule stays if ``precision``
    of what it covers there is bad. Without bad rows the list is empty.
    """
    rows = store(labelled.where("quality is not null").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        *[ratio.alias(name) for name, ratio in _ratios().items()]), "quality-labels")
    rules: list[tuple[Test, ...]] = []
    open_rows = rows
    while len(rules) < most_rules:
        grow, tests = open_rows.where("not held"), ()
        while len(tests) < most_tests:
            counts = _counts(grow.where(_all(tests)), bins)
            if not any(r["good"] for r in counts):
                break
            _, test = _best_test(counts, bins)
            if test is None:
                break
            tests += (test,)
        if not tests:
            break
        prefixes = [tests[: k + 1] for k in range(len(tests))]
        seen = open_rows.where("held").agg(*[
            F.count(F.when(_all(t) & side, 1)).alias(f"{name}{k}")
            for k, t in enumerate(prefixes) for name, side in (("bad", F.col("bad")), ("good", ~F.col("bad")))]).first()
        value = [(seen[f"bad{k}"] - seen[f"good{k}"] / (1 - precision), -k) for k in range(len(tests))]
        worth, k = max(value)
        if worth <= 0:
            break
        rules.append(prefixes[-k])
        open_rows = open_rows.where(~_all(prefixes[-k]))
    return rules


def verdict(rules: list[tuple[Test, ...]]) -> Column:
    """The first rule that a row with :data:`RATIOS` meets, from 1; 0 if none."""
    column = F
    for number, tests in enumerate(rules, 1):
        column = column.when(_all(tests), F.lit(number))
    return column.otherwise(F.lit(0)) if rules else F.lit(0)


def judge(statistics: DataFrame, rules: list[tuple[Test, ...]]) -> DataFrame:
    """``statistics`` with ``rule``, the number of the rule that rejects a row, or 0."""
    return statistics.withColumns(_ratios()).withColumn("rule", verdict(rules)).drop(*RATIOS)
