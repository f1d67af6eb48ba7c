"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; each of its documents should then
be taken ``target / source size`` times, a fraction. The fraction's integral
part is certain. The rest is decided by the pivotal method: two documents meet,
words move from one to the other until one's fraction is 0 or 1, and the other
carries what is left on to the next. Documents meet in bounded blocks of
similar size, each block passes on at most one undecided document, and those
meet again level by level until every source has one left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.common import WORD, store, text_of, unit_hash

BLOCK = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets per source from ``source, source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source; what a full source can't take goes to the others by weight. A
    source is full exactly if its limit per weight is below the level at which
    all words are shared out, so one ordered running sum finds every target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filled = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * float(most))
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", level)
            # The level of the first source that isn't full holds for all after it.
            .withColumn("_open", F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", "_level")))
                        .over(everything)["_level"])
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_limit"))))
            .select("source", "source_size", "target"))


def _meet(state: Column, unit: Column) -> Column:
    """One pivotal step: ``state.open`` meets ``unit``; one of them is decided.

    Words move from one to the other, either way with the chance that keeps
    both expectations, until one is taken for certain or left out.
    """
    def moved(winner: Column, loser: Column) -> Column:
        room = (1.0 - winner["p"]) * _mass(winner)
        stock = loser["p"] * _mass(loser)
        full = room <= stock
        stays, done = F.when(full, loser).otherwise(winner), F.when(full, winner).otherwise(loser)
        left = F.when(full, (stock - room) / _mass(loser)).otherwise(winner["p"] + stock / _mass(winner))
        return F.struct(
            F.struct(stays["size"].alias("size"), stays["id"].alias("id"), F.least(left, F.lit(1.0)).alias("p")).alias("open"),
            F.concat(state["done"], F.array(F.struct(
                done["size"].alias("size"), done["id"].alias("id"), full.cast("int").alias("extra")))).alias("done"))

    a, b = state["open"], unit
    to_a = F.least((1.0 - a["p"]) * _mass(a), b["p"] * _mass(b))
    to_b = F.least((1.0 - b["p"]) * _mass(b), a["p"] * _mass(a))
    luck = unit_hash(F.lit(7), a["id"], b["id"], a["p"], b["p"])
    return F.when(luck * (to_a + to_b) < to_b, moved(a, b)).otherwise(moved(b, a))


def _mass(unit: Column) -> Column:
    return F.greatest(unit["size"], F.lit(1)).cast("double")


def _reduce_blocks(units: DataFrame) -> DataFrame:
    """Decide all but one unit of each ``source, class, bucket``."""
    id_type = units.schema["id"].dataType.simpleString()
    blocks = units.groupBy("source", "class", "bucket").agg(
        # Longest first, so that what stays open at the end is short.
        F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False).alias("units"))
    nothing = F.expr(f"cast(array() as array<struct<size: bigint, id: {id_type}, extra: int>>)")
    start = F.struct(F.element_at("units", 1).alias("open"), nothing.alias("done"))
    rest = F.slice("units", F.lit(2), F.size("units"))
    return blocks.select("source", "class", "bucket", F.aggregate(rest, start, _meet).alias("r")).select(
        "source", "class", "bucket", "r.*")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, size: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``; ``size`` is
    the number of words unless a column says otherwise. Decisions keep a source's
    expected words, so its copies miss the target by less than the length of
    the one document that is left open at the end. The same rows give the same
    result again. A null text has no words, a null source is a source of its
    own (the last), and documents without words are decided like any other.
    ``doc_id`` should be unique; rows that repeat one or lack it are decided
    each for themselves. An empty table gives an empty result. Other columns
    are ignored.
    """
    words = (size if size is not None else F.regexp_count(text_of(), F.lit(WORD))).cast("long")
    sized = store(docs.select(F.col("doc_id").alias("id"), "source", words.alias("size"))
                  # Eight size classes to a doubling: a source's documents meet others of their class.
                  .withColumn("class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int")), "mix-sizes")
    classes = sized.groupBy("source", "class").agg(F.sum("size").alias("size"), F.count("*").alias("members"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = store(classes.drop("size").withColumnRenamed("source", "_s").join(
        targets, F.col("source").eqNullSafe(F.col("_s"))).select(
        "_s", F.col("class").alias("_c"), "source_size", "target",
        F.ceil(F.col("members") / BLOCK).alias("buckets"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")),
        "mix-targets")

    units = (sized.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("class") == F.col("_c")))
             .select("source", "class", F.pmod(F.xxhash64(F.lit(3), "id", "size"), "buckets").alias("bucket"),
                     "size", "id", (F.col("rate") - F.floor("rate")).alias("p")))
    most_buckets, decided = plan.agg(F.max("buckets")).first()[0] or 0, []
    while True:
        level = store(_reduce_blocks(units), "mix-level")
        decided.append(level.select("source", "class", F.explode("done").alias("d")).select("source", "d.*"))
        if most_buckets == 0:
            break
        # What 64 neighbouring blocks leave undecided meets next; at last, one unit of each class.
        last = most_buckets == 1
        units = level.select(
            "source", (F.lit(0) if last else F.col("class")).alias("class"),
            F.floor(F.col("bucket") / BLOCK).alias("bucket"), "open.size", "open.id", "open.p")
        most_buckets = 0 if last else -(-most_buckets // BLOCK)
    decided.append(level.select("source", "open.size", "open.id", (
        unit_hash(F.lit(11), F.col("open.id"), F.col("open.size")) < F.col("open.p")).cast("int").alias("extra")))
    per_source = plan.select("_s", "source_size", "target", "rate").distinct()
    return (reduce(DataFrame.unionByName, decided)
            .join(per_source, F.col("source").eqNullSafe(F.col("_s")))
            .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                    (F.floor("rate") + F.col("extra")).cast("long").alias("copies")))
