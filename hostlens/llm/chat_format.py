"""Format conversations as training windows with a loss mask.

Running sums of turn tokens cut a conversation into turn-aligned spans. Each
span becomes a window: the system turn, a bounded stretch of the turns before
the span for context, then the span itself. Only the span's assistant texts
are trained on; what a window repeats is masked, so every assistant text counts
once however many windows show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.common import text_of

START, END = "<|im_start|>", "<|im_end|>"
# Control strings begin with "<|"; inside a text a backslash parts the two
# characters, and backslashes already there get one more.
_RAW, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"
TURN = r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back."""
    return F.regexp_replace(text, _RAW, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: runs of letters, digits or signs, and four for its marks."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]+")) + 4


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, window, text, loss, first, turns``: the formatted text,
    the ``(start, length)`` spans in code points to train on, the index of the
    window's first own segment (those before it are repeated) and the number of
    its own turns. A window holds ``budget`` tokens of its own at most, plus
    the system turn and up to ``history`` tokens before. Windows begin every
    three quarters of the budget, which leaves room for the turn that ends one;
    a turn too long for what is left stays whole, in a window of its own. Null texts and roles are
    empty, a line break in a role becomes a space, rows without a conversation or turn form one, and rows of equal turn
    follow each other by role and text, repeated rows included. Conversations
    are ordered one by one, so a conversation must fit a task's disk, not its
    memory. Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", escape(text_of("role")).alias("role"), escape(text_of()).alias("body"))
    rows = rows.withColumn("role", F.regexp_replace("role", "\n", " ")).withColumn("tokens", turn_tokens(F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.col("end") - F.col("tokens")
    step = max(budget * 3 // 4, 1)
    cell = F.floor(F.col("start") / step)
    rows = (rows.withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("start", before)
            # Only the last turn that begins in a cell can exceed the budget; it is a span of its own.
            .withColumn("window", 2 * cell + F.when(F.col("end") <= cell * step + budget, 0).otherwise(1))
            .withColumn("segment", F.struct("role", "body")))
    by_place = Window.partitionBy("conv_id").orderBy("start")
    rows = (rows.withColumn("head", F.coalesce(F.lag("window").over(by_place) != F.col("window"), F.lit(True)))
            .withColumn("system", F.first(F.when(F.col("role") == "system", F.struct("start", "segment")), True).over(
                by_place.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("past", F.collect_list(F.struct("start", "segment")).over(
                by_place.rangeBetween(-history, -1))))
    windows = rows.groupBy("conv_id", "window").agg(
        F.max(F.when(F.col("head"), F.struct("system", "past"))).alias("context"),
        F.array_sort(F.collect_list(F.struct("start", "segment"))).alias("own"))
    system = F.col("context.system")
    past = F.filter("context.past", lambda x: system.isNull() | (x["start"] != system["start"]))
    kept = F.concat(F.when(system.isNull(), F.slice(past, 1, 0)).otherwise(F.array(system)), past)
    windows = windows.select("conv_id", "window", F.size(kept).alias("first"), F.size("own").alias("turns"),
                             F.concat(kept, "own").alias("segments"))
    pieces = F.transform("segments", lambda s: F.concat(
        F.lit(START), s["segment"]["role"], F.lit("\n"), s["segment"]["body"], F.lit(END + "\n")))
    # Where each segment's text begins and ends, from the running length of the pieces.
    lengths = F.aggregate(
        F.arrays_zip(F.col("segments"), F.sequence(F.lit(0), F.size("segments") - 1).alias("i")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("loss")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["segments"]["segment"]["role"]) + F.length(x["segments"]["segment"]["body"])
             + len(START) + len(END) + 2).alias("at"),
            F.when((x["i"] >= F.col("first")) & (x["segments"]["segment"]["role"] == "assistant"),
                   F.concat(s["loss"], F.array(F.struct(
                       (s["at"] + len(START) + F.length(x["segments"]["segment"]["role"]) + 1).alias("start"),
                       F.length(x["segments"]["segment"]["body"]).alias("length")))))
            .otherwise(s["loss"]).alias("loss")))["loss"]
    return windows.select("conv_id", "window", F.array_join(pieces, "").alias("text"), lengths.alias("loss"),
                          "first", "turns")


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation what its windows hold, parsed from the formatted texts.

    ``turns`` lists each original ``role, text`` once, ``trained`` is all text
    under the loss mask in order, ``formatted_chars`` the length of all windows.
    """
    part = lambda group: F.regexp_extract_all("text", F.lit(TURN), F.lit(group))
    parsed = windows.select(
        "conv_id", "window", F.length("text").alias("chars"),
        F.slice(F.arrays_zip(part(1).alias("role"), part(2).alias("text")), F.col("first") + 1, F.size(part(1)))
        .alias("turns"),
        F.transform("loss", lambda x: unescape(F.substring("text", x["start"] + 1, x["length"]))).alias("loss"))
    whole = parsed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"),
        F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id",
        F.transform(F.flatten(F.transform("w", lambda w: w["turns"])), lambda t: F.struct(
            unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text"))).alias("turns"),
        F.array_join(F.flatten(F.transform("w", lambda w: w["loss"])), "").alias("trained"), "formatted_chars")
