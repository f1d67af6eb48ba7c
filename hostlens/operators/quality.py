"""Input quality: duplicate deliveries, invalid rows and field coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import event_time_is_valid, parse_event_time
from hostlens.session import materialize

# Raw fields whose presence is profiled per channel and event type.
PROFILED_FIELDS = (
    "event_time", "hostname", "computer", "user_name", "image", "new_process_name",
    "parent_image", "parent_process_name", "command_line", "image_loaded",
    "target_image", "target_filename", "signed", "signature_status", "hashes",
)


# Size in bits of the map of hashes that occur more than once; it takes 8 MB.
REPEAT_MAP_BITS = 1 << 26


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per set of identical records (all columns equal, nulls equal to nulls).

    Only records whose hash occurs more than once are sent to other tasks and
    compared as a whole. A map of fixed size, broadcast to every task, tells
    them from the rest; what it takes for a repeat by chance is compared as well.
    """
    record = F.xxhash64(*(F.col(f"`{c}`") for c in raw.columns))

    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(REPEAT_MAP_BITS)) + 1

    hashes = raw.select(record.alias("hash")).groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    repeats = materialize(hashes.groupBy(F.bitmap_bucket_number(place(F.col("hash"))).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col("hash")))).alias("_bits")), "repeated_hashes")
    bit = F.bitmap_bit_position(place(record))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (F.col("_part") == F.bitmap_bucket_number(place(record))) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    repeated = raw.join(F.broadcast(repeats), marked, "left_semi").dropDuplicates()
    return raw.join(F.broadcast(repeats), marked, "left_anti").unionAll(repeated)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """One row per raw record and reason it is dropped or only defaulted.

    ``null_time`` and ``bad_time`` rows are dropped by normalisation;
    ``no_event_id`` rows count in no event type; ``no_host`` rows become
    ``UNKNOWN``. Columns: reason, the raw time text, event ID, host fields
    and arrival time.
    """
    t = F.col("event_time")
    valid = F.coalesce(parse_event_time(t).isNotNull(), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(t.isNull(), F.lit("null_time")),
        F.when(t.isNotNull() & ~valid, F.lit("bad_time")),
        F.when(F.col("event_id").isNull(), F.lit("no_event_id")),
        F.when(F.col("hostname").isNull(), F.lit("no_host")),
    ))
    return raw.select(F.explode(reasons).alias("reason"), F.col("event_time").cast("string").alias("event_time"),
                      "event_id", "hostname", "computer", "received_at")


def valid_records(raw: DataFrame) -> DataFrame:
    """Raw records whose event time parses (the rows normalisation keeps)."""
    return raw.where(F.coalesce(parse_event_time(F.col("event_time")).isNotNull(), F.lit(False)))


def field_coverage_profile(raw: DataFrame, fields=PROFILED_FIELDS) -> DataFrame:
    """Rows and filled values per (channel, event ID, field); empty text counts as filled."""
    present = [f for f in fields if f in raw.columns]
    wide = raw.groupBy("channel", "event_id").agg(
        F.count(F.lit(1)).alias("rows"), *(F.count(F.col(f)).alias(f) for f in present))
    stacked = F.explode(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in present)))
    return wide.select("channel", "event_id", "rows", stacked.alias("c")).select(
        "channel", "event_id", "c.field", "rows", "c.filled")


__all__ = ["dedupe_records", "event_time_is_valid", "field_coverage_profile",
           "quarantine_reasons", "valid_records"]
