"""Helpers shared by the corpus operators: column expressions and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.session import fresh_dir

# ASCII white space, the only characters that separate words here.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and Spark drops the shuffle files behind it at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str | Column = "text") -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def without_space(text: Column) -> Column:
    """``text`` without any ASCII white space."""
    for char in " \t\n\x0b\f\r":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
