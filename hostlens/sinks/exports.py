"""Exports for other tools: JSON lines and CSV, written in parallel.

Each task writes its own part file; nothing is gathered on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.functions.time import utc_text


def _epoch_millis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.unix_millis(F.col(c)) for c in columns if c in df.columns})


# Text exports repeat names and values in every line, so the fastest level
# already shrinks them to a fraction.
GZIP_LEVEL = {"zlib.compress.level": "BEST_SPEED"}


def export_json_lines(df: DataFrame, path: str, time_columns: Sequence[str] = (), compression: str = "none") -> None:
    """Write ``df`` as JSON lines, times as epoch milliseconds, nulls written out.

    ``path`` must not exist yet; exports never replace earlier files. With
    ``compression="gzip"`` the files end in ``.json.gz``.
    """
    _epoch_millis(df, time_columns).write.options(**GZIP_LEVEL).json(path, compression=compression, ignoreNullFields=False)


def write_raw_json_lines(raw: DataFrame, path: str) -> None:
    """Store a combined raw dataset as JSON lines at a new ``path``, nulls written."""
    raw.write.option("ignoreNullFields", "false").json(path)


CSV_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# RFC 4180 style: quotes doubled, fields with a delimiter, quote or line
# break quoted, values never trimmed, nulls as empty fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Text form of every column: times as ISO-8601 UTC with milliseconds and 'Z'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = utc_text(df, c, CSV_TIME_PATTERN)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV files with a header line each, at a new ``path``.

    With ``compression="gzip"`` the files end in ``.csv.gz``.
    """
    csv_ready(df).write.options(**CSV_WRITE_OPTIONS, **GZIP_LEVEL).csv(path, compression=compression)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
