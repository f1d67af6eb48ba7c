"""Fetching published archives by URI on the executors."""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.session import ship_code

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class FetchError(RuntimeError):
    """An archive could not be fetched; the message names its URI."""


def _fetch(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for uri in pdf["uri"]:
                try:
                    with urllib.request.urlopen(uri, timeout=timeout) as response:
                        content = response.read()
                except Exception as exc:
                    raise FetchError(f"cannot fetch archive {uri}: {exc}") from exc
                rows.append((uri, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                             len(content), content))
            yield pd.DataFrame(rows, columns=["path", "modificationTime", "length", "content"])
    return fetch


def fetch_archives(uris: DataFrame, timeout: float = 30.0) -> DataFrame:
    """A binary-file listing of the archives named in column ``uri``.

    Distinct URIs are spread over tasks and fetched in parallel on the
    executors (``http(s)://``, ``file://``, ...), each with ``timeout``
    seconds. Any failure fails the job with an error naming the URI.
    """
    ship_code(uris.sparkSession)
    wanted = uris.select("uri").distinct()
    spread = wanted.repartition(max(1, uris.sparkSession.sparkContext.defaultParallelism), "uri")
    return spread.mapInPandas(_fetch(timeout), LISTING_SCHEMA)


def manifest_uris(requests: DataFrame) -> DataFrame:
    """Every URI listed by refresh requests, once."""
    return requests.select(F.explode("source_uris").alias("uri")).distinct()
