"""A Spark data source for folders of ZIP log archives, as a table or as a stream.

    spark.dataSource.register(ZipLogSource)
    spark.read.format("zip_logs").load("s3://bucket/logs")
    spark.readStream.format("zip_logs").load("s3://bucket/logs")

Rows are those of :func:`hostlens.sources.archives.scan_archives`: one per
archive with its status, and one per line of its first member. Each archive is
read by a task of its own. A stream takes every new archive once; its offset is
the modification time and name of the last one taken, so archives must be
published in order of modification time, each complete under its final name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from hostlens.session import ship_code
from hostlens.sources.archives import SCAN_SCHEMA, _scan

ARROW_SCHEMA = pa.schema([("path", pa.string()), ("kind", pa.string()), ("status", pa.string()), ("members", pa.int64()),
                          ("line_no", pa.int64()), ("line", pa.string())])


class Archive(InputPartition):
    """One archive, by its name within the folder."""

    def __init__(self, name: str):
        super().__init__(name)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a folder, and its path there."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _listing(folder: str) -> list[tuple[int, str]]:
    """Modification time (in nanoseconds) and name of all archives, in the order in which they were published."""
    store, path = _opened(folder)
    found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted((f.mtime_ns or 0, f.base_name) for f in found if f.is_file and f.extension.lower() == "zip")


def _read(folder: str, partition: InputPartition) -> Iterator[pa.RecordBatch]:
    store, path = _opened(folder)
    with store.open_input_file(f"{path.rstrip('/')}/{partition.value}") as file:
        archive = pd.DataFrame({"path": [f"{folder.rstrip('/')}/{partition.value}"], "content": [file.read()]})
    for rows in _scan(iter([archive])):
        yield pa.RecordBatch.from_pandas(rows, ARROW_SCHEMA, preserve_index=False)


class ZipLogReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> Sequence[InputPartition]:
        return [Archive(name) for _, name in _listing(self.folder)] or [Archive("")]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read(self.folder, partition) if partition.value else iter([])


class ZipLogStreamReader(DataSourceStreamReader):
    """Offsets name the last archive taken."""

    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"modified": -1, "name": ""}

    def latestOffset(self) -> dict:
        modified, name = (_listing(self.folder) or [(-1, "")])[-1]
        return {"modified": modified, "name": name}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, last = ((offset["modified"], offset["name"]) for offset in (start, end))
        return [Archive(name) for modified, name in _listing(self.folder) if first < (modified, name) <= last]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read(self.folder, partition)

    def commit(self, end: dict) -> None:
        """Archives stay where they are."""


class ZipLogSource(DataSource):
    """Format ``zip_logs``: the archives of one folder."""

    @classmethod
    def name(cls) -> str:
        return "zip_logs"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema: object) -> DataSourceReader:
        return ZipLogReader(self.options["path"])

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return ZipLogStreamReader(self.options["path"])


def register_zip_logs(spark: SparkSession) -> None:
    """Make format ``zip_logs`` known to a session."""
    ship_code(spark)
    spark.dataSource.register(ZipLogSource)
