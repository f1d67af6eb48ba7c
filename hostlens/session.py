"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library's jobs are designed for. AQE coalesces small shuffle
# partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions sized by bytes at run time, not by a fixed count.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of this size keep per-task memory flat on large tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming window state (per-window sets for distinct counts) can
    # outgrow executor memory; RocksDB keeps it on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hostlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (``master`` only for local runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders created for applications whose session names no shared folder.
_PRIVATE_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. Only when the session names none
    (a local run or a test) does this create a private folder, once per
    application, and register it as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    app = spark.sparkContext.applicationId
    if app not in _PRIVATE_DIRS:
        local = tempfile.mkdtemp(prefix="hostlens-")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(local + "/rdd-checkpoints")
        _PRIVATE_DIRS[app] = local
    return _PRIVATE_DIRS[app]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run queries or start streams with another value of a session setting."""
    before = spark.conf.get(key, None) if spark.conf.isModifiable(key) else None
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def small_scans(spark: SparkSession) -> AbstractContextManager:
    """While this is open, each task reads at most 16 MB of a table.

    What a task sorts or deals out then fits in its memory, however large the
    table is, and isn't spilled to disk. A row group is never split, so tables
    with larger ones are still read by larger tasks.
    """
    current = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(min(current, 16 << 20)))


@contextmanager
def small_side_hashed(spark: SparkSession) -> Iterator[None]:
    """While this is open, a join whose smaller side fits in memory part by part doesn't sort the larger one.

    Sorting wide events would spill them all to disk, as would dealing out
    many of them in one task.
    """
    with small_scans(spark), setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "128m"):
        yield


def join_path(base: str, *parts: str) -> str:
    """Join path parts; works for URIs and local paths alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


# Applications (SparkContexts) that already received the package.
_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make the ``hostlens`` package importable on the executors' Python workers.

    Pandas UDFs and ``mapInPandas`` functions refer to library code by
    module, so the workers must import it. Once per application, the package
    is zipped and registered with ``addPyFile`` (as ``--py-files`` would),
    which distributes it to every executor, including ones added later.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="hostlens-code-")) / "hostlens.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a completely written table.

    Spark leaves a marker once a write is committed. A storage fault raises
    instead of passing for a missing table.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan
    only once and leaves a columnar table that later reads prune. A lost
    executor then recomputes nothing upstream of this point.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
