"""Session settings the jobs rely on, and the shared folder for job outputs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Event times are UTC, so the session zone is
# pinned; AQE re-plans shuffles at runtime (coalescing small partitions and
# splitting skewed join partitions). A JSON object may repeat a key: decoding takes
# the last value that fits its column, and the type check (VARIANT) judges the last.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"  # delete a query's shuffle files when it ends


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Job outputs that must survive executor loss (landed folders, stream
    checkpoints, lineage cuts) live below it. The setting is read from the
    session; a job refuses to run without it rather than fall back to a
    machine-local folder.
    """
    root = None
    getter = getattr(spark.sparkContext, "getCheckpointDir", None)
    if getter is not None:
        root = getter()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return root


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``job``."""
    return posixpath.join(checkpoint_root(spark), "fleetlake", job, uuid.uuid4().hex, *parts)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path`` on any Hadoop file system (local, HDFS, object stores)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def reuse(df, free_shuffles: bool = False):
    """Compute ``df`` once and cut its lineage for plans that read it several times.

    The rows are written by ``DataFrame.checkpoint`` to the shared
    ``spark.checkpoint.dir``, so later stages read them back instead of
    rescanning the source (or re-parsing documents), and a lost executor
    never forces recomputation from the raw tables. With
    ``free_shuffles``, the shuffle files behind them are deleted at once instead of when the session next collects garbage,
    so a job of many steps needs the disk of its largest step only.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:  # the setting holds for frames made under it
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
