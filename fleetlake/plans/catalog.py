"""Catalog, compaction and warehouse access for landed tables.

Landed feed folders become external tables of one catalog schema so they can
be queried by name. Compaction rewrites a table's files into fewer, larger
ones in a new folder and then repoints the catalog table at it in one
metadata change, so readers going through the catalog see either the old
files or the new ones, never a mix. Warehouse reads go over JDBC in parallel
ranges of a split column, with extra ranges for nulls and out-of-bound
values so no row is dropped or repeated.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import DEFAULT_TOPICS, TopicRegistry
from fleetlake.session import checkpoint_root, job_folder
from fleetlake.sources.tables import table_path
from fleetlake.streaming.ingest import land_live_feeds
from fleetlake.streaming.sources import log_source

TARGET_FILE_BYTES = 128 * 1024 * 1024


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").first()[1]


def register_folders(spark: SparkSession, folders: dict[str, str], schema: str = "fleet") -> DataFrame:
    """Register each folder as an external Parquet table ``schema.<name>``.

    A table that is there already is pointed at its folder if it was elsewhere. Returns (table_name, row_count), counted through the catalog by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name, path in folders.items():
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
        elif not table_location(spark, f"`{schema}`.`{name}`").rstrip("/").endswith(path.split(":", 1)[-1].rstrip("/")):
            spark.sql(f"ALTER TABLE `{schema}`.`{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"`{schema}`.`{name}`")
    parts = [spark.table(f"`{schema}`.`{name}`").select(F.lit(name).alias("table_name")) for name in folders]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def table_registration(
    spark: SparkSession, folder: str, schema: str = "fleet", topics: TopicRegistry = DEFAULT_TOPICS
) -> DataFrame:
    """Land the live feeds, then register each topic's folder as an external table of ``schema``.

    The landing folder belongs to the message log's path, so a repeated run
    resumes its streams, finds nothing new and leaves tables and rows as they are.
    """
    log = table_path(folder, "feed_messages")
    own = hashlib.sha256(log.encode()).hexdigest()[:32]
    root = posixpath.join(checkpoint_root(spark), "fleetlake", "table_registration", own)
    return register_folders(spark, land_live_feeds(log_source(spark, log), root, topics), schema)


def _bytes_under(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact_table(spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES, out: str | None = None) -> str:
    """Rewrite a catalog table's files into about ``size / target`` files and repoint the table.

    The rewrite reads the current files and writes a new folder; only then is
    the table's location switched, in one catalog change. ``coalesce`` merges
    input partitions without a shuffle. Returns the new folder.

    Meant for tables that nothing lands in any more: what arrives in the old
    folder after the rewrite has begun is not in the new one.
    """
    location = table_location(spark, table)
    files = max(1, math.ceil(_bytes_under(spark, location) / float(target_file_bytes)))
    df = spark.table(table)
    if out is None:
        out = posixpath.join(posixpath.dirname(location.rstrip("/")), f"compacted-{uuid.uuid4().hex}")
    df.coalesce(files).write.mode("error").parquet(out)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{out}'")
    spark.catalog.refreshTable(table)
    return out


def landed_compaction(spark: SparkSession, folder: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the landed vehicle table into fewer, larger files and read it back through the catalog."""
    root = job_folder(spark, "landed_compaction")
    schema = "landed_" + posixpath.basename(root.rstrip("/"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    spark.catalog.createTable(f"{schema}.vehicle_data", path=table_path(folder, "vehicle_data"), source="parquet")
    table = f"`{schema}`.`vehicle_data`"
    compact_table(spark, table, target_file_bytes, out=posixpath.join(root, "compacted"))
    return spark.table(table)


def warehouse_ranges(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses covering every row exactly once: equal ranges, plus below, above and null."""
    partitions = max(1, int(partitions))
    step = max(1, math.ceil((upper - lower) / partitions))
    bounds = list(range(lower, upper, step)) + [upper]
    preds = [f"{column} < {lower}"]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {upper}")
    preds.append(f"{column} IS NULL")
    return preds


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole warehouse table over JDBC in parallel ranges of ``split_column``.

    Credentials travel in ``properties`` and never become columns.
    """
    return spark.read.jdbc(url, table, predicates=warehouse_ranges(split_column, lower, upper, partitions), properties=properties or {})
