"""Tables kept up to date by merges that rewrite only the buckets they touch.

Rows are spread over buckets by a hash of their key. A merge writes the touched
buckets to a folder of its own and then one small version file that names the
folder of every bucket. Readers take the newest finished version, so they never
see half a merge, and what a merge wrote before it died is never read:

* ``<root>/rows/<merge>/bucket=<n>``: the merged rows
* ``<root>/view/<merge>/bucket=<n>``: what is derived from them, if anything
* ``<root>/versions/<number>-<merge>``: ``bucket``, ``folder`` (null: no rows yet)

Merging the same rows again changes nothing, as long as the fold is idempotent.
One merge runs at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import list_folder, path_exists, reuse

BUCKETS = 64


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[int, str | None]]:
    """Number of the newest finished version and the folder of each bucket."""
    versions = posixpath.join(root, "versions")
    done = [n for n in list_folder(spark, versions) if path_exists(spark, posixpath.join(versions, n, "_SUCCESS"))]
    if not done:
        return 0, {}
    rows = spark.read.parquet(posixpath.join(versions, max(done))).collect()  # one row per bucket
    return int(max(done).split("-")[0]), {r.bucket: r.folder for r in rows}


def _write_buckets(rows: DataFrame, key: str, buckets: int, path: str) -> None:
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def merge_rows(
    rows: DataFrame,
    root: str,
    key: str,
    fold: Callable[[DataFrame], DataFrame],
    derive: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Merge ``rows`` into the table at ``root``.

    ``fold`` turns old and new rows into the rows to keep, with the same
    columns; it must give the same result however the rows are split into
    merges. ``derive`` computes the view from the kept rows of whole keys. The
    number of buckets is fixed by the first merge.
    """
    spark = rows.sparkSession
    version, folders = _newest(spark, root)
    folders = folders or dict.fromkeys(range(buckets))
    fresh = reuse(fold(rows))
    bucket = F.pmod(F.xxhash64(key), F.lit(len(folders))).cast("int")
    touched = {r.bucket for r in fresh.select(bucket.alias("bucket")).distinct().collect()}
    old = [posixpath.join(root, "rows", folders[b], f"bucket={b}") for b in touched if folders[b]]
    merged = fold(spark.read.schema(fresh.schema).parquet(*old).unionByName(fresh)) if old else fresh
    merge = uuid.uuid4().hex
    path = posixpath.join(root, "rows", merge)
    _write_buckets(merged, key, len(folders), path)
    if derive is not None:
        kept = spark.read.schema(fresh.schema).parquet(path)
        _write_buckets(derive(kept), key, len(folders), posixpath.join(root, "view", merge))
    now = [(b, merge if b in touched else folder) for b, folder in folders.items()]
    spark.createDataFrame(now, "bucket int, folder string").coalesce(1).write.parquet(
        posixpath.join(root, "versions", f"{version + 1:012d}-{merge}")
    )


def read_merged(spark: SparkSession, root: str, schema: str, part: str = "rows") -> DataFrame:
    """The table's newest finished ``rows`` or ``view``; no rows before the first merge."""
    _, folders = _newest(spark, root)
    paths = [posixpath.join(root, part, folder, f"bucket={b}") for b, folder in folders.items() if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
