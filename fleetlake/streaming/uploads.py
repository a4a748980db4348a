"""Taking in uploaded GPX files from a folder as they arrive.

A file stream remembers which files it has seen, so each call takes in only new
ones, oldest first, and a restarted call goes on where the last one stopped.
Each micro-batch writes first its points and then the list of its files, which
makes it count (``streaming.batches``).
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.session import _fs_path, configure, list_folder, path_exists, reuse
from fleetlake.sources.gpx import POINT_COLUMNS, typed_points
from fleetlake.sources.gpx_files import parse_files
from fleetlake.streaming.batches import finished, new_attempt, read_part

#: Columns of Spark's listing of binary files.
_LISTING_DDL = "path string, modificationTime timestamp, length long, content binary"
POINTS_DDL = (
    "file_name string, track_idx int, segment_idx int, point_idx int, device string, latitude double, longitude double, "
    "elevation double, time timestamp, speed double, length double"
)
FILES_DDL = "file_name string, modified_at timestamp, size long, digest string, landed boolean, reason string"


def ride_points(spark: SparkSession, root: str) -> DataFrame:
    """The points of all rides taken in so far."""
    return read_part(spark, finished(spark, root, "files"), "points", POINTS_DDL)


def taken_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file taken in so far: whether its ride landed, and the ``reason`` if not."""
    files = read_part(spark, finished(spark, root, "files"), "files", FILES_DDL)
    notes = posixpath.join(root, "empty")
    calls = [posixpath.join(notes, c) for c in list_folder(spark, notes) if path_exists(spark, posixpath.join(notes, c, "_SUCCESS"))]
    return files.unionByName(spark.read.schema(FILES_DDL).parquet(*calls)) if calls else files


def _note_empty(spark: SparkSession, names: list[str], root: str) -> None:
    """List those of ``names`` that the stream never handed on: Spark skips files without content."""
    seen = taken_files(spark, root).select("file_name")
    empty = spark.createDataFrame([(n,) for n in names], "file_name string").join(seen, "file_name", "left_anti")
    if not empty.isEmpty():
        null = F.lit(None)
        empty.select(
            "file_name", null.cast("timestamp").alias("modified_at"), F.lit(0).cast("long").alias("size"), null.cast("string").alias("digest"),
            F.lit(False).alias("landed"), F.lit("empty").alias("reason"),
        ).write.parquet(posixpath.join(root, "empty", uuid.uuid4().hex))


def _land(listed: DataFrame, number: int, folder: str, root: str) -> None:
    """Land the rides of one micro-batch of files."""
    spark = listed.sparkSession
    if number in finished(spark, root, "files"):
        return
    listed = reuse(listed)
    parsed = reuse(parse_files(spark, [r.path for r in listed.select("path").collect()]))  # at most max_files
    names = listed.select("uri", F.substring("path", len(folder) + 2, 1 << 20).alias("file_name"), "modified_at", "size")
    closed = parsed.where("track_idx is null").select(F.col("path").alias("uri"), "error", "digest", "late_names")
    known = read_part(spark, finished(spark, root, "files", before=number), "files", FILES_DDL).where("landed").select("digest", F.lit(True).alias("known"))
    whole = F.col("error").isNull()
    first = F.row_number().over(Window.partitionBy("digest", whole).orderBy("modified_at", "file_name")) == 1
    reason = F.coalesce("error", F.when(F.col("known") | ~first, "same content as an earlier file"))
    judged = reuse(names.join(closed, "uri").join(known, "digest", "left").withColumn("reason", reason).withColumn("landed", F.col("reason").isNull()))

    attempt = new_attempt(root, number)
    rides = judged.where("landed").select("uri", F.col("file_name").alias("name"), "late_names")
    points = parsed.where("track_idx is not null").drop("error", "digest", "late_names").withColumnRenamed("path", "uri")
    raw = points.join(rides, "uri").withColumnRenamed("name", "file_name")
    device = F.coalesce(F.element_at("late_names", F.col("track_idx")), F.col("device"))
    typed_points(raw.withColumn("device", device)).select(*POINT_COLUMNS).write.parquet(posixpath.join(attempt, "points"))
    judged.select("file_name", "modified_at", "size", "digest", "landed", "reason").write.parquet(posixpath.join(attempt, "files"))


def take_in_uploads(spark: SparkSession, folder: str, root: str, max_files: int = 10_000) -> DataFrame:
    """Land the rides of all new files below ``folder`` and return the whole table of points.

    Files are taken in by upload time, then name; files of equal content are
    one ride, which lands under the first name. Empty files and files that are
    not well-formed XML land nothing and are listed by ``taken_files`` with the
    reason. ``root`` holds the table and the stream's checkpoint. At most
    ``max_files`` files are handled at once.
    """
    configure(spark)
    fs, path = _fs_path(spark, folder)
    base = fs.makeQualified(path)
    here = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    names = [unquote(urlsplit(uri).path)[len(base.toUri().getPath()) + 1 :] for uri in here]
    new = (
        spark.readStream.format("binaryFile").schema(_LISTING_DDL).option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files).option("maxFileAge", "36500d")  # late uploads count too
        .load(folder)
        .select("path", F.col("_metadata.file_path").alias("uri"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size"))
    )
    query = (
        new.writeStream.foreachBatch(lambda listed, number: _land(listed, number, base.toString(), root))
        .option("checkpointLocation", posixpath.join(root, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    _note_empty(spark, names, root)
    return ride_points(spark, root)
