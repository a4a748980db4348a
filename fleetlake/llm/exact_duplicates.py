"""Exact duplicates by content-defined chunks, in DataFrame functions only.

Long texts are not compared with each other. Each text is cut where its own
content says so (at the first sentence or line end after 512 characters), the
chunks of all texts are compared once to make sure that a chunk's 64-bit hash
identifies it, and texts are then equal exactly when their ordered lists of
chunk identifiers are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

#: A chunk ends at the first sentence or line end after 512 characters, after 4,096 at the latest.
CHUNK = r"(?s).{512,4095}?[.!?\n]|.{1,4096}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _shared_hashes(texts: DataFrame) -> list[int]:
    """Hashes that belong to several different chunks.

    Every distinct chunk is moved and compared once. Two chunks share a 64-bit
    hash about once in 10^19 pairs, so the list is empty or a handful long.
    """
    distinct = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk")).distinct()
    clashes = distinct.groupBy(F.xxhash64("chunk").alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return [row["id"] for row in clashes.select("id").collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``) with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (largest doc_id of the group, the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the
    UTF-8 text). Texts are compared as they are; a null text counts as empty
    and empty texts are equal. A repeated row counts in ``group_size`` and gets
    a row of its own. Rows without a doc_id never stay while another row of
    their group has one; if none has, ``keep_id`` is null and all stay. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = F.array(*map(F.lit, _shared_hashes(texts))).cast("array<bigint>")
    chunks = _chunks(F.col("text"))
    recipes = texts.select(
        "doc_id",
        F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"),
        # a chunk whose hash is not its own is compared by its text
        F.filter(chunks, lambda c: F.array_contains(shared, F.xxhash64(c))).alias("spelled"),
    ).withColumn("spot", F.xxhash64("recipe"))
    groups = (
        recipes.groupBy("recipe", "spelled")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .withColumn("spot", F.xxhash64("recipe"))
    )
    # joining on "spot" as well gives both sides their own exchange, which lets Spark split a large group
    return recipes.join(groups, ["spot", "recipe", "spelled"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
