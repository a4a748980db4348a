"""What each filter removes, in every order in which a set of filters can run.

A document's failed filters are bits of one number, its mask. All that the
orders need to know about a part of the corpus is how many documents have
which mask, at most 32 cells for five filters. A recursive query then extends
orders letter by letter over those cells, so the texts are read once however
many orders there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.session import reuse
from fleetlake.sources.tables import read_table

#: Recursion stops Spark at a million rows by default, which about 3,000 parts reach.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Each level applies one more filter: ``applied`` holds the bits of those before it, ``steps`` one entry for each level.
ORDERS = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<
        kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
    FROM {cells}
  UNION ALL
    SELECT o.part, concat(o.filter_order, f.letter), o.applied | f.bit, concat(o.steps, array(named_struct(
        'kept', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (o.applied | f.bit) = 0, x.documents, 0L)),
        'removed', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit != 0 AND x.mask & o.applied = 0, x.documents, 0L)),
        'redundant', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit != 0 AND x.mask & o.applied != 0, x.documents, 0L)),
        'unique_fails', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask = f.bit, x.documents, 0L)),
        'good_lost', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit != 0 AND x.mask & o.applied = 0, x.good, 0L)),
        'toxic_lost', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit != 0 AND x.mask & o.applied = 0, x.toxic, 0L)))))
    FROM orders o JOIN {cells} c ON c.part = o.part JOIN {filters} f ON o.applied & f.bit = 0
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = {count}
"""


def filter_orders(judged: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters named by ``letters``, step by step, for each ``part``.

    ``judged`` has one row per document: ``part`` (a null is the part ''),
    ``mask`` (int; bit k is set if the document fails filter k), ``good`` and
    ``toxic`` (booleans, null as false). Repeated rows count as often as they
    are there; other columns are ignored; an empty table gives no rows.

    Returns ``part``, ``filter_order``, ``step`` (from 1; its filter is that
    letter of the order), and numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and so marked), and ``shapley``, what the
    filter removes summed over all orders.
    """
    spark = judged.sparkSession
    marked = lambda c: F.sum(F.coalesce(F.col(c), F.lit(False)).cast("long")).alias(c)
    counted = judged.groupBy(F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), "mask").agg(
        F.count(F.lit(1)).alias("documents"), marked("good"), marked("toxic")
    )
    cells = reuse(counted.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells")))
    filters = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(x).alias("letter"), F.lit(1 << k).alias("bit")) for k, x in enumerate(letters)])))
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:  # the limit holds when the recursion runs, which is here
        orders = reuse(spark.sql(ORDERS, cells=cells, filters=filters, count=len(letters)))
    finally:
        spark.conf.set(ROW_LIMIT, before)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("at", "counts"))
    step = (F.col("at") + 1).cast("int")
    return steps.select("part", "filter_order", step.alias("step"), "counts.*").withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1))))
    )


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of each row of ``docs`` under five filters on whole texts.

    Bit 0, A: fewer than 50 words. Bit 1, B: fewer than 65 % of the words are
    distinct. Bit 2, C: more than 5 % of the characters are capitals A-Z.
    Bit 3, D: holds one of ``#$%&*|``. Bit 4, E: the same text has a smaller
    doc_id anywhere in ``docs``. Words are runs of anything but ASCII white
    space, compared as they are. A null text is empty: it fails A, and E if an
    earlier document is empty too. A null doc_id counts as larger than all
    others. ``part`` is the source. A document is good or toxic if any of its
    rows in ``labels`` (``doc_id``, ``quality``, ``toxic``) says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * (F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))) > 5 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    bits = lambda flags: reduce(Column.bitwiseOR, [F.when(f, F.lit(1 << k)).otherwise(0) for k, f in enumerate(flags)])
    judged = reuse(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        bits(fails).alias("mask"), F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("digest"),
    ))
    # joined on the document as well, a text with very many copies is spread over all tasks
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    mark = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("label_id")).agg(mark("quality").alias("good"), mark("toxic").alias("toxic"))
    return judged.join(first, is_first, "left").join(marks, F.col("doc_id") == F.col("label_id"), "left").select(
        "part", F.when(F.col("first_digest").isNull(), F.col("mask").bitwiseOR(F.lit(16))).otherwise(F.col("mask")).alias("mask"), "good", "toxic"
    )


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All 120 orders of the five filters over the ``documents`` table, for each source."""
    judged = failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_orders(judged, "ABCDE")
