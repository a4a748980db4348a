"""The live landing with a health record for every micro-batch.

Each micro-batch of a topic is landed and judged together: its rows are written
first and its record last, which makes both count. A micro-batch repeated after
a failure therefore counts once, and the records can be read while the streams
run.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_values
from fleetlake.plans.feeds import message_quality
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, TopicRegistry
from fleetlake.session import job_folder, reuse
from fleetlake.sources.tables import table_path
from fleetlake.streaming.batches import finished, new_attempt, read_part
from fleetlake.streaming.ingest import supervise
from fleetlake.streaming.sources import TopicSource, log_source

HEALTH_DDL = "messages long, undecodable long, no_event_time long, late long, max_delay_s double"


def _land(messages: DataFrame, number: int, feed: str, root: str) -> None:
    if number in finished(messages.sparkSession, root, "health"):
        return
    attempt, messages = new_attempt(root, number), reuse(messages)
    decode_values(messages, feed).write.parquet(posixpath.join(attempt, "rows"))
    message_quality(messages, {}).write.parquet(posixpath.join(attempt, "health"))


def land_with_health(
    source: TopicSource, root: str, topics: TopicRegistry = DEFAULT_TOPICS, available_now: bool = True, processing_time: str = "1 minute"
) -> None:
    """Land the five live feeds below ``root``, one health record for each topic and micro-batch.

    By default the streams land what there is and end; otherwise they run until
    one fails or is stopped. Started again with the same ``root`` they resume.
    """
    queries = []
    try:
        for feed, topic in topics.live().items():
            place = posixpath.join(root, topic)
            writer = source(topic).where(F.col("topic") == topic).writeStream.option("checkpointLocation", posixpath.join(place, "checkpoint"))
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
            queries.append(writer.foreachBatch(lambda rows, number, feed=feed, place=place: _land(rows, number, feed, place)).start())
        supervise(queries)
    finally:
        for query in queries:
            query.stop()


def landed_rows(spark: SparkSession, root: str, feed: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """The decoded rows of one feed landed so far."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FEEDS[feed].schema.fields)
    return read_part(spark, finished(spark, posixpath.join(root, topics.topic(feed)), "health"), "rows", columns)


def health_records(spark: SparkSession, root: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """All records so far: ``topic``, the counts of one micro-batch, and its longest delay."""
    parts = [
        read_part(spark, finished(spark, posixpath.join(root, topic), "health"), "health", HEALTH_DDL).select(F.lit(topic).alias("topic"), "*")
        for topic in topics.live().values()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def health_totals(spark: SparkSession, root: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """One row for each live topic, zeros included: the sums of its records and the longest delay."""
    known = spark.createDataFrame([(t,) for t in topics.live().values()], "topic string")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("messages", "undecodable", "no_event_time", "late")]
    return known.join(health_records(spark, root, topics), "topic", "left").groupBy("topic").agg(*sums, F.max("max_delay_s").alias("max_delay_s"))


def ingest_health(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land what the message log holds of the live feeds, and total the health of each."""
    root = root or job_folder(spark, "ingest_health")
    land_with_health(log_source(spark, table_path(folder, "feed_messages")), root)
    return health_totals(spark, root)
