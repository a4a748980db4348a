"""Landing the live feeds behind a quality gate.

Each topic has two streams over the same messages: one lands the decoded rows of
those that pass, the other keeps those that fail with their raw key, value and
the reason. Both are judged by the same rules and have checkpoints of their own,
so each message ends in exactly one of the folders, however often the job stops:

* ``<root>/<topic>/data``: passing messages, decoded
* ``<root>/<topic>/quarantine``: failing messages as they came
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.plans.feeds import QUARANTINE_DDL, accepted_rows, feed_messages_of, quarantine
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, TopicRegistry
from fleetlake.session import job_folder
from fleetlake.sources.tables import table_path
from fleetlake.streaming.ingest import start_parquet, supervise
from fleetlake.streaming.sources import TopicSource, log_source


def land_behind_gate(
    source: TopicSource,
    root: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> None:
    """Land passing messages and quarantine failing ones below ``root``.

    By default the job ends once it has caught up; otherwise it runs until it is
    stopped or a stream fails, which ends all of them with its error. Started
    again with the same ``root`` it resumes.
    """
    started: list[StreamingQuery] = []
    try:
        for feed, topic in topics.live().items():
            messages = source(topic)
            branches = {
                "data": accepted_rows(messages, feed, topics),
                "quarantine": quarantine(feed_messages_of(messages, feed, topics), topics),
            }
            for name, rows in branches.items():
                out, checkpoint = (posixpath.join(root, topic, part) for part in (name, f"{name}_checkpoint"))
                started.append(start_parquet(rows, out, checkpoint, available_now=available_now, processing_time=processing_time))
        supervise(started)
    except BaseException:
        for query in started:
            if query.isActive:
                query.stop()
        raise


def gate_report(spark: SparkSession, root: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Messages landed and quarantined per live topic, and the time span of the landed rows."""
    live = topics.live()
    rows = spark.createDataFrame([(t, 0, 0, None) for t in live.values()], "topic string, landed int, quarantined int, timestamp timestamp")
    for feed, topic in live.items():
        landed = spark.read.schema(FEEDS[feed].schema).parquet(posixpath.join(root, topic, "data"))
        failed = spark.read.schema(QUARANTINE_DDL).parquet(posixpath.join(root, topic, "quarantine"))
        rows = rows.union(landed.select(F.lit(topic), F.lit(1), F.lit(0), "timestamp"))
        rows = rows.union(failed.select(F.lit(topic), F.lit(0), F.lit(1), F.lit(None).cast("timestamp")))
    return rows.groupBy("topic").agg(
        F.sum(F.col("landed") + F.col("quarantined")).alias("messages"),
        F.sum("landed").alias("landed"),
        F.sum("quarantined").alias("quarantined"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def gated_feed_landing(
    spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS, root: str | None = None
) -> DataFrame:
    """Land what the message log holds behind the gate; one row of counts per live topic."""
    root = root or job_folder(spark, "gated_feed_landing")
    land_behind_gate(log_source(spark, table_path(folder, "feed_messages")), root, topics)
    return gate_report(spark, root, topics)
