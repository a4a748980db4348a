"""Feed ingest as checkpointed streams: decode each topic and append it to Parquet.

Every feed is decoded by the same rules as the batch view
(``fleetlake.operators.decode``), given a 2-minute event-time watermark and
appended to its own folder with its own checkpoint. No stateful step follows
the watermark, so late rows are still landed. The file sink commits each
micro-batch in its log, so a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.decode import decode_values
from fleetlake.schemas import DEFAULT_TOPICS, TopicRegistry
from fleetlake.session import job_folder
from fleetlake.sources.tables import table_path
from fleetlake.streaming.sources import TopicSource, broker_source, log_source, message_stream

WATERMARK = "2 minutes"


def decoded_stream(
    messages: DataFrame, feed: str, topics: TopicRegistry = DEFAULT_TOPICS, watermark: str | None = WATERMARK
) -> DataFrame:
    """One feed's rows from a stream of broker records, with the event-time watermark."""
    rows = decode_values(messages.where(F.col("topic") == topics.topic(feed)), feed)
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    return rows


def start_parquet(
    df: DataFrame,
    out: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out)
    writer = writer.option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def supervise(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for every query; if one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            time.sleep(poll_seconds)
        for q in queries:
            err = q.exception()
            if err is not None:
                raise err
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def land_feed(
    messages: DataFrame,
    feed: str,
    root: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    by_event_date: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, str]:
    """Start the ingest of one feed into ``root/data`` (checkpoint ``root/checkpoint``)."""
    rows = decoded_stream(messages, feed, topics)
    parts = None
    if by_event_date:
        rows = rows.withColumn("event_date", F.to_date("timestamp"))
        # Without this every task would write a file for every date it meets. A
        # large date is split over as many tasks as its size asks for.
        rows = rows.hint("rebalance", "event_date")
        parts = ["event_date"]
    out, ckpt = posixpath.join(root, "data"), posixpath.join(root, "checkpoint")
    query = start_parquet(rows, out, ckpt, partition_by=parts, available_now=available_now, processing_time=processing_time)
    return query, out


def _ingest_one(
    spark: SparkSession, folder: str, feed: str, job: str, root: str | None = None, by_event_date: bool = False
) -> DataFrame:
    """Land what the message log holds of one feed.

    A run with the ``root`` of an earlier one resumes it and lands only new
    messages; without a root each run starts afresh.
    """
    root = root or job_folder(spark, job)
    query, out = land_feed(message_stream(spark, table_path(folder, "feed_messages")), feed, root, by_event_date=by_event_date)
    supervise([query])
    return spark.read.parquet(out)


def vehicle_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the vehicle topic as a checkpointed stream and return the landed rows."""
    return _ingest_one(spark, folder, "vehicle", "vehicle_feed_ingest", root)


def gps_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the GPS topic as a checkpointed stream and return the landed rows."""
    return _ingest_one(spark, folder, "gps", "gps_feed_ingest", root)


def traffic_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the traffic-camera topic as a checkpointed stream and return the landed rows."""
    return _ingest_one(spark, folder, "traffic", "traffic_feed_ingest", root)


def weather_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the weather topic as a checkpointed stream and return the landed rows."""
    return _ingest_one(spark, folder, "weather", "weather_feed_ingest", root)


def emergency_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the emergency topic as a checkpointed stream and return the landed rows."""
    return _ingest_one(spark, folder, "emergency", "emergency_feed_ingest", root)


def failure_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the test-drive failure topic (with its failure count) and return the landed rows."""
    return _ingest_one(spark, folder, "failures", "failure_feed_ingest", root)


def vehicle_landing_by_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the vehicle feed into a folder partitioned by the event's UTC date."""
    return _ingest_one(spark, folder, "vehicle", "vehicle_landing_by_date", root, by_event_date=True)


def land_live_feeds(
    source: TopicSource,
    root: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> dict[str, str]:
    """Run the five live ingests concurrently, supervised; return topic -> landed folder.

    By default the streams land what there is and end. Otherwise they run until
    one fails or is stopped. Started again with the same ``root`` they resume.
    """
    started: list[tuple[str, StreamingQuery, str]] = []
    try:
        for feed, topic in topics.live().items():
            q, out = land_feed(
                source(topic), feed, posixpath.join(root, topic), topics, available_now=available_now, processing_time=processing_time
            )
            started.append((topic, q, out))
        supervise([q for _, q, _ in started])
    except BaseException:
        for _, q, _ in started:
            if q.isActive:
                q.stop()
        raise
    return {topic: out for topic, _, out in started}


def land_broker_feeds(
    spark: SparkSession,
    bootstrap_servers: str,
    root: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    processing_time: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Land the five live feeds from the broker below ``root`` until stopped; a restart resumes."""
    land_live_feeds(broker_source(spark, bootstrap_servers, options), root, topics, available_now=False, processing_time=processing_time)


def landed_counts(spark: SparkSession, landed: dict[str, str]) -> DataFrame:
    """Rows each landed folder holds, as (topic, landed_rows)."""
    parts = [spark.read.parquet(path).select(F.lit(topic).alias("topic")) for topic, path in landed.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("landed_rows"))


def multi_feed_ingest(
    spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS, root: str | None = None
) -> DataFrame:
    """Land the five live feeds as concurrent checkpointed streams; rows landed per topic.

    A run with the ``root`` of an earlier one resumes it.
    """
    root = root or job_folder(spark, "multi_feed_ingest")
    return landed_counts(spark, land_live_feeds(log_source(spark, table_path(folder, "feed_messages")), root, topics))
