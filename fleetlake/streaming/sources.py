"""Streaming sources: the broker, or the message log as files.

Both give the broker record columns (key, value, topic, partition, offset,
timestamp, timestampType), so everything downstream is source-agnostic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import MESSAGE_LOG_DDL
from fleetlake.session import configure, is_folder


def file_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file source lists a folder (or a glob); a one-file dataset is turned
    into a glob that matches exactly that file.
    """
    if path.endswith("/") or any(ch in path for ch in "*?[{") or is_folder(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(
    spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, glob or single file) with a fixed schema."""
    configure(spark)
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_source_path(spark, path))


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of broker records, from its first file."""
    return parquet_stream(spark, path, MESSAGE_LOG_DDL, max_files_per_trigger)


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to broker topics from the earliest offset, tolerating lost offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


#: Gives the stream of broker records to read a topic from.
TopicSource = Callable[[str], DataFrame]


def log_source(spark: SparkSession, path: str) -> TopicSource:
    """Topics read from the message log at ``path``."""
    return lambda topic: message_stream(spark, path)


def broker_source(spark: SparkSession, bootstrap_servers: str, options: dict[str, str] | None = None) -> TopicSource:
    """Topics read from the broker, each by a subscription of its own."""
    return lambda topic: broker_stream(spark, bootstrap_servers, [topic], options=options)
