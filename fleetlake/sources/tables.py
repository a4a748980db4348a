"""Readers for the raw tables of the platform.

Every table is one Parquet dataset named ``<name>.parquet`` below a folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import configure

RAW_TABLES = ("feed_messages", "gpx_documents", "weather_responses", "air_responses", "vehicle_data")


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` below ``folder``."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, folder, "feed_messages")


def gpx_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gpx_documents")


def weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_responses")


def air_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "air_responses")


def vehicle_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_data")
