"""Landed feeds that can be read again after their schema has changed.

A broker keeps its messages for days, a landed feed keeps them for years. Here
each row carries, beside its typed columns, the message's payload as VARIANT.
A key that a schema gains later is then readable for the rows that were landed
before, without the broker and without writing any file again. Readers of
columns that were always there never touch the payload's pages.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.json_text import iso_time
from fleetlake.operators.decode import decode_values, is_json_object, payload_text
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, WIDE_WEATHER_DDL, Feed, TopicRegistry, ddl_schema
from fleetlake.session import job_folder
from fleetlake.sources.tables import table_path
from fleetlake.streaming.ingest import start_parquet, supervise
from fleetlake.streaming.sources import message_stream

PAYLOAD = "payload"


def land_with_payload(
    messages: DataFrame,
    feed: Feed,
    root: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, str]:
    """Start landing ``feed`` with payloads into ``root/data`` (checkpoint ``root/checkpoint``).

    Started again with the same ``root`` it resumes, also with another layout
    of the feed. A value that is no JSON object has a null payload.
    """
    text = payload_text(F.col("value"))
    rows = messages.where(F.col("topic") == topics.topic(feed.name))
    rows = rows.withColumn(PAYLOAD, F.when(is_json_object(text), F.try_parse_json(text)))
    out = posixpath.join(root, "data")
    landed = decode_values(rows, feed, keep=[PAYLOAD])
    return start_parquet(landed, out, posixpath.join(root, "checkpoint"), available_now=available_now, processing_time=processing_time), out


def payload_value(payload: Column, field: T.StructField) -> Column:
    """The value of one key of a payload, or null where it does not fit the column, as when messages are decoded.

    VARIANT keeps values, not their spelling: 5.0 is a whole number, a number in
    a text column has no trailing zeros, and an object there has its keys in
    alphabetical order.
    """
    value = F.try_variant_get(payload, f"$['{field.name}']", "variant")
    kind, as_type = F.schema_of_variant(value), lambda name: F.try_variant_get(value, "$", name)
    number = F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)") & (F.abs(as_type("double")) != float("inf")), as_type("double"))
    match field.dataType:
        case T.StringType():
            return as_type("string")
        case T.TimestampType():
            return F.when(kind == "STRING", iso_time(as_type("string")))
        case T.IntegerType() | T.LongType():
            return F.when(number == F.floor(number), as_type(field.dataType.simpleString()))
        case T.DoubleType():
            return number
        case T.BooleanType():
            return F.when(kind == "BOOLEAN", as_type("boolean"))
    raise ValueError(f"no rule to read a payload as {field.dataType.simpleString()}")


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows landed at ``path`` in the columns of ``schema``, whatever layout each was landed with.

    What a row's typed columns lack is taken from its payload. A column that
    was landed before may have a wider type now (int to double), but no other.
    """
    landed = spark.read.schema(T.StructType([*schema.fields, T.StructField(PAYLOAD, T.VariantType())])).parquet(path)
    return landed.select(*[F.coalesce(f.name, payload_value(F.col(PAYLOAD), f)).alias(f.name) for f in schema.fields])


def weather_history_wide(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the weather feed in its six columns, then read all of it in the ten columns of the wide layout.

    A run with the ``root`` of an earlier one resumes it.
    """
    root = root or job_folder(spark, "weather_history_wide")
    query, out = land_with_payload(message_stream(spark, table_path(folder, "feed_messages")), FEEDS["weather"], root)
    supervise([query])
    return read_landed(spark, out, ddl_schema(WIDE_WEATHER_DDL))
