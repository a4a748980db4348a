"""Schema-on-read decode of feed messages.

A message value is UTF-8 JSON. It is read against its feed's fixed schema:

* a value that is null, not valid UTF-8, not well-formed JSON or not a JSON
  object decodes to a row of all nulls (the row is kept);
* a field that does not fit its column (a quoted number, a fraction for an
  int, text that is not an ISO-8601 date and time) nulls that column only;
* keys match case-sensitively, unknown keys are ignored, absent keys and JSON
  nulls give null;
* times are ISO-8601 with optional fraction and offset; zoneless means UTC;
* an object in a text column (``location``) is kept as compact JSON text.

Everything here is a column expression, so decoding is a single projection
fused with the scan (no shuffle, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json_text import is_json, parse_object
from fleetlake.schemas import FEEDS, WIDE_WEATHER_DDL, Feed, TopicRegistry, DEFAULT_TOPICS, ddl_schema


def payload_text(value: Column) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a well-formed JSON object (null-safe: false for null)."""
    return is_json(text) & F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def decodable(value: Column) -> Column:
    """True when a message value is UTF-8 text holding a JSON object."""
    return is_json_object(payload_text(value))


def _feed(feed: str | Feed) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def decoded_struct(value: Column, feed: str | Feed | None = None, ddl: str | None = None) -> Column:
    """The decoded payload as a struct; null for undecodable values."""
    schema = ddl_schema(ddl) if ddl is not None else _feed(feed).schema
    text = payload_text(value)
    parsed = parse_object(text, schema)
    if ddl is None and _feed(feed).name == "failures":
        # Producers of this feed spell the device key deviceID.
        fallback = F.get_json_object(text, "$.deviceID")
        parsed = F.when(
            parsed.isNotNull(),
            parsed.withField("deviceId", F.coalesce(parsed.getField("deviceId"), fallback)),
        )
    return parsed


def decode_values(df: DataFrame, feed: str | Feed, keep: list[str] | tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """Decode ``value`` into the feed's columns, keeping the ``keep`` columns in front."""
    f = _feed(feed)
    struct = decoded_struct(F.col(value), f)
    return df.select(*keep, *[struct.getField(c).alias(c) for c in f.columns])


def feed_messages(messages: DataFrame, feed: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Messages of one feed's topic (a filter the scan can push down)."""
    return messages.where(F.col("topic") == F.lit(topics.topic(feed)))


def decode_feed(messages: DataFrame, feed: str, topics: TopicRegistry = DEFAULT_TOPICS, keep=()) -> DataFrame:
    """Rows of one feed: its topic's messages decoded against its schema."""
    return decode_values(feed_messages(messages, feed, topics), feed, keep=keep)


def decode_wide_weather(messages: DataFrame, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Weather messages read against the wide (device, location, precipitation) layout."""
    schema = ddl_schema(WIDE_WEATHER_DDL)
    struct = decoded_struct(F.col("value"), ddl=WIDE_WEATHER_DDL)
    return feed_messages(messages, "weather", topics).select(
        *[struct.getField(c).alias(c) for c in schema.fieldNames()]
    )


def event_time(value: Column) -> Column:
    """Event time of a message as its feed decodes it (null when undecodable)."""
    return parse_object(payload_text(value), ddl_schema("timestamp timestamp")).getField("timestamp")
