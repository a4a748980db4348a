"""Decoded feeds and the message-log quality reports.

``decoded_feed`` is the batch form of a feed ingest: the same rows the
streaming ingest lands (one per message, repeats, late and undecodable
messages included), read straight from the message log. Analytics build on
it; the streaming jobs in ``fleetlake.streaming`` land the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.json_text import is_json, iso_time, parse_object
from fleetlake.operators.decode import (
    decodable,
    decode_feed,
    decode_wide_weather,
    decoded_struct,
    event_time,
    is_json_object,
    payload_text,
)
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, TopicRegistry, ddl_schema
from fleetlake.session import job_folder
from fleetlake.sources.tables import message_log

WATERMARK_SECONDS = 120


def decoded_feed(spark: SparkSession, folder: str, feed: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """All rows of one feed decoded from the message log."""
    return decode_feed(message_log(spark, folder), feed, topics)


def gps_points(spark: SparkSession, folder: str) -> DataFrame:
    """GPS rows with a device and a time, exact repeats collapsed to one row."""
    gps = decoded_feed(spark, folder, "gps")
    return gps.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).distinct()


def wide_weather_feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Weather messages read against the wide ten-column weather layout."""
    return decode_wide_weather(message_log(spark, folder))


# --- message-log quality -----------------------------------------------------


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of byte-equal (topic, key, value) messages: the first delivered copy.

    Values are compared through their SHA-256 digest and length, so the
    shuffle moves 40 bytes per message instead of the payload (equal bytes
    always match; distinct payloads collide with probability about 2^-256).
    The grouping is a hash aggregation with map-side partial aggregation; a
    message sent a million times still reduces to one partial row per task.
    """
    log = message_log(spark, folder).where(F.col("value").isNotNull())
    first = F.min(F.struct("partition", "offset"))
    digest = F.unhex(F.sha2(F.col("value"), 256))
    groups = log.groupBy("topic", "key", digest.alias("__h"), F.length("value").alias("__n")).agg(
        first.alias("__first"), F.count(F.lit(1)).cast("int").alias("copies")
    )
    return groups.select(
        "topic",
        F.col("__first.partition").alias("partition"),
        F.col("__first.offset").alias("offset"),
        "copies",
    )


def _live_topics_log(spark: SparkSession, folder: str, topics: TopicRegistry) -> DataFrame:
    live = list(topics.live().values())
    return message_log(spark, folder).where(F.col("topic").isin(live))


def late_row_audit(
    spark: SparkSession,
    folder: str,
    topics: TopicRegistry = DEFAULT_TOPICS,
    delay_seconds: int = WATERMARK_SECONDS,
    offsets_per_bucket: int = 1 << 20,
) -> DataFrame:
    """Messages behind the event-time watermark of their (topic, partition).

    A message's watermark is the greatest event time of the earlier messages
    (by offset) of its topic and partition, minus the delay. A broker
    partition can hold billions of messages, so its offsets are cut into
    ranges: the running maximum is a window inside each range, plus the
    maximum of all earlier ranges (a tiny per-range table).
    """
    log = _live_topics_log(spark, folder, topics).select(
        "topic",
        "partition",
        "offset",
        event_time(F.col("value")).alias("event_time"),
        F.floor(F.col("offset") / F.lit(offsets_per_bucket)).alias("__b"),
    )
    w = Window.partitionBy("topic", "partition", "__b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    log = log.withColumn("__in", F.max("event_time").over(w))
    per_range = log.groupBy("topic", "partition", "__b").agg(F.max("event_time").alias("__m"))
    wr = Window.partitionBy("topic", "partition").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("topic", "partition", "__b", F.max("__m").over(wr).alias("__carry"))
    with_wm = log.join(carry, on=["topic", "partition", "__b"], how="left").withColumn(
        "watermark", F.greatest("__in", "__carry") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    )
    late = with_wm.where(F.col("event_time").isNotNull() & (F.col("event_time") < F.col("watermark")))
    return late.select(
        "topic",
        "partition",
        "offset",
        "event_time",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1e6)).alias("delay_s"),
    )


def _schema_keys(feed: str) -> list[str]:
    f = FEEDS[feed]
    return f.columns + list(f.extra_keys)


def schema_drift_report(spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Top-level JSON keys each topic carries, counted per message, flagged against its schema."""
    log = message_log(spark, folder)
    text = payload_text(F.col("value"))
    keys = log.where(is_json_object(text)).select(
        "topic", F.explode(F.array_distinct(F.json_object_keys(text))).alias("json_key")
    )
    counts = keys.groupBy("topic", "json_key").agg(F.count(F.lit(1)).alias("messages"))
    declared = spark.createDataFrame(
        [(topics.topic(name), k) for name in FEEDS for k in _schema_keys(name)],
        "topic string, json_key string",
    ).withColumn("in_schema", F.lit(True))
    # The declared-key list is a fixed handful of rows, so it is broadcast.
    return counts.join(F.broadcast(declared), on=["topic", "json_key"], how="left").select(
        "topic", "json_key", "messages", F.coalesce("in_schema", F.lit(False)).alias("in_schema")
    )


def message_quality(messages: DataFrame, by: dict[str, Column], delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Volume, undecodable payloads, missing event times, late rows and worst delay, for each group of messages."""
    et = event_time(F.col("value"))
    rows = messages.select(
        *[column.alias(name) for name, column in by.items()],
        decodable(F.col("value")).alias("ok"),
        et.alias("et"),
        ((F.unix_micros("timestamp") - F.unix_micros(et)) / F.lit(1e6)).alias("delay"),
    )
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("ok"), 1)).alias("undecodable"),
        F.count(F.when(F.col("ok") & F.col("et").isNull(), 1)).alias("no_event_time"),
        F.count(F.when(F.col("delay") > F.lit(float(delay_seconds)), 1)).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )


def feed_quality_hourly(
    spark: SparkSession, folder: str, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Hourly health per topic: volume, undecodable payloads, missing times, late rows, worst delay."""
    hour = F.date_trunc("hour", "timestamp")
    return message_quality(message_log(spark, folder), {"topic": F.col("topic"), "hour": hour}, delay_seconds)


def broker_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of delivery lag (broker time minus event time) per topic.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side, so a hot topic does not gather its values in one place.
    With ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    log = message_log(spark, folder)
    et = event_time(F.col("value"))
    lags = log.select("topic", ((F.unix_micros("timestamp") - F.unix_micros(et)) / F.lit(1e6)).alias("lag")).where(
        F.col("lag").isNotNull()
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "topic",
        "n",
        F.col("__q")[0].alias("p50_s"),
        F.col("__q")[1].alias("p95_s"),
        F.col("__q")[2].alias("p99_s"),
    )


# --- validation / quarantine -------------------------------------------------

QUARANTINE_DDL = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, reason string"

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _field_misfit(v, name: str, kind: str):
    """True when key ``name`` of variant ``v`` holds a non-null value that does not fit ``kind``.

    VARIANT keeps each value's JSON type: a double column needs a number, an
    int column a whole number in 32-bit range, a timestamp column ISO-8601
    text. Any value fits a string column.
    """
    fv = F.try_variant_get(v, f"$.{name}", "variant")
    present = fv.isNotNull() & ~F.is_variant_null(fv)
    vtype = F.schema_of_variant(fv)
    numeric = vtype.rlike(_NUMERIC_VARIANT)
    if kind == "double":
        fits = numeric
    elif kind == "integer":
        num = F.try_variant_get(fv, "$", "double")
        fits = numeric & (num == F.floor(num)) & num.between(-(2**31), 2**31 - 1)
    else:
        txt = F.try_variant_get(fv, "$", "string")
        fits = (vtype == F.lit("STRING")) & iso_time(txt).isNotNull()
    return F.coalesce(present & ~F.coalesce(fits, F.lit(False)), F.lit(False))


def quarantine_reasons(messages: DataFrame, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Each live-feed message with the first failing check, or null when it passes.

    The payload is parsed once (text, top-level keys, VARIANT); each typed
    field is checked once, and each topic ORs the checks of its own schema.
    """
    live = topics.live()
    rows = messages.where(F.col("topic").isin(list(live.values())))
    rows = rows.withColumn("__text", payload_text(F.col("value")))
    rows = rows.withColumn("__keys", F.when(is_json(F.col("__text")), F.json_object_keys("__text"))).withColumn("__v", F.try_parse_json("__text"))
    typed = sorted(
        {(f.name, f.dataType.typeName()) for name in live for f in FEEDS[name].schema.fields}
        - {(f.name, "string") for name in live for f in FEEDS[name].schema.fields}
    )
    rows = rows.withColumns({f"__bad_{n}_{k}": _field_misfit(F.col("__v"), n, k) for n, k in typed})
    reason = None
    for name, topic in live.items():
        fields = [(f.name, f.dataType.typeName()) for f in FEEDS[name].schema.fields]
        mismatch = F.lit(False)
        for n, k in fields:
            if k != "string":
                mismatch = mismatch | F.col(f"__bad_{n}_{k}")
        allowed = F.array(*[F.lit(k) for k in _schema_keys(name)])
        unknown = F.size(F.array_except(F.col("__keys"), allowed)) > 0
        r = (
            F.when(F.col("value").isNull(), "null_value")
            .when(F.col("__text").isNull(), "not_utf8")
            .when(F.col("__keys").isNull(), "not_json")
            .when(F.size("__keys") == 0, "empty_object")
            .when(mismatch, "type_mismatch")
            .when(unknown, "unknown_key")
        )
        cond = F.col("topic") == topic
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    out = rows.withColumn("reason", reason)
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def quarantine(messages: DataFrame, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Failing live-feed messages with their raw key and value and the first failing reason."""
    judged = quarantine_reasons(messages, topics)
    # Keep failing messages with a generator rather than a filter: a filter on
    # ``reason`` would be pushed below the projections and re-parse each
    # payload once per field check.
    hit = F.struct("topic", "partition", "offset", "key", "value", "timestamp", "reason")
    return judged.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(hit))))


def accepted_rows(messages: DataFrame, feed: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """One feed's messages that pass validation, decoded (the rows that continue downstream)."""
    judged = quarantine_reasons(feed_messages_of(messages, feed, topics), topics)
    return judged.select(F.inline(F.when(F.col("reason").isNull(), F.array(decoded_struct(F.col("value"), feed)))))


def feed_messages_of(messages: DataFrame, feed: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    return messages.where(F.col("topic") == topics.topic(feed))


def feed_quarantine(spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Quarantine failing live-feed messages (raw key and value) into their own folder; return the reasons."""
    out = job_folder(spark, "feed_quarantine", "quarantine")
    quarantine(message_log(spark, folder), topics).write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "reason")


def distinct_devices_approx(
    spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct devices per topic and UTC day (HyperLogLog++, ~1% relative error).

    One scan of the message log: the four device-carrying feeds share the
    ``deviceId`` and ``timestamp`` columns, so one decode of those two fields
    serves every topic (the same values the full feed schemas give).
    """
    wanted = [topics.topic(f) for f in ("vehicle", "gps", "traffic", "emergency")]
    log = message_log(spark, folder).where(F.col("topic").isin(wanted))
    parsed = parse_object(payload_text(F.col("value")), ddl_schema("deviceId string, timestamp timestamp"))
    rows = log.select("topic", parsed.getField("deviceId").alias("deviceId"), parsed.getField("timestamp").alias("ts"))
    rows = rows.where(F.col("deviceId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("topic", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("deviceId", rsd).alias("devices")
    )
