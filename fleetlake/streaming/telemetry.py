"""The live view of a training session: what all feeds say about a device at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.decode import decoded_struct
from fleetlake.schemas import DEFAULT_TOPICS, TopicRegistry
from fleetlake.streaming.ingest import WATERMARK

# What each feed adds to the view. Weather messages name their device in ``id``.
VIEW_FIELDS = {
    "gps": "deviceId string, timestamp timestamp, latitude double, longitude double, speed double, direction string",
    "vehicle": "deviceId string, timestamp timestamp, make string, model string, fuelType string",
    "traffic": "deviceId string, timestamp timestamp, cameraId string",
    "weather": "id string, timestamp timestamp, temperature double, weatherCondition string, airQualityIndex int",
    "emergency": "deviceId string, timestamp timestamp, incidentId string, type string, status string",
}


def live_telemetry(messages: DataFrame, topics: TopicRegistry = DEFAULT_TOPICS, watermark: str = WATERMARK) -> DataFrame:
    """One row per device and event time that any live feed reports.

    Of several messages of a feed for the same moment, the first by partition and
    offset counts. As a stream, a row is emitted once the watermark passes its
    time, which bounds the state; messages that are later than that are dropped.
    """
    names = {topics.topic(feed): feed for feed in VIEW_FIELDS}
    parsed = messages.where(F.col("topic").isin(list(names))).select(
        F.struct("partition", "offset").alias("position"),
        *[F.when(F.col("topic") == topic, decoded_struct(F.col("value"), ddl=VIEW_FIELDS[feed])).alias(feed) for topic, feed in names.items()],
    )
    device = F.coalesce(*[F.col(feed).getField("id" if feed == "weather" else "deviceId") for feed in VIEW_FIELDS])
    time = F.coalesce(*[F.col(feed).getField("timestamp") for feed in VIEW_FIELDS])
    # A generator instead of a filter, which would be pushed below the parsing and repeat it.
    known = F.when(device.isNotNull() & time.isNotNull(), F.array(F.struct(device.alias("deviceId"), time.alias("timestamp"))))
    rows = parsed.select("position", *VIEW_FIELDS, F.inline(known)).withWatermark("timestamp", watermark)
    first = [F.min_by(feed, F.when(F.col(feed).isNotNull(), F.col("position"))).alias(feed) for feed in VIEW_FIELDS]
    return rows.groupBy("deviceId", "timestamp").agg(*first).select(
        "deviceId",
        "timestamp",
        "gps.latitude",
        "gps.longitude",
        "gps.speed",
        "gps.direction",
        "vehicle.make",
        "vehicle.model",
        "vehicle.fuelType",
        "traffic.cameraId",
        "weather.temperature",
        "weather.weatherCondition",
        "weather.airQualityIndex",
        "emergency.incidentId",
        F.col("emergency.type").alias("incident_type"),
        "emergency.status",
    )
