"""The streaming GPS-feed rules as batch jobs, for backfills and reprocessing.

Each job applies the same rule as its streaming counterpart in
``fleetlake.streaming.stateful`` to the whole decoded GPS feed at once (the
result a stream gives when it reads the feed in one micro-batch): the
weather-refresh throttle, fence entries, silence alerts and the
last-good-reading cache. Per-device order uses the bucketed scans and the
cooldown operator, so a hot device is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import FENCE_CENTRE, FENCE_RADIUS_KM, geodesic_km
from fleetlake.operators.cooldown import mark_cooldown
from fleetlake.operators.ordered import day_bucket, with_previous
from fleetlake.plans.feeds import decoded_feed
from fleetlake.plans.weather import air_quality_readings, enrich_with_readings, weather_readings
from fleetlake.session import reuse

SILENCE_SECONDS = 900


def _timed_gps(spark: SparkSession, folder: str) -> DataFrame:
    gps = decoded_feed(spark, folder, "gps")
    return gps.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())


def gps_refresh_points(spark: SparkSession, folder: str, interval_seconds: float = 600) -> DataFrame:
    """Weather-refresh points of the GPS feed: per device the first point, then each an interval after the last kept."""
    pts = _timed_gps(spark, folder).select("deviceId", "timestamp", "id", "latitude", "longitude")
    kept = mark_cooldown(pts, ["deviceId"], "timestamp", ["id"], interval_seconds, out="kept")
    return kept.where(F.col("kept")).select("deviceId", "timestamp", "id", "latitude", "longitude")


def gps_silence_alerts(spark: SparkSession, folder: str, interval_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Points not followed by another point of the device within the interval (points sharing a time count once)."""
    times = reuse(_timed_gps(spark, folder).select("deviceId", "timestamp").distinct())
    # Scanning in descending time makes the "previous" row the next point;
    # the negated day keeps the bucket non-decreasing in that order.
    nxt = with_previous(
        times, ["deviceId"], [-F.unix_micros("timestamp")], {"t": "timestamp"}, -day_bucket("timestamp"), out="next"
    )
    gap_us = F.unix_micros(F.col("next.t")) - F.unix_micros(F.col("timestamp"))
    silent = F.col("next").isNull() | (gap_us > F.lit(int(interval_seconds * 1_000_000)))
    return nxt.where(silent).select("deviceId", F.col("timestamp").alias("last_seen"))


def gps_fence_entries(
    spark: SparkSession, folder: str, centre: tuple[float, float] = FENCE_CENTRE, radius_km: float = FENCE_RADIUS_KM
) -> DataFrame:
    """Moments a device enters the fence: an inside point after an outside one, or its first point."""
    pts = _timed_gps(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = pts.withColumn("inside", geodesic_km("latitude", "longitude", centre[0], centre[1]) <= F.lit(float(radius_km)))
    pts = reuse(pts.select("deviceId", "timestamp", "id", "latitude", "longitude", "inside"))
    pts = with_previous(
        pts, ["deviceId"], [F.col("timestamp"), F.col("id")], {"inside": "inside"}, day_bucket("timestamp"), out="prev"
    )
    entry = F.col("inside") & (F.col("prev").isNull() | ~F.col("prev.inside"))
    return pts.where(entry).select("deviceId", "timestamp", "id", "latitude", "longitude")


def gps_weather_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every GPS point with its device's latest good weather and air reading at or before it."""
    pts = reuse(_timed_gps(spark, folder).select("id", "deviceId", "timestamp", "latitude", "longitude"))
    out = enrich_with_readings(
        pts, weather_readings(spark, folder), air_quality_readings(spark, folder), device="deviceId", time="timestamp"
    )
    return out.select(
        "id",
        "deviceId",
        "timestamp",
        "latitude",
        "longitude",
        "temperature",
        "weatherCondition",
        "windSpeed",
        "humidity",
        "airQualityIndex",
    )


def gps_suspensions(
    spark: SparkSession,
    folder: str,
    interval_seconds: float = 300,
    centre: tuple[float, float] = FENCE_CENTRE,
    radius_km: float = FENCE_RADIUS_KM,
) -> DataFrame:
    """Geofence firings over the whole GPS feed: inside points, at most one per device per interval."""
    pts = _timed_gps(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = pts.withColumn("distance_km", geodesic_km("latitude", "longitude", centre[0], centre[1]))
    inside = pts.where(F.col("distance_km") <= F.lit(float(radius_km)))
    inside = inside.select("deviceId", "timestamp", "id", "latitude", "longitude", "distance_km")
    kept = mark_cooldown(inside, ["deviceId"], "timestamp", ["id"], interval_seconds, out="fired")
    return kept.where(F.col("fired")).select("deviceId", "timestamp", "id", "latitude", "longitude", "distance_km")
