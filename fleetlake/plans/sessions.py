"""One report row per training session: the ride, the time on the ground, suspensions and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.tracks import POINT_KEY, points_with_flags, suspension_records, with_fence
from fleetlake.plans.weather import air_quality_readings, enrich_with_readings, weather_readings
from fleetlake.session import reuse
from fleetlake.sources.tables import gpx_documents

SESSION = ["session", "device"]


def upload_sessions(documents: DataFrame) -> DataFrame:
    """Each file's session: the smallest name among the files with the same content."""
    files = documents.select("file_name", F.sha2("content", 256).alias("digest")).distinct()
    names = files.groupBy("digest").agg(F.min("file_name").alias("session"))
    return files.join(names, "digest").select("file_name", "session")


def _session_weather(points: DataFrame, weather: DataFrame, air: DataFrame) -> DataFrame:
    timed = points.where(F.col("time").isNotNull()).select("session", "device", "time")
    by_condition = enrich_with_readings(timed, weather, air).groupBy(*SESSION, "weatherCondition").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("degrees"), F.max("airQualityIndex").alias("aqi")
    )
    return by_condition.groupBy(*SESSION).agg(
        (F.sum("degrees") / F.sum("n")).alias("avg_temperature"),
        F.min_by("weatherCondition", F.struct((-F.col("n")).alias("n"), "weatherCondition")).alias("main_condition"),
        F.max("aqi").alias("worst_air_quality"),
    )


def training_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, speed, points on the training ground, suspensions and weather per session and device.

    Files with the same content are one session. Its figures come from the file
    it is named after, but a suspension counts whichever copy it was raised in.
    """
    points = with_fence(points_with_flags(spark, folder).where(F.col("device").isNotNull()))
    points = points.join(upload_sessions(gpx_documents(spark, folder)), "file_name")
    points = reuse(points.select("session", *POINT_KEY, "device", "time", "latitude", "longitude", "speed", "length", "inside"))
    ridden = points.where(F.col("file_name") == F.col("session"))
    rides = ridden.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.sum("length").alias("distance_km"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(F.col("inside"), 1)).alias("inside_points"),
    )
    located = points.dropna(subset=["latitude", "longitude"]).drop("session")
    fired = suspension_records(located).where(F.col("fired")).select("file_name", "device")
    raised = fired.join(upload_sessions(gpx_documents(spark, folder)), "file_name").groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("suspensions")
    )
    weather = _session_weather(ridden, weather_readings(spark, folder), air_quality_readings(spark, folder))
    return rides.join(raised, SESSION, "left").join(weather, SESSION, "left").select(
        F.col("session").alias("file_name"),
        "device",
        "points",
        "start_time",
        "end_time",
        "distance_km",
        "max_speed",
        "inside_points",
        F.coalesce("suspensions", F.lit(0)).alias("suspensions"),
        "avg_temperature",
        "main_condition",
        "worst_air_quality",
    )
