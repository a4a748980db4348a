"""The landed vehicle table for analysts: a clean copy, and totals for every dashboard level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.location import parse_location
from fleetlake.functions.timefmt import with_time_hierarchy
from fleetlake.plans.analytics import strip_whitespace
from fleetlake.session import job_folder, reuse
from fleetlake.sources.tables import vehicle_table

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
#: Plain ``latitude,longitude`` text.
COORDINATE_TEXT = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"

TIME_LEVELS = ["Date", "Hour", "Minute", "Second"]


def _coordinate(text: Column, name: str, position: int) -> Column:
    plain = F.when(text.rlike(COORDINATE_TEXT), F.regexp_extract(text, COORDINATE_TEXT, position).try_cast("double"))
    return F.coalesce(parse_location(text).getField(name), plain).alias(name)


def common_spellings(makes: DataFrame) -> DataFrame:
    """Per make (``make`` in lower case) its most frequent spelling; ties go to the smallest text."""
    counts = makes.where(F.col("make").isNotNull()).groupBy("make").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("make").alias("make_key")).agg(
        F.min_by("make", F.struct((-F.col("n")).alias("n"), F.col("make"))).alias("spelling")
    )


def curate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Distinct vehicle rows with flat coordinates and one spelling per make; all-null rows go."""
    trimmed = strip_whitespace(F.col("make"))
    rows = vehicles.na.drop("all").distinct().withColumn("make", F.when(trimmed != "", trimmed))
    rows = reuse(rows)
    # Makes are few as a rule, but nothing bounds them: Spark broadcasts the spellings only if they prove small.
    named = rows.withColumn("make_key", F.lower("make")).join(common_spellings(rows), "make_key", "left")
    return named.select(
        "id",
        "deviceId",
        "timestamp",
        _coordinate(F.col("location"), "latitude", 1),
        _coordinate(F.col("location"), "longitude", 2),
        "speed",
        "direction",
        F.col("spelling").alias("make"),
        "model",
        "year",
        "fuelType",
    )


def vehicle_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Write a clean copy of the landed vehicle table and return it; the landed table stays as it is."""
    out = job_folder(spark, "vehicle_curated")
    curate_vehicles(vehicle_table(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def dashboard_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, devices and speeds of the landed vehicle table at every level of the time hierarchy.

    Repeated rows count once. Rows are first summed per device and group, which
    makes counting devices a plain count and keeps every mean a mean over rows.
    """
    speed = F.when(~F.isnan("speed"), F.col("speed"))
    rows = with_time_hierarchy(vehicle_table(spark, folder).where(F.col("timestamp").isNotNull()).distinct())
    per_second = rows.groupBy("deviceId", *TIME_LEVELS).agg(
        F.count(F.lit(1)).alias("messages"), F.count(speed).alias("speeds"), F.sum(speed).alias("total"), F.max(speed).alias("top")
    )
    sums = [F.sum("messages").alias("messages"), F.sum("speeds").alias("speeds"), F.sum("total").alias("total"), F.max("top").alias("top")]
    levels = [["deviceId", *TIME_LEVELS[:n]] for n in range(len(TIME_LEVELS) + 1)]
    per_device = per_second.groupingSets(levels, "deviceId", *TIME_LEVELS).agg(*sums)
    groups = per_device.groupBy(*TIME_LEVELS).agg(F.count("deviceId").alias("devices"), *sums)
    level = F.lit("all")
    for name in TIME_LEVELS:
        level = F.when(F.col(name).isNotNull(), name).otherwise(level)
    return groups.select(
        level.alias("level"),
        *TIME_LEVELS,
        "messages",
        "devices",
        (F.col("total") / F.col("speeds")).alias("avg_speed"),
        F.col("top").alias("max_speed"),
    )
