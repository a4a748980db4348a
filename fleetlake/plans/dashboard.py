"""Serving jobs for the dashboard: coordinates and the time hierarchy.

The dashboard reads the landed vehicle table, replaces the JSON location by
flat coordinates and drills down by date, hour, minute and second. These are
single projections over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.location import flatten_location, pack_location
from fleetlake.functions.timefmt import with_time_hierarchy
from fleetlake.plans.feeds import decoded_feed
from fleetlake.sources.tables import vehicle_table


def dashboard_rows(vehicles: DataFrame) -> DataFrame:
    """Vehicle rows with ``location`` replaced by ``latitude`` / ``longitude``."""
    return flatten_location(vehicles)


def vehicle_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vehicle rows with coordinates unpacked and a Date/Hour/Minute/Second hierarchy."""
    return with_time_hierarchy(dashboard_rows(vehicle_table(spark, folder)))


def location_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency feed rows with the JSON location replaced by flat coordinates.

    The same step leaves a frame without ``location`` (such as GPS rows)
    unchanged.
    """
    return flatten_location(decoded_feed(spark, folder, "emergency"))


def location_pack(spark: SparkSession, folder: str) -> DataFrame:
    """GPS rows with their flat coordinates nested as the wire-form location struct."""
    gps = decoded_feed(spark, folder, "gps")
    return gps.select("id", "deviceId", "timestamp", pack_location().alias("location"))


def time_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded vehicle event times split into Date text, Hour, Minute and Second (UTC)."""
    vehicles = decoded_feed(spark, folder, "vehicle").select("id", "timestamp")
    return with_time_hierarchy(vehicles)


def table_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the landed vehicle table (the limit is the feature)."""
    return vehicle_table(spark, folder).limit(n)
