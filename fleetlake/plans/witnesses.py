"""Who and what recorded something near an incident while it lasted.

Incidents and records meet on equal hours and equal cells of a grid laid through
the Earth in three dimensions, so the join is an ordinary equi-join that holds at
the poles and at the date line too. A straight line is never longer than the way
over the surface, so records within the radius always share a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import earth_centred_km, geodesic_km
from fleetlake.functions.location import parse_location
from fleetlake.plans.analytics import incident_messages, incident_state
from fleetlake.plans.feeds import decoded_feed

WITNESS_RADIUS_KM = 1.0
_AXES = ("x", "y", "z")


def _row_digest(df: DataFrame) -> Column:
    """Tells rows apart without carrying long columns such as snapshots through a shuffle."""
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))


def sightings(gps: DataFrame, traffic: DataFrame) -> DataFrame:
    """GPS rows by device and camera rows by camera, with a place and a time."""
    devices = gps.select(
        F.lit("device").alias("kind"), F.col("deviceId").alias("witness"), "timestamp", "latitude", "longitude", _row_digest(gps).alias("row")
    )
    place = parse_location(F.col("location"))
    cameras = traffic.select(
        F.lit("camera").alias("kind"),
        F.col("cameraId").alias("witness"),
        "timestamp",
        place.getField("latitude").alias("latitude"),
        place.getField("longitude").alias("longitude"),
        _row_digest(traffic).alias("row"),
    )
    return devices.unionByName(cameras).dropna(subset=["witness", "timestamp", "latitude", "longitude"])


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(3600))


def witnesses(incidents: DataFrame, seen: DataFrame, radius_km: float = WITNESS_RADIUS_KM) -> DataFrame:
    """Per incident and witness, the records near its place between first report and last update."""
    cell = F.lit(2.0 * radius_km)
    reach = F.lit(1.001 * radius_km)
    places = incidents.dropna(subset=["latitude", "longitude"]).select(
        "incidentId",
        F.col("deviceId").alias("reporter"),
        "first_reported",
        "last_update",
        F.col("latitude").alias("at_latitude"),
        F.col("longitude").alias("at_longitude"),
        F.explode(F.sequence(_hour(F.col("first_reported")), _hour(F.col("last_update")))).alias("hour"),
    )
    for axis, km in zip(_AXES, earth_centred_km("at_latitude", "at_longitude")):
        places = places.withColumn(axis, F.explode(F.sequence(F.floor((km - reach) / cell), F.floor((km + reach) / cell))))
    cells = {axis: F.floor(km / cell) for axis, km in zip(_AXES, earth_centred_km("latitude", "longitude"))}
    pairs = seen.withColumns({"hour": _hour(F.col("timestamp")), **cells}).join(places, ["hour", *_AXES])
    near = pairs.where(
        F.col("timestamp").between(F.col("first_reported"), F.col("last_update"))
        & ((F.col("kind") == "camera") | F.col("reporter").isNull() | (F.col("witness") != F.col("reporter")))
    ).where(geodesic_km("latitude", "longitude", "at_latitude", "at_longitude") <= F.lit(float(radius_km)))
    once = near.select("incidentId", "kind", "witness", "timestamp", "row").distinct()
    return once.groupBy("incidentId", "kind", "witness").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def incident_witnesses(spark: SparkSession, folder: str, radius_km: float = WITNESS_RADIUS_KM) -> DataFrame:
    """Other riders and traffic cameras that recorded something near each incident while it lasted."""
    incidents = incident_state(incident_messages(spark, folder))
    seen = sightings(decoded_feed(spark, folder, "gps"), decoded_feed(spark, folder, "traffic"))
    return witnesses(incidents, seen, radius_km)
