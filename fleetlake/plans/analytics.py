"""Analytics over the decoded feeds: trips, stops, speeds, places and incidents.

Per-device ordered rules (trips, stops, harsh speed changes) use the bucketed
scans of ``fleetlake.operators.ordered`` so a hot device is spread over its
days. Aggregates are plain ``groupBy`` with map-side partial aggregation;
approximate distinct counts and percentiles use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import FENCE_CENTRE, FENCE_RADIUS_KM, latitude_band, with_fence_distance, with_geodesic_km
from fleetlake.functions.location import parse_location
from fleetlake.operators.keyed_table import merge_rows, read_merged
from fleetlake.operators.ordered import day_bucket, running_count, with_last_non_null, with_previous
from fleetlake.plans.feeds import decoded_feed, gps_points
from fleetlake.session import job_folder, reuse

TRIP_GAP_SECONDS = 300
ORDER = ("timestamp", "id")


def _gap_s(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1e6)


def trip_sessions(spark: SparkSession, folder: str, gap_seconds: float = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips per device with duration bounds, point count, geodesic distance and top speed."""
    pts = reuse(gps_points(spark, folder).select("deviceId", "timestamp", "id", "latitude", "longitude", "speed"))
    order = [F.col(c) for c in ORDER]
    bucket = day_bucket("timestamp")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    before = {
        "previous": F.col("timestamp"),
        "place": F.when(located, F.struct("timestamp", "latitude", "longitude")),
    }
    pts = with_last_non_null(pts, ["deviceId"], order, before, bucket, inclusive=False)
    starts = F.col("previous").isNull() | (_gap_s("timestamp", "previous") > F.lit(float(gap_seconds)))
    pts = with_last_non_null(pts, ["deviceId"], order, {"start_time": F.when(starts, F.col("timestamp"))}, bucket)
    # The last located point may belong to an earlier trip: no distance is ridden from there.
    place = F.when(F.col("place.timestamp") >= F.col("start_time"), F.col("place"))
    pts = with_geodesic_km(pts, place.getField("latitude"), place.getField("longitude"), "latitude", "longitude", "step_km")
    trips = pts.groupBy("deviceId", "start_time").agg(
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km"),
        F.max("speed").alias("max_speed"),
    )
    trip_no = F.row_number().over(Window.partitionBy("deviceId").orderBy("start_time"))
    return trips.select("deviceId", trip_no.alias("trip_no"), "start_time", "end_time", "points", "distance_km", "max_speed")


def stop_detection(
    spark: SparkSession,
    folder: str,
    slow_kmh: float = 1.0,
    min_seconds: float = 60.0,
    gap_seconds: float = TRIP_GAP_SECONDS,
) -> DataFrame:
    """Stops: maximal runs of consecutive slow points within a trip lasting at least ``min_seconds``."""
    pts = reuse(gps_points(spark, folder))
    order = [F.col(c) for c in ORDER]
    bucket = day_bucket("timestamp")
    slow = F.coalesce(F.col("speed") < F.lit(float(slow_kmh)), F.lit(False))
    pts = pts.withColumn("slow", slow)
    pts = with_previous(pts, ["deviceId"], order, {"t": "timestamp", "slow": "slow"}, bucket, out="prev")
    new_trip = F.col("prev").isNull() | (_gap_s("timestamp", "prev.t") > F.lit(float(gap_seconds)))
    run_start = F.col("slow") & (new_trip | ~F.col("prev.slow"))
    pts = running_count(pts, ["deviceId"], order, run_start, bucket, "run_no").where(F.col("slow"))
    runs = pts.groupBy("deviceId", "run_no").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("points"),
        F.min_by(F.struct("latitude", "longitude"), F.struct("timestamp", "id")).alias("first"),
    )
    return runs.where(_gap_s("end_time", "start_time") >= F.lit(float(min_seconds))).select(
        "deviceId", "start_time", "end_time", "points", "first.latitude", "first.longitude"
    )


def harsh_speed_events(
    spark: SparkSession, folder: str, threshold: float = 10.0, max_gap_seconds: float = 10.0
) -> DataFrame:
    """Successive GPS points whose speed changes faster than ``threshold`` km/h per second."""
    pts = reuse(gps_points(spark, folder))
    pts = with_previous(
        pts, ["deviceId"], [F.col(c) for c in ORDER], {"t": "timestamp", "speed": "speed"}, day_bucket("timestamp"), "prev"
    )
    gap = _gap_s("timestamp", "prev.t")
    rate = (F.col("speed") - F.col("prev.speed")) / gap
    ok = (gap > 0) & (gap <= F.lit(float(max_gap_seconds))) & F.col("speed").isNotNull() & F.col("prev.speed").isNotNull()
    events = pts.withColumn("rate_kmh_per_s", F.when(ok, rate)).where(F.abs("rate_kmh_per_s") > F.lit(float(threshold)))
    return events.select(
        "deviceId", "timestamp", "id", F.col("prev.speed").alias("prev_speed"), "speed", "rate_kmh_per_s"
    )


def device_daily_summary(spark: SparkSession, folder: str, radius_km: float = FENCE_RADIUS_KM) -> DataFrame:
    """Per device and UTC day: points, first/last time, average/top speed and points inside the fence."""
    pts = with_fence_distance(gps_points(spark, folder))
    inside = F.col("distance_km") <= F.lit(float(radius_km))
    return pts.groupBy("deviceId", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(inside, 1)).alias("inside_points"),
    )


def top_speed_devices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` devices with the highest top speed (ties by deviceId); the limit is the feature.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    nothing but the per-device maxima and n rows move.
    """
    gps = decoded_feed(spark, folder, "gps").where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
    top = gps.groupBy("deviceId").agg(F.max("speed").alias("max_speed"))
    best = top.orderBy(F.col("max_speed").desc(), F.col("deviceId").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("max_speed").desc(), F.col("deviceId").asc()))
    return best.select(rank.cast("int").alias("rank"), "deviceId", "max_speed")


def speed_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile speed per device (rank error at most n/accuracy)."""
    gps = decoded_feed(spark, folder, "gps").where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return gps.groupBy("deviceId").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "deviceId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def position_grid_heatmap(spark: SparkSession, folder: str, cells_per_degree: int = 200) -> DataFrame:
    """Distinct GPS points per fixed grid cell (0.005 degrees by default), with devices and mean speed."""
    gps = decoded_feed(spark, folder, "gps").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = gps.distinct()
    k = F.lit(float(cells_per_degree))
    cells = pts.select(
        F.floor(F.col("latitude") * k).cast("long").alias("cell_y"),
        F.floor(F.col("longitude") * k).cast("long").alias("cell_x"),
        "deviceId",
        "speed",
    )
    return cells.groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("deviceId").alias("devices"),
        F.avg("speed").alias("avg_speed"),
    )


def camera_sightings_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sightings and distinct devices per traffic camera (exact repeats counted once).

    Snapshots can be long base64 text; rows are de-duplicated on a digest of
    the snapshot instead of shuffling the text itself.
    """
    rows = decoded_feed(spark, folder, "traffic").where(F.col("cameraId").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select(
        "id",
        "deviceId",
        "cameraId",
        "location",
        "timestamp",
        F.unhex(F.sha2(F.col("snapshot"), 256)).alias("__snap"),
        F.length("snapshot").alias("__snap_len"),
    ).distinct()
    return rows.groupBy("cameraId", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("deviceId").alias("devices")
    )


def vehicle_gps_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of vehicle and GPS rows of a device at the same instant, with position and speed gaps."""
    veh = (
        decoded_feed(spark, folder, "vehicle")
        .where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .distinct()
    )
    veh = veh.select(
        "deviceId",
        "timestamp",
        F.col("id").alias("vehicle_id"),
        parse_location(F.col("location")).alias("vloc"),
        F.col("speed").alias("vspeed"),
    )
    gps = gps_points(spark, folder).select(
        "deviceId",
        "timestamp",
        F.col("id").alias("gps_id"),
        F.col("latitude").alias("glat"),
        F.col("longitude").alias("glon"),
        F.col("speed").alias("gspeed"),
    )
    pairs = veh.join(gps, on=["deviceId", "timestamp"], how="inner")
    pairs = with_geodesic_km(pairs, F.col("vloc.latitude"), F.col("vloc.longitude"), "glat", "glon", "km")
    return pairs.select(
        "deviceId",
        "timestamp",
        "vehicle_id",
        "gps_id",
        (F.col("km") * F.lit(1000.0)).alias("distance_m"),
        (F.col("gspeed") - F.col("vspeed")).alias("speed_diff"),
    )


def strip_whitespace(c):
    """Text without leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def device_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per vehicle from its latest message, with counts and first/last seen."""
    veh = decoded_feed(spark, folder, "vehicle").where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    latest = F.max_by(F.struct("make", "model", "year", "fuelType"), F.struct("timestamp", "id"))
    prof = veh.groupBy("deviceId").agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return prof.select(
        "deviceId",
        strip_whitespace(F.col("l.make")).alias("make"),
        F.col("l.model").alias("model"),
        F.col("l.year").alias("year"),
        F.col("l.fuelType").alias("fuelType"),
        "messages",
        "first_seen",
        "last_seen",
    )


# --- incidents ---------------------------------------------------------------


def status_rank(status):
    """Resolved beats Active when two reports of an incident share a time."""
    return F.when(status == "Resolved", 2).when(status == "Active", 1).otherwise(0)


def incident_reports(emergency_rows: DataFrame) -> DataFrame:
    """Emergency rows that report a real incident (type not empty and not 'none').

    Repeated messages stay: they share their id, so they change neither the
    latest report nor the number of distinct ids.
    """
    t = F.lower(strip_whitespace(F.col("type")))
    return emergency_rows.where(
        F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & ~F.coalesce(t.isin("", "none"), F.lit(True))
    )


def incident_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The emergency feed's reports of real incidents."""
    return incident_reports(decoded_feed(spark, folder, "emergency"))


def incident_state(messages: DataFrame) -> DataFrame:
    """Fold emergency messages into one current row per incident.

    The latest message has the greatest time; at equal times Resolved beats
    Active, then the smallest id wins. ``updates`` counts distinct ids.
    """
    order_key = F.struct(
        (-F.unix_micros("timestamp")).alias("t"), (-status_rank(F.col("status"))).alias("s"), F.col("id").alias("i")
    )
    latest = F.min_by(F.struct("type", "status", "deviceId", "location"), order_key)
    agg = messages.groupBy("incidentId").agg(
        latest.alias("l"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_update"),
        F.countDistinct("id").alias("updates"),
    )
    t = strip_whitespace(F.col("l.type"))
    loc = parse_location(F.col("l.location"))
    return agg.select(
        "incidentId",
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))).alias("type"),
        F.col("l.status").alias("status"),
        F.col("l.deviceId").alias("deviceId"),
        loc.getField("latitude").alias("latitude"),
        loc.getField("longitude").alias("longitude"),
        "first_reported",
        "last_update",
        "updates",
    )


INCIDENT_REPORT_COLUMNS = ["incidentId", "id", "timestamp", "type", "status", "deviceId", "location"]
INCIDENT_DDL = (
    "incidentId string, type string, status string, deviceId string, latitude double, longitude double, "
    "first_reported timestamp, last_update timestamp, updates bigint"
)


def merge_incidents(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Merge emergency messages into the incidents table under ``root``; return the new table.

    The table keeps the distinct messages of each incident and the current
    row derived from them. New incidents are inserted and known ones updated,
    in the buckets that the messages touch; merging the same messages again
    changes nothing, and ``updates`` stays an exact count of distinct ids.
    """
    merge_rows(messages.select(*INCIDENT_REPORT_COLUMNS), root, "incidentId", DataFrame.distinct, incident_state)
    return read_merged(spark, root, INCIDENT_DDL, "view")


def incident_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per reported incident, merged into an incidents table: latest status,
    type and place, first report and update count."""
    return merge_incidents(spark, incident_messages(spark, folder), job_folder(spark, "incident_current_state"))


def incident_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per day of first report and type, split by current status."""
    inc = incident_state(incident_messages(spark, folder))
    return inc.groupBy(F.to_date("first_reported").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("status") == "Resolved", 1)).alias("resolved"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active"),
        F.avg(F.col("updates").cast("double")).alias("avg_updates"),
    )


def emergency_near_fence(spark: SparkSession, folder: str, radius_km: float = FENCE_RADIUS_KM) -> DataFrame:
    """Incidents whose latest place lies within the fence, with the distance to its centre."""
    inc = incident_state(incident_messages(spark, folder)).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # A cheap latitude band drops incidents that cannot be inside before the exact distance.
    inc = with_fence_distance(inc.where(latitude_band("latitude", FENCE_CENTRE[0], radius_km)), centre=FENCE_CENTRE)
    return inc.where(F.col("distance_km") <= F.lit(float(radius_km))).select(
        "incidentId", "type", "status", "deviceId", F.col("last_update"), "distance_km"
    )


# --- failures ----------------------------------------------------------------

_REASON_PREFIX = r"^\d+ suspensions: "


def failure_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Firings, suspensions and devices per UTC day and reason, from the failure feed (exact repeats counted once).

    A description without a reason is counted under a null reason.
    """
    rows = decoded_feed(spark, folder, "failures").where(F.col("timestamp").isNotNull() & (F.col("num_failures") > 0)).distinct()
    text = F.col("description")
    reason = F.when(text.rlike(_REASON_PREFIX), F.regexp_replace(text, _REASON_PREFIX, ""))
    return rows.groupBy(F.to_date("timestamp").alias("day"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("firings"), F.sum("num_failures").alias("suspensions"), F.countDistinct("deviceId").alias("devices")
    )


# --- hotspots ----------------------------------------------------------------

# Metres per degree used for a local planar frame around the training ground.
METRES_PER_DEGREE_LAT = 110574.0
METRES_PER_DEGREE_LON_EQUATOR = 111320.0


def position_hotspot_clusters(spark: SparkSession, folder: str, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group distinct GPS positions into ``k`` clusters (k-means) to find where riders gather.

    Positions are projected to a local metric plane around the fence centre
    so that distances are isotropic; Spark ML's k-means|| runs distributed.
    One row per cluster: centre, points, devices, mean speed and the spread
    (mean distance of its points to the centre, in metres).
    """
    import math

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lat0 = FENCE_CENTRE[0]
    kx = METRES_PER_DEGREE_LON_EQUATOR * math.cos(math.radians(lat0))
    ky = METRES_PER_DEGREE_LAT
    pts = decoded_feed(spark, folder, "gps").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = pts.distinct().select(
        "deviceId",
        "speed",
        ((F.col("longitude") - F.lit(FENCE_CENTRE[1])) * F.lit(kx)).alias("x"),
        ((F.col("latitude") - F.lit(lat0)) * F.lit(ky)).alias("y"),
    )
    # k-means passes over the points once per iteration: compute them once.
    feats = reuse(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())], "cluster int, cx double, cy double"
    )
    assigned = model.transform(feats).select("cluster", "deviceId", "speed", "x", "y")
    joined = assigned.join(F.broadcast(centres), on="cluster")
    dist = F.sqrt((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)
    return joined.groupBy("cluster", "cx", "cy").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("deviceId").alias("devices"),
        F.avg("speed").alias("avg_speed"),
        F.avg(dist).alias("spread_m"),
    ).select(
        "cluster",
        (F.col("cy") / F.lit(ky) + F.lit(lat0)).alias("latitude"),
        (F.col("cx") / F.lit(kx) + F.lit(FENCE_CENTRE[1])).alias("longitude"),
        "points",
        "devices",
        "avg_speed",
        "spread_m",
    )
