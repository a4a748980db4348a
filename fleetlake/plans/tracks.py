"""Jobs over the uploaded GPX corpus: points, gaps, stats, fence, cooldowns.

The corpus is parsed once per job into point rows (``fleetlake.sources.gpx``);
per-file work (gaps, stats, validation, simplification) is partitioned by
file and bounded by the largest file; per-device work (visits, refresh
points, suspensions) uses the bucketed ordered scans and the cooldown
operator, which stay parallel for a hot device.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.encode import stable_uuid
from fleetlake.functions.geo import FENCE_CENTRE, FENCE_RADIUS_KM, geodesic_km
from fleetlake.functions.json_text import iso_time
from fleetlake.functions.timefmt import seconds_between
from fleetlake.operators.cooldown import mark_cooldown
from fleetlake.operators.ordered import day_bucket, running_count, with_previous
from fleetlake.sources.gpx import POINT_COLUMNS, document_structure, track_points
from fleetlake.session import reuse
from fleetlake.sources.tables import gpx_documents

POINT_KEY = ["file_name", "track_idx", "segment_idx", "point_idx"]
# Per-device order of track points: time, then document position.
DEVICE_TIEBREAK = ["file_name", "track_idx", "segment_idx", "point_idx"]

REFRESH_INTERVAL_SECONDS = 600
SUSPENSION_INTERVAL_SECONDS = 300
MAX_PACING_GAP_SECONDS = 2.0

# Reasons a test-drive suspension is raised, in the producer's order.
SUSPENSION_REASONS = [
    "Failure to stop",
    "Yield sign ignored",
    "Amber light not respected",
    "Pedestrian crossing not respected",
    "Wrong way taken",
]
SUSPENSION_TYPE = "Test Drive Suspension"


def points_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Track points of every distinct uploaded file, typed, with ``has_speed``."""
    return track_points(gpx_documents(spark, folder))


def gpx_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per track point of every distinct well-formed file, in document positions."""
    return points_with_flags(spark, folder).select(*POINT_COLUMNS)


def gpx_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Track points per distinct file; 0 for a file without points, null for empty or broken XML."""
    docs = document_structure(gpx_documents(spark, folder))
    return docs.select("file_name", F.col("points").cast("long").alias("points"))


def _file_order():
    return Window.partitionBy("file_name").orderBy("track_idx", "segment_idx", "point_idx")


def sampling_gaps(spark: SparkSession, folder: str, cap_seconds: float = MAX_PACING_GAP_SECONDS) -> DataFrame:
    """Seconds from each point to the next one of its file, and that gap capped for replay pacing."""
    pts = gpx_points(spark, folder)
    nxt = F.lead("time").over(_file_order())
    gaps = pts.withColumn("gap_s", seconds_between(nxt, F.col("time")))
    return gaps.select(
        *POINT_KEY,
        "gap_s",
        F.when(F.col("gap_s").isNotNull(), F.least(F.col("gap_s"), F.lit(float(cap_seconds)))).alias("capped_gap_s"),
    )


def gpx_track_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: points, time span, reported and geodesic distance, top speed, elevation gain."""
    pts = gpx_points(spark, folder)
    seg = Window.partitionBy("file_name", "track_idx", "segment_idx").orderBy("point_idx")
    pts = pts.withColumns(
        {
            "__plat": F.lag("latitude").over(seg),
            "__plon": F.lag("longitude").over(seg),
            "__pele": F.lag("elevation").over(seg),
            "__first": F.row_number().over(seg) == 1,
        }
    )
    pair = ~F.col("__first")
    step = F.when(pair, geodesic_km("__plat", "__plon", "latitude", "longitude"))
    rise = F.when(pair, F.col("elevation") - F.col("__pele"))
    stats = pts.groupBy("file_name", "track_idx").agg(
        F.first("device", ignorenulls=True).alias("device"),
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.sum("length").alias("reported_km"),
        F.sum(step).alias("geodesic_km"),
        F.max("speed").alias("max_speed"),
        F.coalesce(F.sum(F.when(rise > 0, rise)), F.lit(0.0)).alias("elevation_gain_m"),
    )
    return stats.select(
        "file_name",
        "track_idx",
        "device",
        "points",
        "start_time",
        "end_time",
        seconds_between(F.col("end_time"), F.col("start_time")).alias("duration_s"),
        "reported_km",
        "geodesic_km",
        "max_speed",
        "elevation_gain_m",
    )


def with_fence(
    points: DataFrame, centre: tuple[float, float] = FENCE_CENTRE, radius_km: float = FENCE_RADIUS_KM
) -> DataFrame:
    """Append the WGS-84 distance to the fence centre and ``inside``."""
    points = points.withColumn("distance_km", geodesic_km("latitude", "longitude", centre[0], centre[1]))
    return points.withColumn("inside", F.col("distance_km") <= F.lit(float(radius_km)))


def fence_points(
    spark: SparkSession,
    folder: str,
    centre: tuple[float, float] = FENCE_CENTRE,
    radius_km: float = FENCE_RADIUS_KM,
) -> DataFrame:
    """Track points with coordinates, their WGS-84 distance to the fence centre and ``inside``."""
    pts = points_with_flags(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return with_fence(pts, centre, radius_km)


def geofence_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each track point to the training-ground centre and whether it is inside the fence."""
    return fence_points(spark, folder).select(*POINT_KEY, "device", "time", "distance_km", "inside")


def _device_points(df: DataFrame) -> DataFrame:
    return df.where(F.col("device").isNotNull() & F.col("time").isNotNull())


def _first_per_device_time(df: DataFrame) -> DataFrame:
    """Keep the first point (by document position) of each (device, time).

    An aggregate rather than a window: copies of a file collapse map-side, so
    a point uploaded under many names never gathers in one task.
    """
    others = [c for c in df.columns if c not in ("device", "time")]
    first = F.min_by(F.struct(*others), F.struct(*DEVICE_TIEBREAK))
    return df.groupBy("device", "time").agg(first.alias("__p")).select("device", "time", *[F.col(f"__p.{c}").alias(c) for c in others]).select(*df.columns)


def fence_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits: maximal runs of in-fence points per device, with entry, last inside and exit times."""
    pts = reuse(_first_per_device_time(_device_points(fence_points(spark, folder))))
    order = [F.col("time"), *[F.col(c) for c in DEVICE_TIEBREAK]]
    bucket = day_bucket("time")
    pts = with_previous(pts, ["device"], order, {"inside": "inside"}, bucket, out="prev")
    enters = F.col("inside") & (F.col("prev").isNull() | ~F.col("prev.inside"))
    pts = running_count(pts, ["device"], order, enters, bucket, "visit_no")
    inside = pts.where(F.col("inside")).groupBy("device", "visit_no").agg(
        F.min("time").alias("enter_time"),
        F.max("time").alias("last_inside_time"),
        F.count(F.lit(1)).alias("points"),
    )
    exits = pts.where(~F.col("inside") & F.col("prev.inside")).select(
        "device", "visit_no", F.col("time").alias("exit_time")
    )
    return inside.join(exits, on=["device", "visit_no"], how="left").select(
        "device",
        F.col("visit_no").cast("int").alias("visit_no"),
        "enter_time",
        "last_inside_time",
        "exit_time",
        "points",
    )


def fence_dwell_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily time inside the fence per device, counted on each visit's entry day."""
    visits = fence_visits(spark, folder)
    dwell = seconds_between(F.col("last_inside_time"), F.col("enter_time"))
    return visits.groupBy("device", F.to_date("enter_time").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(dwell).alias("dwell_s"), F.max(dwell).alias("longest_s")
    )


def refresh_points(
    spark: SparkSession, folder: str, interval_seconds: float = REFRESH_INTERVAL_SECONDS
) -> DataFrame:
    """Points where a device refreshes its weather: the first, then each at least an interval after the last kept."""
    pts = _device_points(gpx_points(spark, folder))
    kept = mark_cooldown(pts, ["device"], "time", DEVICE_TIEBREAK, interval_seconds, out="kept")
    return kept.where(F.col("kept")).select(
        "device", "time", "file_name", "track_idx", "segment_idx", "point_idx", "latitude", "longitude"
    )


def suspension_records(fenced: DataFrame, interval_seconds: float = SUSPENSION_INTERVAL_SECONDS) -> DataFrame:
    """Suspension records for fence-checked points: one row per point.

    A point fires when inside and at least ``interval_seconds`` after the
    device's last firing (or when none fired yet); outside points neither
    fire nor move the clock, so the cooldown runs over inside points only.
    The failure count and reason are derived from the point's identity, so
    reruns and task retries give the same records, and so are the ids.
    """
    pts = reuse(_device_points(fenced))
    inside = mark_cooldown(pts.where(F.col("inside")), ["device"], "time", DEVICE_TIEBREAK, interval_seconds, "fired")
    outside = pts.where(~F.col("inside")).withColumn("fired", F.lit(False))
    rows = inside.unionByName(outside)
    key = [F.col(c) for c in POINT_KEY]
    h = F.xxhash64(*key)
    count = (F.pmod(h, F.lit(10)) + 1).cast("int")
    reasons = F.array(*[F.lit(r) for r in SUSPENSION_REASONS])
    reason = F.element_at(reasons, (F.pmod(F.xxhash64(F.lit("reason"), *key), F.lit(len(SUSPENSION_REASONS))) + 1).cast("int"))
    fired = F.col("fired")
    return rows.select(
        *POINT_KEY,
        "device",
        "time",
        "latitude",
        "longitude",
        "inside",
        "fired",
        F.when(fired, count).otherwise(F.lit(0)).alias("num_failures"),
        F.when(fired, reason).alias("reason"),
        F.when(fired, F.format_string("%d suspensions: %s", count, reason)).alias("description"),
        F.lit(SUSPENSION_TYPE).alias("type"),
        stable_uuid(*key, salt="suspension").alias("id"),
        stable_uuid(*key, salt="incident").alias("incidentId"),
    )


SUSPENSION_COLUMNS = [
    *POINT_KEY,
    "device",
    "time",
    "fired",
    "num_failures",
    "reason",
    "description",
    "type",
    "id",
    "incidentId",
]


def suspensions(spark: SparkSession, folder: str, interval_seconds: float = SUSPENSION_INTERVAL_SECONDS) -> DataFrame:
    """Test-drive suspension records for every fence-checked point, firing at most once per device per interval."""
    return suspension_records(fence_points(spark, folder), interval_seconds).select(*SUSPENSION_COLUMNS)


def suspension_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day: points, points inside the fence and suspensions raised."""
    recs = suspension_records(fence_points(spark, folder))
    return recs.groupBy("device", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("inside"), 1)).alias("inside_points"),
        F.count(F.when(F.col("fired"), 1)).alias("firings"),
    )


# --- simplification ----------------------------------------------------------

SIMPLIFY_DDL = (
    "file_name string, track_idx int, segment_idx int, point_idx int, latitude double, longitude double, time timestamp"
)


def rdp_keep(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Ramer-Douglas-Peucker over planar points: mask of points kept within ``tolerance``.

    Iterative (an explicit stack), so long segments cannot overflow recursion.
    The farthest point from the chord (earliest on ties) is kept when its
    distance exceeds the tolerance; distance is to the nearest point of the
    chord segment.
    """
    n = len(x)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        px, py = x[a + 1 : b], y[a + 1 : b]
        dx, dy = x[b] - x[a], y[b] - y[a]
        seg2 = dx * dx + dy * dy
        if seg2 == 0:
            d = np.hypot(px - x[a], py - y[a])
        else:
            t = np.clip(((px - x[a]) * dx + (py - y[a]) * dy) / seg2, 0.0, 1.0)
            d = np.hypot(px - (x[a] + t * dx), py - (y[a] + t * dy))
        i = int(np.argmax(d))
        if d[i] > tolerance:
            m = a + 1 + i
            keep[m] = True
            stack.append((m, b))
            stack.append((a, m))
    return keep


def _simplify_group(tolerance_m: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_idx", kind="stable")
        lat = pdf["latitude"].to_numpy(dtype=float)
        lon = pdf["longitude"].to_numpy(dtype=float)
        lat0, lon0 = lat[0], lon[0]
        x = (lon - lon0) * 111320.0 * np.cos(np.radians(lat0))
        y = (lat - lat0) * 110574.0
        return pdf[rdp_keep(x, y, tolerance_m)]

    return run


def track_simplify(spark: SparkSession, folder: str, tolerance_m: float = 5.0) -> DataFrame:
    """Thin each segment to the points that keep its shape within ``tolerance_m`` metres.

    Each segment is one group (bounded by the size of one uploaded file).
    """
    pts = gpx_points(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = pts.select("file_name", "track_idx", "segment_idx", "point_idx", "latitude", "longitude", "time")
    return pts.groupBy("file_name", "track_idx", "segment_idx").applyInPandas(_simplify_group(tolerance_m), SIMPLIFY_DDL)


# --- validation --------------------------------------------------------------


def gpx_document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct file: well-formedness, structure counts, missing times or speeds,
    backward times and the smallest other file name with identical content."""
    docs = gpx_documents(spark, folder)
    structure = document_structure(docs).withColumn("at", F.transform("times", iso_time))
    structure = structure.withColumn("timed", F.filter("at", lambda t: t.isNotNull()))
    backwards = F.filter("timed", lambda t, i: t < F.get("timed", i - 1))
    # Byte-identical content: group file names by a content digest. The two
    # smallest names of a group are enough to name "the smallest other one".
    digests = docs.select("file_name", F.sha2(F.col("content"), 256).alias("__h")).distinct()
    first = digests.groupBy("__h").agg(F.min("file_name").alias("__m1"))
    with_first = digests.join(first, on="__h")
    second = with_first.where(F.col("file_name") != F.col("__m1")).groupBy("__h").agg(F.min("file_name").alias("__m2"))
    same = with_first.join(second, on="__h", how="left").select(
        "file_name",
        F.when(F.col("file_name") == F.col("__m1"), F.col("__m2")).otherwise(F.col("__m1")).alias("same_as"),
    )
    wf = F.col("well_formed")
    out = structure.join(same, on="file_name", how="left")
    return out.select(
        "file_name",
        "well_formed",
        F.when(wf, F.col("tracks")).alias("tracks"),
        F.when(wf, F.col("segments")).alias("segments"),
        F.when(wf, F.col("points")).alias("points"),
        F.when(wf, F.size("at") - F.size("timed")).alias("no_time"),
        F.when(wf, F.col("no_speed")).alias("no_speed"),
        F.when(wf, F.size(backwards)).alias("backwards"),
        "same_as",
    )
