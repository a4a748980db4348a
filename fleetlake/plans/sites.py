"""Which devices were at which training site, for any number of sites of any size.

Points and sites both grow with a fleet, and with them the pairs of a site and
a point that is there. So pairs never become rows: blocks of points meet blocks
of sites, and only the totals of a site, device and day leave a block.

Sites differ a thousandfold in radius, so no single grid suits them all. Each
site is filed in the one cell that holds its centre, in the grid whose cells are
at least four times as wide as its radius, and a point is looked up in each grid
in the cells whose sites can reach it. The cells are laid through the Earth in
three dimensions, so this holds at the poles and across the 180th meridian. The
straight line to the centre tells for nearly all pairs whether the way over the
surface is longer than the radius; the exact distance is computed for the others
and for the nearest point.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.geo import WGS84_A, WGS84_B, earth_centred_km, vincenty_km_arrays
from fleetlake.session import reuse

#: Sites smaller than this share one grid.
LEAST_REACH_KM = 0.01
#: About how many points and sites meet in one task's step.
BLOCK_POINTS, BLOCK_SITES = 16_384, 4_096
#: Pairs measured at once.
TILE = 1 << 21
#: The surface is nowhere more curved than a circle of this radius.
CURVE_KM = WGS84_B**2 / WGS84_A / 1000
_AXES = ("x", "y", "z")
_DAY = ("deviceId", "day")


def _cell(level: Column, *places: Column) -> Column:
    """A number for a cell of a grid. Should two cells share one, their points and sites are merely compared as well."""
    return F.xxhash64(level, *places)


def _filed(sites: DataFrame) -> DataFrame:
    """Each site with its ``level`` (cells are ``4 ** level`` km wide), the ``cell`` of its centre and its place in space."""
    reach = F.greatest(F.col("radius_km") * 1.000001, F.lit(LEAST_REACH_KM))
    placed = sites.select("site_id", "latitude", "longitude", F.col("radius_km").cast("double").alias("radius_km"))
    placed = placed.where("radius_km >= 0 and latitude between -90 and 90 and longitude is not null")
    placed = placed.withColumn("level", F.ceil(F.log2(4 * reach) / 2).cast("int"))
    placed = placed.withColumns(dict(zip(_AXES, earth_centred_km("latitude", "longitude"))))
    size = F.pow(F.lit(4.0), F.col("level"))
    return placed.withColumn("cell", _cell(F.col("level"), *(F.floor(F.col(a) / size) for a in _AXES)))


def _looked_up(points: DataFrame, levels: list[int]) -> DataFrame:
    """Each point once for every ``cell`` whose sites can reach it: those at most a quarter of a cell away."""
    placed = points.withColumns(dict(zip(_AXES, earth_centred_km("latitude", "longitude"))))
    placed = placed.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    size = F.pow(F.lit(4.0), F.col("level"))
    ends = [[F.floor(F.col(a) / size + shift) for shift in (-0.25, 0.25)] for a in _AXES]
    cells = F.array_distinct(F.array(*(_cell(F.col("level"), *places) for places in product(*ends))))
    return placed.withColumn("cell", F.explode(cells)).drop("level")


def _share(count: str, size: int) -> Column:
    return F.ceil(F.col(count) / size).cast("int")


def _farthest2(least2: np.ndarray, slack: float) -> np.ndarray:
    """Squared straight line up to which a point may be nearer over the surface than one at ``least2``."""
    line = np.sqrt(np.maximum(least2, 0) + slack)
    return (2 * CURVE_KM * np.arcsin(np.minimum(line / (2 * CURVE_KM), 1))) ** 2 + slack


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _attendance(points: pa.Table, sites: pa.Table, names: list[str]) -> pa.Table:
    """Totals of each site, device and day of a block of points and a block of sites."""
    points = points.sort_by([(c, "ascending") for c in (*_DAY, "timestamp")])
    numbers = lambda table, *columns: [table[c].to_numpy() for c in columns]
    starts = _runs(points["deviceId"].combine_chunks().dictionary_encode().indices.to_numpy(), *numbers(points, "day"))
    lengths = np.diff(starts, append=len(points))
    device_day = np.repeat(np.arange(len(starts)), lengths)
    lat, lon, site_lat, site_lon, radius = *numbers(points, "latitude", "longitude"), *numbers(sites, "latitude", "longitude", "radius_km")

    at, centre = np.stack(numbers(points, *_AXES), 1), np.stack(numbers(sites, *_AXES), 1)
    middle = centre.mean(0)
    at, centre = at - middle, centre - middle
    at2, centre2 = (at**2).sum(1), (centre**2).sum(1)
    slack = 1e-12 * (1 + max(at2.max(), centre2.max()))  # more than rounding can change a squared distance
    surely = np.where(radius < CURVE_KM, (2 * CURVE_KM * np.sin(np.minimum(radius / (2 * CURVE_KM), 1))) ** 2, 0) - slack
    perhaps = radius**2 + slack
    at = np.column_stack([at, at2, np.ones(len(at))]).T
    centre = np.column_stack([-2 * centre, np.ones(len(centre)), centre2])

    found = []
    step = max(1, TILE // len(points))
    for low in range(0, len(sites), step):
        line2 = centre[low : low + step] @ at
        most = perhaps[low : low + step, None]
        least = np.minimum.reduceat(line2, starts, 1)
        whole = np.maximum.reduceat(line2, starts, 1) <= surely[low : low + step, None]
        # A device's day wholly at the site needs only the points that may be the nearest; of others, each is judged.
        limit = np.where(whole, np.minimum(_farthest2(least, slack), most), np.where(least <= most, most, -1))
        site, point = np.divmod(np.flatnonzero(line2 <= np.repeat(limit, lengths, 1)), len(points))
        line2, all_day, site = line2[site, point], whole[site, device_day[point]], site + low
        measure = lambda rows: vincenty_km_arrays(lat[point[rows]], lon[point[rows]], site_lat[site[rows]], site_lon[site[rows]])
        there = line2 <= surely[site]
        unsure = np.flatnonzero(~there)
        there[unsure] = measure(unsure) <= radius[site[unsure]]
        site, point, line2, all_day = site[there], point[there], line2[there], all_day[there]
        if not len(site):
            continue
        run = _runs(site, device_day[point])
        count = np.diff(run, append=len(site))
        near = np.flatnonzero(line2 <= np.repeat(_farthest2(np.minimum.reduceat(line2, run), slack), count))
        nearest = np.minimum.reduceat(measure(near), np.searchsorted(near, run))
        first, last, day, all_day = point[run], point[run + count - 1], device_day[point[run]], all_day[run]
        first, count = np.where(all_day, starts[day], first), np.where(all_day, lengths[day], count)
        found.append((site[run], first, np.where(all_day, starts[day] + count - 1, last), count, nearest))
    site, first, last, count, nearest = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 4 + (np.zeros(0),)
    of_day = points.select([*_DAY, "timestamp"]).take(first)
    columns = [sites["site_id"].take(site), *of_day.columns[:2], pa.array(count), of_day["timestamp"], points["timestamp"].take(last), pa.array(nearest)]
    return pa.table(columns, names)


def site_attendance(gps: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, device and UTC day: GPS points there, the first and last time, and the smallest distance in km.

    ``sites`` has ``site_id``, ``latitude``, ``longitude`` and ``radius_km``. Repeated GPS rows count once. Rows
    without a device or time, and places outside the range of coordinates, are left out; sites without a centre
    or radius have no points.
    """
    points = reuse(
        gps.distinct().dropna(subset=["deviceId", "timestamp"]).where("abs(latitude) <= 90 and abs(longitude) <= 180")
        .select("deviceId", F.to_date("timestamp").alias("day"), "timestamp", "latitude", "longitude")
    )
    filed = _filed(sites)
    levels = [r.level for r in filed.select("level").distinct().collect()]  # one for each fourfold radius
    looked_up = _looked_up(points, levels)

    # A cell's points and sites are dealt into blocks, all points of a device and day into the same one.
    blocks = looked_up.groupBy("cell").agg(F.count(F.lit(1)).alias("points")).join(filed.groupBy("cell").agg(F.count(F.lit(1)).alias("sites")), "cell")
    blocks = reuse(blocks.select("cell", _share("points", BLOCK_POINTS).alias("point_blocks"), _share("sites", BLOCK_SITES).alias("site_blocks")))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    dealt = lambda count, *columns: F.pmod(F.xxhash64(*columns), F.col(count)).cast("int")
    # Points of a device and day too many for a block are dealt by their time as well; their totals are added up.
    large = points.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("in_day")).where(F.col("in_day") > BLOCK_POINTS)
    repeated = filed.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    split = not large.isEmpty()
    spread = _DAY
    if split:
        looked_up = looked_up.join(large, [*_DAY], "left")
        spread = (*_DAY, F.when(F.col("in_day").isNotNull(), F.col("timestamp")))
    met_points = looked_up.join(blocks, "cell").withColumn("point_block", dealt("point_blocks", *spread)).withColumn("site_block", every("site_blocks"))
    met_sites = filed.join(blocks, "cell").withColumn("site_block", dealt("site_blocks", "site_id")).withColumn("point_block", every("point_blocks"))

    key = ["cell", "point_block", "site_block"]
    out = T.StructType([
        T.StructField("site_id", sites.schema["site_id"].dataType), *(points.schema[c] for c in _DAY), T.StructField("points", T.LongType()),
        T.StructField("first_time", T.TimestampType()), T.StructField("last_time", T.TimestampType()), T.StructField("nearest_km", T.DoubleType()),
    ])
    names = out.fieldNames()

    def meet(points: pa.Table, sites: pa.Table) -> pa.Table:
        if len(points) and len(sites):
            return _attendance(points, sites, names)
        return pa.table([pa.array([], t) for t in (sites.schema.field("site_id").type, pa.string(), pa.date32(), pa.int64(), *[points.schema.field("timestamp").type] * 2, pa.float64())], names)

    met_points = met_points.select(*key, *_DAY, "timestamp", "latitude", "longitude", *_AXES)
    met_sites = met_sites.select(*key, "site_id", "latitude", "longitude", "radius_km", *_AXES)
    met = met_points.groupBy(*key).cogroup(met_sites.groupBy(*key)).applyInArrow(meet, out)
    if not split and repeated.isEmpty():
        return met
    return met.groupBy("site_id", *_DAY).agg(
        F.sum("points").alias("points"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.min("nearest_km").alias("nearest_km")
    )
