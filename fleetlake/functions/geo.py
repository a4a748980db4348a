"""Geodesic distance on the WGS-84 ellipsoid.

Distances use Vincenty's inverse formula (T. Vincenty, "Direct and inverse
solutions of geodesics on the ellipsoid with application of nested
equations", Survey Review 23(176), 1975). A sphere is not accurate enough to
judge points near a 1 km fence edge, so the ellipsoid is required.

The formula iterates on the auxiliary longitude until it converges. It runs
as an Arrow-batched pandas UDF over numpy arrays: each batch iterates until
every pair has converged (to 1e-12 rad), so the result is exact to well below
a millimetre at any distance. A pure column-expression version was measured
and rejected: unrolled into projections it is as fast, but whenever the
optimizer inlines the steps (pushing a filter on the distance through them)
the expression grows exponentially; as a higher-order fold it runs
interpreted at about 170 microseconds per row. Coincident points give 0;
equatorial lines are guarded against the 0/0 of the textbook formula; nearly
antipodal pairs do not converge (a property of the method) and return the
last iterate.
"""

from __future__ import annotations

from typing import Union

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# The training ground's fence: centre (latitude, longitude) and radius in km.
FENCE_CENTRE = (36.70828195217619, -4.465170324163806)
FENCE_RADIUS_KM = 1.0

MAX_ITERATIONS = 200
TOLERANCE_RAD = 1e-12

ColumnLike = Union[Column, str, float, int]


def _col(value: ColumnLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def vincenty_km_arrays(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vectorised Vincenty inverse distance in km (NaN where any input is NaN)."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype=float) for x in (lat1, lon1, lat2, lon2))
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    big_l = np.radians(lon2 - lon1)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_ITERATIONS):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            nxt = big_l + (1 - c) * f * sa * (sigma + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
            delta = np.abs(nxt - lam)
            lam = nxt
            if not np.any(delta > TOLERANCE_RAD):
                break
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(ss, cs)
        sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
        c2a = 1 - sa * sa
        c2m = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        ds = big_b * ss * (
            c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m))
        )
        return b * big_a * (sigma - ds) / 1000.0


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_km_arrays(lat1, lon1, lat2, lon2), index=lat1.index)


def geodesic_km(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike) -> Column:
    """WGS-84 geodesic distance in km between two points in degrees; null if any input is null."""
    return _geodesic_udf(_col(lat1).cast("double"), _col(lon1).cast("double"), _col(lat2).cast("double"), _col(lon2).cast("double"))


def with_geodesic_km(
    df: DataFrame,
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    out: str,
) -> DataFrame:
    """Append ``out``: the WGS-84 geodesic distance in km between two points."""
    return df.withColumn(out, geodesic_km(lat1, lon1, lat2, lon2))


def with_fence_distance(
    df: DataFrame,
    lat: ColumnLike = "latitude",
    lon: ColumnLike = "longitude",
    out: str = "distance_km",
    centre: tuple[float, float] = FENCE_CENTRE,
) -> DataFrame:
    """Append the geodesic distance in km from each row's point to ``centre``."""
    return with_geodesic_km(df, lat, lon, centre[0], centre[1], out)


def earth_centred_km(lat: ColumnLike, lon: ColumnLike) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the ellipsoid, from the Earth's centre."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    squeeze = (1 - WGS84_F) ** 2
    normal = F.lit(WGS84_A / 1000.0) / F.sqrt(F.lit(1.0) - F.lit(1 - squeeze) * F.sin(phi) * F.sin(phi))
    return normal * F.cos(phi) * F.cos(lam), normal * F.cos(phi) * F.sin(lam), normal * F.lit(squeeze) * F.sin(phi)


def latitude_band(lat: ColumnLike, centre_lat: float, radius_km: float) -> Column:
    """A cheap, conservative pre-filter: latitudes that can lie within ``radius_km``.

    One degree of latitude is at least 110.57 km on WGS-84, so points outside
    this band are certainly farther than the radius. The band is a simple range
    predicate that the Parquet reader can push down.
    """
    span = radius_km / 110.5 + 1e-9
    c = _col(lat)
    return c.between(centre_lat - span, centre_lat + span)
