"""Geodesic analytics against brute-force pandas statements over the decoded GPS feed.

Vincenty's formula subtracts nearly equal numbers on short lines, so two
correct implementations agree to about nine digits on steps of a few metres
(nanometres); distances are compared with a relative tolerance of 1e-6.
"""

from __future__ import annotations

import json

import pandas as pd
import pytest

from fleetlake.functions.geo import FENCE_CENTRE
from fleetlake.plans import analytics
from fleetlake.plans.feeds import decoded_feed
from tests.conftest import assert_rows_close, sample
from tests.test_operators import vincenty_km


def _gps(spark, folder):
    pdf = decoded_feed(spark, folder, "gps").toPandas()
    pdf = pdf[pdf["deviceId"].notna() & pdf["timestamp"].notna()]
    return pdf.drop_duplicates().reset_index(drop=True)


def _num(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_trip_sessions(spark, folder_name):
    pdf = _gps(spark, sample(folder_name))
    expected = []
    for dev, g in pdf.groupby("deviceId"):
        g = g.sort_values(["timestamp", "id"], na_position="first")
        trips, cur, prev_t = [], None, None
        for rec in g.itertuples():
            if prev_t is None or (rec.timestamp - prev_t).total_seconds() > 300:
                cur = []
                trips.append(cur)
            cur.append(rec)
            prev_t = rec.timestamp
        for n, trip in enumerate(trips, start=1):
            located = [r for r in trip if not pd.isna(r.latitude) and not pd.isna(r.longitude)]
            dist = sum(vincenty_km(a.latitude, a.longitude, b.latitude, b.longitude) for a, b in zip(located, located[1:]))
            speeds = [r.speed for r in trip if not pd.isna(r.speed)]
            expected.append(
                (dev, n, trip[0].timestamp.to_pydatetime(), trip[-1].timestamp.to_pydatetime(), len(trip), dist, max(speeds) if speeds else None)
            )
    actual = [tuple(r) for r in analytics.trip_sessions(spark, sample(folder_name)).collect()]
    assert_rows_close(actual, expected, 2, "trip_sessions", rel=1e-6)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_device_daily_summary(spark, folder_name):
    pdf = _gps(spark, sample(folder_name))
    pdf["day"] = pdf["timestamp"].dt.date
    expected = []
    for (dev, day), g in pdf.groupby(["deviceId", "day"]):
        inside = sum(
            1
            for r in g.itertuples()
            if not pd.isna(r.latitude) and not pd.isna(r.longitude) and vincenty_km(r.latitude, r.longitude, *FENCE_CENTRE) <= 1.0
        )
        sp = g["speed"].dropna()
        expected.append(
            (dev, day, len(g), g["timestamp"].min().to_pydatetime(), g["timestamp"].max().to_pydatetime(),
             _num(sp.mean()) if len(sp) else None, _num(sp.max()) if len(sp) else None, inside)
        )
    actual = [tuple(r) for r in analytics.device_daily_summary(spark, sample(folder_name)).collect()]
    assert_rows_close(actual, expected, 2, "device_daily_summary", rel=1e-6)


def test_vehicle_gps_consistency(spark):
    folder = sample("sf0.001")
    gps = _gps(spark, folder)
    veh = decoded_feed(spark, folder, "vehicle").toPandas()
    veh = veh[veh["deviceId"].notna() & veh["timestamp"].notna()].drop_duplicates()
    loc = veh["location"].map(lambda s: json.loads(s) if isinstance(s, str) and s.startswith("{") else {})
    veh = veh.assign(vlat=loc.map(lambda d: d.get("latitude")), vlon=loc.map(lambda d: d.get("longitude")))
    pairs = veh.merge(gps, on=["deviceId", "timestamp"], suffixes=("_v", "_g"))
    expected = []
    for r in pairs.itertuples():
        ok = all(isinstance(x, float) and not pd.isna(x) for x in (r.vlat, r.vlon, r.latitude, r.longitude))
        d = vincenty_km(r.vlat, r.vlon, r.latitude, r.longitude) * 1000 if ok else None
        sd = None if pd.isna(r.speed_g) or pd.isna(r.speed_v) else r.speed_g - r.speed_v
        expected.append((r.deviceId, r.timestamp.to_pydatetime(), r.id_v, r.id_g, d, sd))
    actual = [tuple(r) for r in analytics.vehicle_gps_consistency(spark, folder).collect()]
    assert_rows_close(actual, expected, 4, "vehicle_gps_consistency", rel=1e-6)
