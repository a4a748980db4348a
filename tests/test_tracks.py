"""Track jobs on small GPX documents built here (names and coordinates are made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import numpy as np
import pytest

from fleetlake.plans import tracks
from fleetlake.plans.tracks import rdp_keep
from tests.test_operators import vincenty_km

GPX_HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<gpx xmlns="http://www.topografix.com/GPX/1/1" xmlns:{p}="http://schemas.ridelog.invalid/trackext/1" '
    'xmlns:hr="http://schemas.pulsewear.invalid/hr/2" version="1.1">'
)


def pt(lat, lon, t=None, speed=None, length=None, ele=None, prefix="rl", hr=True):
    ext = ""
    if hr:
        ext += "<hr:speed>95</hr:speed>"
    if speed is not None:
        ext += f"<{prefix}:speed>{speed}</{prefix}:speed>"
    if length is not None:
        ext += f"<{prefix}:length>{length}</{prefix}:length>"
    body = ""
    if ele is not None:
        body += f"<ele>{ele}</ele>"
    if t is not None:
        body += f"<time>{t}</time>"
    if ext:
        body += f"<extensions>{ext}</extensions>"
    return f'<trkpt lat="{lat}" lon="{lon}">{body}</trkpt>'


def doc(tracks_, prefix="rl", extra=""):
    out = GPX_HEAD.format(p=prefix) + extra
    for name, segs in tracks_:
        out += "<trk>" + (f"<name> {name} </name>" if name is not None else "")
        for seg in segs:
            out += "<trkseg>" + "".join(seg) + "</trkseg>"
        out += "</trk>"
    return out + "</gpx>"


MAIN = doc(
    [
        (
            "veh-a",
            [
                [
                    pt(36.7083, -4.4652, "2026-03-02T08:00:00.00000Z", 10.5, 0.0, 30.0),
                    pt(36.7084, -4.4652, "2026-03-02T08:00:01Z", 12.0, 0.011, 31.5),
                    pt(36.7085, -4.4653, "2026-03-02T09:00:14.000+01:00", None, 0.013, 31.0),
                ],
                [],
                [pt(36.7090, -4.4660, None, 5.0, 0.07, 35.0)],
            ],
        ),
        ("veh-a", [[pt(36.7200, -4.4600, "2026-03-02T07:59:00Z", 20.0, 0.1, prefix="rl")]]),
    ],
    extra='<wpt lat="36.7" lon="-4.46"><name>Depot</name></wpt><rte><rtept lat="36.7" lon="-4.4"/></rte>',
)
OTHER_PREFIX = doc([("veh-b", [[pt(36.7, -4.46, "2026-03-02T08:00:00Z", 7.0, 0.0, prefix="ext", hr=False)]])], prefix="ext")


@pytest.fixture(scope="module")
def gpx_folder(spark):
    rows = [
        ("veh-a/main.gpx", MAIN),
        ("veh-a/main.gpx", MAIN),  # listed twice: equal rows
        ("veh-a/copy.gpx", MAIN),  # same content under another name
        ("veh-b/ext.gpx", OTHER_PREFIX),
        ("veh-c/empty.gpx", ""),
        ("veh-c/cut.gpx", MAIN[:300]),
        ("veh-c/no-points.gpx", doc([("veh-c", [[]])])),
    ]
    df = spark.createDataFrame(
        [(n, dt.datetime(2026, 3, 3), c) for n, c in rows], "file_name string, modified_at timestamp, content string"
    )
    folder = tempfile.mkdtemp(prefix="gpx-")
    df.write.parquet(os.path.join(folder, "gpx_documents.parquet"))
    return folder


def test_points_follow_document_positions_and_namespace(spark, gpx_folder):
    rows = tracks.gpx_points(spark, gpx_folder).where("file_name = 'veh-a/main.gpx'").orderBy(
        "track_idx", "segment_idx", "point_idx"
    ).collect()
    keys = [(r.track_idx, r.segment_idx, r.point_idx) for r in rows]
    assert keys == [(0, 0, 0), (0, 0, 1), (0, 0, 2), (0, 2, 0), (1, 0, 0)]
    assert rows[0].device == "veh-a" and rows[0].speed == 10.5 and rows[2].speed is None
    assert rows[2].time == dt.datetime(2026, 3, 2, 8, 0, 14)
    assert rows[3].time is None
    other = tracks.gpx_points(spark, gpx_folder).where("file_name = 'veh-b/ext.gpx'").first()
    assert other.speed == 7.0


def test_point_counts(spark, gpx_folder):
    got = {r.file_name: r.points for r in tracks.gpx_point_counts(spark, gpx_folder).collect()}
    assert got == {
        "veh-a/main.gpx": 5,
        "veh-a/copy.gpx": 5,
        "veh-b/ext.gpx": 1,
        "veh-c/empty.gpx": None,
        "veh-c/cut.gpx": None,
        "veh-c/no-points.gpx": 0,
    }


def test_sampling_gaps(spark, gpx_folder):
    rows = tracks.sampling_gaps(spark, gpx_folder).where("file_name = 'veh-a/main.gpx'").orderBy(
        "track_idx", "segment_idx", "point_idx"
    ).collect()
    assert [r.gap_s for r in rows] == [1.0, 13.0, None, None, None]
    assert [r.capped_gap_s for r in rows] == [1.0, 2.0, None, None, None]


def test_track_stats_against_brute_force(spark, gpx_folder):
    stats = {
        (r.file_name, r.track_idx): r
        for r in tracks.gpx_track_stats(spark, gpx_folder).where("file_name = 'veh-a/main.gpx'").collect()
    }
    t0 = stats[("veh-a/main.gpx", 0)]
    expected = vincenty_km(36.7083, -4.4652, 36.7084, -4.4652) + vincenty_km(36.7084, -4.4652, 36.7085, -4.4653)
    assert abs(t0.geodesic_km - expected) < 1e-9
    assert t0.points == 4 and t0.duration_s == 14.0 and t0.max_speed == 12.0
    assert abs(t0.reported_km - 0.094) < 1e-12 and abs(t0.elevation_gain_m - 1.5) < 1e-12
    assert stats[("veh-a/main.gpx", 1)].geodesic_km is None


def test_document_validation(spark, gpx_folder):
    got = {r.file_name: r for r in tracks.gpx_document_validation(spark, gpx_folder).collect()}
    main = got["veh-a/main.gpx"]
    assert (main.well_formed, main.tracks, main.segments, main.points) == (True, 2, 4, 5)
    assert (main.no_time, main.no_speed, main.backwards) == (1, 1, 1)
    assert main.same_as == "veh-a/copy.gpx" and got["veh-a/copy.gpx"].same_as == "veh-a/main.gpx"
    assert got["veh-c/empty.gpx"].well_formed is False and got["veh-c/empty.gpx"].points is None
    assert got["veh-c/cut.gpx"].well_formed is False


def _write_points(spark, rows):
    """A folder whose single GPX document holds ``rows`` of (minute, lat, lon)."""
    pts = [pt(lat, lon, (dt.datetime(2026, 3, 2, 8, 0) + dt.timedelta(minutes=m)).isoformat() + "Z", 10.0) for m, lat, lon in rows]
    content = doc([("veh-x", [pts])])
    folder = tempfile.mkdtemp(prefix="fence-")
    spark.createDataFrame([("veh-x/a.gpx", dt.datetime(2026, 3, 3), content)], "file_name string, modified_at timestamp, content string").write.parquet(
        os.path.join(folder, "gpx_documents.parquet")
    )
    return folder


IN, OUT = (36.7083, -4.4652), (36.7500, -4.4652)


def test_suspensions_fire_on_inside_points_with_cooldown(spark):
    folder = _write_points(spark, [(0, *IN), (2, *OUT), (4, *IN), (5, *OUT), (6, *IN)])
    rows = tracks.suspensions(spark, folder).orderBy("point_idx").collect()
    assert [r.fired for r in rows] == [True, False, False, False, True]
    fired = [r for r in rows if r.fired]
    assert all(1 <= r.num_failures <= 10 and r.description == f"{r.num_failures} suspensions: {r.reason}" for r in fired)
    assert all(r.num_failures == 0 and r.description is None for r in rows if not r.fired)
    assert len({r.id for r in rows}) == 5
    again = tracks.suspensions(spark, folder).orderBy("point_idx").collect()
    assert [r.id for r in again] == [r.id for r in rows]


def test_fence_visits_and_dwell(spark):
    folder = _write_points(spark, [(0, *OUT), (1, *IN), (2, *IN), (3, *OUT), (10, *IN)])
    visits = tracks.fence_visits(spark, folder).orderBy("visit_no").collect()
    assert [(v.visit_no, v.points) for v in visits] == [(1, 2), (2, 1)]
    assert visits[0].exit_time == dt.datetime(2026, 3, 2, 8, 3) and visits[1].exit_time is None
    dwell = tracks.fence_dwell_daily(spark, folder).first()
    assert (dwell.visits, dwell.dwell_s, dwell.longest_s) == (2, 60.0, 60.0)


def test_refresh_points_rule(spark):
    folder = _write_points(spark, [(m, *IN) for m in (1, 7, 11, 20, 21)])
    kept = [r.time.minute for r in tracks.refresh_points(spark, folder).orderBy("time").collect()]
    assert kept == [1, 11, 21]


def _rdp_reference(x, y, tol):
    def seg_dist(i, a, b):
        dx, dy = x[b] - x[a], y[b] - y[a]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x[i] - x[a]) * dx + (y[i] - y[a]) * dy) / l2))
        return math.hypot(x[i] - (x[a] + t * dx), y[i] - (y[a] + t * dy))

    def rec(a, b):
        if b - a < 2:
            return {a, b}
        d = [seg_dist(i, a, b) for i in range(a + 1, b)]
        m = max(range(len(d)), key=lambda k: (d[k], -k))
        if d[m] > tol:
            return rec(a, a + 1 + m) | rec(a + 1 + m, b)
        return {a, b}

    return sorted(rec(0, len(x) - 1))


def test_rdp_matches_recursive_statement():
    rnd = random.Random(2)
    for n in (1, 2, 3, 10, 200):
        x = np.cumsum([rnd.uniform(-8, 8) for _ in range(n)])
        y = np.cumsum([rnd.uniform(-8, 8) for _ in range(n)])
        assert list(np.flatnonzero(rdp_keep(x, y, 5.0))) == _rdp_reference(list(x), list(y), 5.0)


def fake_fetcher(url: str):
    """Answers made up for the test: weather always, air quality fails."""
    if "air" in url:
        return 500, '{"cod": 500, "message": "made-up failure"}'
    return 200, '{"main": {"temp": 20.5, "humidity": 40}, "weather": [{"main": "Clear"}], "wind": {"speed": 1.5}}'


def test_lookup_requests_and_fetch(spark):
    import sys

    from pyspark import cloudpickle

    from fleetlake.plans import weather

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = _write_points(spark, [(m, *IN) for m in (1, 7, 11)])
    reqs = weather.lookup_requests(spark, folder, "https://w.example/weather", "https://w.example/air")
    urls = sorted((r.kind, r.url) for r in reqs.collect())
    assert urls[0] == ("air_quality", "https://w.example/air?lat=36.7083&lon=-4.4652")
    assert urls[-1] == ("weather", "https://w.example/weather?lat=36.7083&lon=-4.4652&units=metric")
    out = os.path.join(tempfile.mkdtemp(prefix="fetch-"), "responses")
    got = weather.fetch_lookups(reqs, fake_fetcher, out).collect()
    assert len(got) == 4 and {(r.kind, r.status) for r in got} == {("weather", 200), ("air_quality", 500)}
    parsed = weather.parse_weather(spark.read.parquet(out).where("kind = 'weather'")).collect()
    assert all(r.ok and r.weatherCondition == "Clear" for r in parsed)
