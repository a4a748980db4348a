"""Site attendance against measuring every pair; sites and points are made up for the test."""

import datetime as dt
import random

from fleetlake.functions.geo import vincenty_km_arrays
from fleetlake.plans.sites import site_attendance

GPS = "id string, deviceId string, timestamp timestamp, latitude double, longitude double"


def _rows_out(frame):
    """Rows that each step of the plan of ``frame`` gave, by its place there."""
    frame.collect()
    steps, found = [frame._jdf.queryExecution().executedPlan()], {}
    while steps:
        step = steps.pop()
        if step.metrics().contains("numOutputRows"):
            found[len(found)] = step.metrics().apply("numOutputRows").value()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        steps += [step.children().apply(k) for k in range(step.children().size())]
    return found


def _near(rng, lat, lon, km):
    return max(-90.0, min(90.0, lat + rng.gauss(0, km / 111))), (lon + rng.gauss(0, km / 40) + 180) % 360 - 180


def test_equals_measuring_every_pair(spark):
    rng = random.Random(4)
    centres = [(36.7, -4.46), (0.0, 180.0), (-17.0, -179.99), (89.9, 20.0), (-90.0, 0.0)]
    sites, rows = [], []
    for k in range(150):
        lat, lon = centres[k % 5]
        sites.append((k, *_near(rng, lat, lon, 5), 50 / (1 + rng.randrange(1000) if k % 3 else 1)))
        for _ in range(8):
            day = dt.datetime(2026, 3, 2) + dt.timedelta(hours=rng.randrange(48))
            rows.append((str(len(rows)), f"d{k % 7}", day, *_near(rng, sites[-1][1], sites[-1][2], rng.choice([0.05, 1, 30]))))
    sites += [(900, None, 1.0, 5.0), (901, 36.7, -4.46, None), (902, 36.7, -4.46, 0.0)]
    rows += rows[:50] + [("x", "d1", day, 36.7, -4.46), ("y", None, day, 36.7, -4.46), ("z", "d1", None, 36.7, -4.46), ("v", "d1", day, None, 1.0), ("w", "d1", day, 91.0, 1.0)]

    expected = {}
    for _, device, time, lat, lon in set(rows):
        if device and time and lat is not None and abs(lat) <= 90:
            for site, site_lat, site_lon, radius in sites:
                if site_lat is None or radius is None:
                    continue
                km = float(vincenty_km_arrays([lat], [lon], [site_lat], [site_lon])[0])
                if km <= radius:
                    expected.setdefault((site, device, time.date()), []).append((time, km))
    table = spark.createDataFrame(sites, "site_id long, latitude double, longitude double, radius_km double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in site_attendance(spark.createDataFrame(rows, GPS), table).collect()}
    assert found.keys() == expected.keys() and len(found) > 300 and any(k[0] == 902 for k in found)
    for key, (points, first, last, nearest) in found.items():
        times, distances = zip(*expected[key])
        assert (points, first, last) == (len(times), min(times), max(times)) and abs(nearest - min(distances)) < 1e-9
    assert site_attendance(spark.createDataFrame(rows, GPS), table.limit(0)).count() == 0


def test_pairs_of_points_and_sites_never_become_rows(spark, monkeypatch):
    """A ride that lies at many sites leaves a block as one row for each site, also where small blocks split its day."""
    start = dt.datetime(2026, 3, 2, 9)
    rows = [(str(k), f"d{k % 3}", start + dt.timedelta(seconds=k), 36.7 + k / 1e6, -4.46) for k in range(900)]
    centres = [(k, 36.7, -4.46, 5.0 + k) for k in range(40)]
    gps, table = spark.createDataFrame(rows, GPS), spark.createDataFrame(centres, "site_id long, latitude double, longitude double, radius_km double")
    whole = site_attendance(gps, table)
    largest = max(v for v in _rows_out(whole).values())
    assert largest < 18_000 and whole.count() == 120 and {r.points for r in whole.collect()} == {300}  # 36,000 pairs
    monkeypatch.setattr("fleetlake.plans.sites.BLOCK_POINTS", 70)
    monkeypatch.setattr("fleetlake.plans.sites.BLOCK_SITES", 7)
    assert sorted(site_attendance(gps, table).collect()) == sorted(whole.collect())
    twice = {r.site_id: r.points for r in site_attendance(gps, table.union(table)).collect()}
    assert len(twice) == 40 and set(twice.values()) == {600}
