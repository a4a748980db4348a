"""Operators on small hand-built inputs, against brute-force statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import FENCE_CENTRE, geodesic_km
from fleetlake.functions.location import flatten_location
from fleetlake.operators.cooldown import cooldown_reference, mark_cooldown
from fleetlake.operators.decode import decode_values
from fleetlake.operators.ordered import day_bucket, running_count, with_last_non_null, with_previous
from fleetlake.plans.weather import enrich_with_readings

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def vincenty_km(lat1, lon1, lat2, lon2, tol=1e-13, max_iter=200):
    """Textbook Vincenty inverse with iteration to convergence (reference)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(max_iter):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.sqrt((math.cos(u2) * sl) ** 2 + (math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl) ** 2)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sigma = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a != 0 else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sigma + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < tol:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    aa = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    bb = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m) - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * aa * (sigma - ds) / 1000.0


# --- geodesic ------------------------------------------------------------------


def test_geodesic_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 1.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert round(got[1], 3) == 110.574
    assert round(got[2], 3) == 111.319
    assert got[3] is None


def test_geodesic_matches_converged_reference(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(300):
        lat = FENCE_CENTRE[0] + rnd.uniform(-0.05, 0.05)
        lon = FENCE_CENTRE[1] + rnd.uniform(-0.05, 0.05)
        rows.append((lat, lon))
    rows += [(51.5074, -0.1278), (52.4862, -1.8904), (-33.9, 151.2)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = df.select("lat", "lon", geodesic_km("lat", "lon", FENCE_CENTRE[0], FENCE_CENTRE[1]).alias("d")).collect()
    for lat, lon, d in got:
        assert abs(d - vincenty_km(lat, lon, *FENCE_CENTRE)) < 1e-9


def test_geodesic_in_a_pushed_down_filter(spark):
    df = spark.createDataFrame([(36.70828, -4.46517), (36.75, -4.46517)], "lat double, lon double")
    near = df.withColumn("d", geodesic_km("lat", "lon", FENCE_CENTRE[0], FENCE_CENTRE[1])).where(F.col("d") <= 1.0)
    assert near.count() == 1


# --- cooldown ------------------------------------------------------------------


def _cool(spark, rows, minutes):
    df = spark.createDataFrame(rows, "device string, t timestamp, id string")
    out = mark_cooldown(df, ["device"], "t", ["id"], minutes * 60).where("kept")
    return sorted((r.device, r.t, r.id) for r in out.collect())


def test_cooldown_keeps_relative_to_last_kept(spark):
    rows = [("d", T0 + dt.timedelta(minutes=m), f"r{m}") for m in (1, 7, 11, 20, 21)]
    kept = _cool(spark, rows, 10)
    assert [r[2] for r in kept] == ["r1", "r11", "r21"]


def test_cooldown_interval_boundary_to_the_microsecond(spark):
    short = [("a", T0, "x"), ("a", T0 + dt.timedelta(minutes=10) - dt.timedelta(microseconds=1), "y")]
    exact = [("b", T0, "x"), ("b", T0 + dt.timedelta(minutes=10), "y")]
    kept = _cool(spark, short + exact, 10)
    assert [(r[0], r[2]) for r in kept] == [("a", "x"), ("b", "x"), ("b", "y")]


def test_cooldown_devices_independent_and_ties_take_lowest_id(spark):
    rows = [("a", T0, "z"), ("a", T0, "m"), ("b", T0 + dt.timedelta(minutes=3), "q"), ("a", T0 + dt.timedelta(minutes=5), "n")]
    kept = _cool(spark, rows, 5)
    assert [(r[0], r[2]) for r in kept] == [("a", "m"), ("a", "n"), ("b", "q")]


def test_cooldown_matches_rule_on_random_rows(spark):
    rnd = random.Random(11)
    rows = []
    for dev in ("a", "b", "c"):
        t = T0
        for i in range(400):
            # Bursts and pauses, crossing midnight, with repeated times.
            t += dt.timedelta(seconds=rnd.choice([0, 1, 30, 90, 200, 700, 4000]))
            rows.append((dev, t, f"{i:04d}"))
    df = spark.createDataFrame(rows, "device string, t timestamp, id string").repartition(5)
    got = {(r.device, r.id): r.kept for r in mark_cooldown(df, ["device"], "t", ["id"], 600).collect()}
    for dev in ("a", "b", "c"):
        mine = sorted((t, i) for d, t, i in rows if d == dev)
        ref = cooldown_reference([int(t.timestamp() * 1e6) for t, _ in mine], 600_000_000)
        assert [got[(dev, i)] for _, i in mine] == ref


# --- ordered scans -------------------------------------------------------------


def _random_series(n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for dev in ("a", "b", None):
        t = T0
        for i in range(n // 3):
            t += dt.timedelta(seconds=rnd.choice([5, 600, 20000, 90000]))
            rows.append((dev, t, i, rnd.choice([None, 1.0, 2.0])))
    return rows


def test_bucketed_scans_match_pandas(spark):
    rows = _random_series()
    df = spark.createDataFrame(rows, "device string, t timestamp, i int, v double")
    order = [F.col("t"), F.col("i")]
    out = with_previous(df, ["device"], order, {"pi": "i"}, day_bucket("t"), "prev")
    out = running_count(out, ["device"], order, F.col("v").isNotNull(), day_bucket("t"), "n")
    out = with_last_non_null(out, ["device"], order, {"lv": F.when(F.col("v").isNotNull(), F.struct("i"))}, day_bucket("t"))
    got = {(r.device, r.i): (None if r.prev is None else r.prev.pi, r.n, None if r.lv is None else r.lv.i) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["device", "t", "i", "v"])
    for dev, g in pdf.groupby(pdf["device"].fillna("<null>"), sort=False):
        g = g.sort_values(["t", "i"])
        prev, count, last = None, 0, None
        for rec in g.itertuples():
            if not pd.isna(rec.v):
                count += 1
                last_now = rec.i
            else:
                last_now = last
            device = None if dev == "<null>" else dev
            assert got[(device, rec.i)] == (prev, count, last_now)
            prev, last = rec.i, last_now


# --- decode and locations ------------------------------------------------------

VEHICLE = "vehicle"


def _decode(spark, payloads, feed=VEHICLE):
    df = spark.createDataFrame([(None if p is None else p.encode("utf-8"),) for p in payloads], "value binary")
    return [r.asDict() for r in decode_values(df, feed).collect()]


def test_undecodable_values_give_all_null_rows(spark):
    rows = _decode(spark, ["not json", "{}", None, '[{"id": "x"}]', '{"id": "a", "speed": 1', "42"])
    assert len(rows) == 6
    assert all(all(v is None for v in r.values()) for r in rows)


def test_invalid_utf8_gives_all_null_row(spark):
    df = spark.createDataFrame([(b'{"id": "\xff\xfe"}',)], "value binary")
    assert all(v is None for v in decode_values(df, VEHICLE).first())


def test_misfit_field_nulls_only_itself(spark):
    (row,) = _decode(
        spark,
        ['{"id": "a", "year": "2019", "speed": "n/a", "make": " Astera ", "DeviceId": "x", '
         '"timestamp": "2026-03-02T10:00:00+01:00", "extra": 1}'],
    )
    assert row["id"] == "a" and row["year"] is None and row["speed"] is None
    assert row["make"] == " Astera " and row["deviceId"] is None
    assert row["timestamp"] == dt.datetime(2026, 3, 2, 9, 0)


def test_failure_feed_reads_the_other_device_spelling(spark):
    (row,) = _decode(spark, ['{"id": "f", "deviceID": "veh-1", "num_failures": 3, "timestamp": "2026-03-02T10:00:00"}'], "failures")
    assert row["deviceId"] == "veh-1" and row["num_failures"] == 3


def test_flatten_location_rules(spark):
    df = spark.createDataFrame(
        [("a", '{"latitude":36.7,"longitude":-4.4}'), ("b", None), ("c", "36.7,-4.4"), ("d", '{"latitude":"36.7"}')],
        "id string, location string",
    )
    got = {r.id: (r.latitude, r.longitude) for r in flatten_location(df).collect()}
    assert got == {"a": (36.7, -4.4), "b": (None, None), "c": (None, None), "d": (None, None)}
    no_loc = spark.createDataFrame([("x", 1.0)], "id string, latitude double")
    assert flatten_location(no_loc) is no_loc


# --- as-of enrichment ----------------------------------------------------------


def test_enrichment_keeps_last_good_half_of_each_lookup(spark):
    points = spark.createDataFrame(
        [("d", T0 + dt.timedelta(minutes=m), m) for m in (0, 5, 10, 15, 20, 25)] + [("d", T0 + dt.timedelta(days=3), 99)],
        "device string, time timestamp, n int",
    )
    weather = spark.createDataFrame(
        [
            ("d", T0, True, 20.0, "Clear", 1.0, 50),
            ("d", T0 + dt.timedelta(minutes=10), False, None, None, None, None),
            ("d", T0 + dt.timedelta(minutes=20), True, 22.0, "Rain", 2.0, 60),
        ],
        "deviceId string, timestamp timestamp, ok boolean, temperature double, weatherCondition string, windSpeed double, humidity int",
    )
    air = spark.createDataFrame(
        [
            ("d", T0, False, None),
            ("d", T0 + dt.timedelta(minutes=10), True, 3),
            ("d", T0 + dt.timedelta(minutes=20), False, None),
        ],
        "deviceId string, timestamp timestamp, ok boolean, airQualityIndex int",
    )
    got = {r.n: (r.weatherCondition, r.airQualityIndex) for r in enrich_with_readings(points, weather, air).collect()}
    assert got == {10: ("Clear", 3), 15: ("Clear", 3), 20: ("Rain", 3), 25: ("Rain", 3), 99: ("Rain", 3)}


@pytest.mark.parametrize("inclusive", [True, False])
def test_last_non_null_inclusive_flag(spark, inclusive):
    df = spark.createDataFrame([("k", T0, 1), ("k", T0 + dt.timedelta(seconds=1), 2)], "k string, t timestamp, v int")
    out = with_last_non_null(df, ["k"], [F.col("t")], {"x": F.struct("v")}, day_bucket("t"), inclusive=inclusive)
    got = sorted((r.v, None if r.x is None else r.x.v) for r in out.collect())
    assert got == ([(1, 1), (2, 2)] if inclusive else [(1, None), (2, 1)])


def test_truncated_failure_payload_stays_all_null(spark):
    rows = _decode(spark, ['{"id": "f", "deviceID": "veh-1", "incidentId": "x", "type": "Te'], "failures")
    assert all(v is None for v in rows[0].values())


def test_quarantine_reasons_in_order(spark):
    from fleetlake.plans.feeds import quarantine

    # Made-up payloads, one per failure reason, plus two that pass.
    cases = {
        1: None,
        2: b'{"id": "\xff"}',
        3: b"not json",
        4: b"[1, 2]",
        5: b"{}",
        6: b'{"id": "a", "year": "2019", "extra": 1}',
        7: b'{"id": "a", "timestamp": 1700000000}',
        8: b'{"id": "a", "deviceID": "veh-1"}',
        9: b'{"id": "a", "year": 2019.0, "speed": 3, "timestamp": "2026-03-02T10:00:00+01:00"}',
        10: b' {"id": "a", "location": {"latitude": 1}} ',
    }
    rows = [(b"k", v, "vehicle_data", 0, o, T0, 0) for o, v in cases.items()]
    rows.append((b"w", b'{"temperature": 20, "id": "veh-1", "timestamp": "2026-03-02T10:00:00+00:00"}', "weather_data", 0, 11, T0, 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = {r.offset: r.reason for r in quarantine(df).collect()}
    assert got == {
        1: "null_value",
        2: "not_utf8",
        3: "not_json",
        4: "not_json",
        5: "empty_object",
        6: "type_mismatch",
        7: "type_mismatch",
        8: "unknown_key",
    }


@pytest.mark.parametrize("chunk_minutes", [20, 45, 1440])
def test_cooldown_exact_when_a_device_never_pauses(spark, chunk_minutes):
    rnd = random.Random(chunk_minutes)
    rows, t = [], T0
    for i in range(3000):
        # Dense, irregular sampling that never pauses for a whole interval.
        t += dt.timedelta(seconds=rnd.choice([0, 1, 2, 7, 45, 130, 299]))
        rows.append(("hot", t, f"{i:05d}"))
    df = spark.createDataFrame(rows, "device string, t timestamp, id string")
    out = mark_cooldown(df, ["device"], "t", ["id"], 300, chunk_seconds=chunk_minutes * 60)
    got = {r.id: r.kept for r in out.collect()}
    ordered = sorted((tt, i) for _, tt, i in rows)
    ref = cooldown_reference([int(tt.timestamp() * 1e6) for tt, _ in ordered], 300_000_000)
    assert [got[i] for _, i in ordered] == ref


def test_cooldown_keeps_exactly_one_of_exact_copies(spark):
    rows = [("d", T0, "x")] * 50 + [("d", T0 + dt.timedelta(minutes=1), "y")] * 5 + [("d", T0 + dt.timedelta(minutes=11), "z")] * 7
    df = spark.createDataFrame(rows, "device string, t timestamp, id string").repartition(4)
    got = mark_cooldown(df, ["device"], "t", ["id"], 600).collect()
    assert len(got) == 62
    assert sorted(r.id for r in got if r.kept) == ["x", "z"]


def test_cooldown_of_runs_that_end_just_after_a_chunk_border(spark):
    # minutes; the last kept row before the border is at 1433, so nothing after it is due
    minutes = [*range(0, 1434), 1440, 1441, 1442]
    start = dt.datetime(2026, 3, 2)
    for last in (1440, 1442):
        rows = [("a", start + dt.timedelta(minutes=m), i) for i, m in enumerate(m for m in minutes if m <= last)]
        rows += [("b", start + dt.timedelta(minutes=m + 3), i) for i, m in enumerate(minutes)]
        df = spark.createDataFrame(rows, "device string, t timestamp, id long")
        for chunk in (1800, 86_400):
            out = mark_cooldown(df, ["device"], "t", ["id"], 600, chunk_seconds=chunk).collect()
            for device in ("a", "b"):
                mine = sorted((r.t, r.kept) for r in out if r.device == device)
                micros = [int((t - start).total_seconds() * 1e6) for t, _ in mine]
                assert [k for _, k in mine] == cooldown_reference(micros, 600_000_000)


# Text that is not one JSON object, and values that are not times, made up for the test.
@pytest.mark.parametrize("text", ['{"id":"a"} tail', '{"id":"a"}{"id":"b"}', "{'id':'a'}", '{"id":"a","speed":NaN}', "[1]", "5", "", '{"id":"a"'])
def test_decode_gives_nulls_for_text_that_is_not_an_object(spark, text):
    row = spark.createDataFrame([(text.encode(),)], "value binary")
    assert set(decode_values(row, "gps").first()) == {None}


@pytest.mark.parametrize("time", ['1700000000', '"2026"', '"2026-03-02"', '"10:30:00"', '"2026-02-30T00:00:00"'])
def test_decode_nulls_only_the_time_that_is_not_iso(spark, time):
    text = f'{{"id":"a","speed":"NaN","latitude":1.5,"timestamp":{time}}}'
    got = decode_values(spark.createDataFrame([(text.encode(),)], "value binary"), "gps").first()
    assert (got.id, got.speed, got.latitude, got.timestamp) == ("a", None, 1.5, None)
