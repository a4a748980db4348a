"""Session reports, witnesses, replayed lookups and gated landing on small inputs built here.

Device ids, coordinates, messages and responses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

from fleetlake.functions.geo import vincenty_km_arrays
from fleetlake.plans import sessions, weather
from fleetlake.plans.witnesses import witnesses
from fleetlake.schemas import MESSAGE_LOG_DDL
from fleetlake.streaming.gate import gate_report, land_behind_gate
from fleetlake.streaming.sources import log_source
from tests.test_tracks import doc, pt

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
RESPONSE_COLUMNS = "deviceId string, timestamp timestamp, latitude double, longitude double, status int, body string"


def minute(n: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


def test_witnesses_equal_brute_force(spark):
    rng = random.Random(5)
    # Around the training ground, on the date line and at the pole.
    centres = [(36.7083, -4.4652), (10.0, 179.9999), (89.999, 40.0)]

    def place():
        lat, lon = rng.choice(centres)
        lon += rng.uniform(-0.015, 0.015) * (1000 if lat > 80 else 1)
        return lat + rng.uniform(-0.001 if lat > 80 else -0.012, 0.0009 if lat > 80 else 0.012), (lon + 180) % 360 - 180

    incidents = []
    for i in range(12):
        start = rng.uniform(0, 200)
        incidents.append((f"i{i}", rng.choice(["a", "b", None]), minute(start), minute(start + rng.choice([0, 5, 150])), *place()))
    incidents.append(("nowhere", "a", minute(0), minute(500), None, None))
    seen = []
    for i in range(1500):
        kind = rng.choice(["device", "camera"])
        seen.append((kind, rng.choice("abcd"), minute(rng.uniform(0, 300)), *place(), str(i).encode()))
    seen += seen[:50]  # repeats count once
    expected = {}
    for incident, reporter, first, last, lat, lon in incidents:
        for kind, witness, at, la, lo, row in set(seen):
            if lat is None or not first <= at <= last or (kind == "device" and witness == reporter):
                continue
            if vincenty_km_arrays([la], [lo], [lat], [lon])[0] <= 1.0:
                expected.setdefault((incident, kind, witness), []).append(at)
    got = witnesses(
        spark.createDataFrame(incidents, "incidentId string, deviceId string, first_reported timestamp, last_update timestamp, latitude double, longitude double"),
        spark.createDataFrame(seen, "kind string, witness string, timestamp timestamp, latitude double, longitude double, row binary"),
    ).collect()
    assert len(expected) > 10
    assert {(r.incidentId, r.kind, r.witness): (r.records, r.first_seen, r.last_seen) for r in got} == {
        k: (len(v), min(v), max(v)) for k, v in expected.items()
    }


def _weather_body(degrees, condition):
    return json.dumps({"main": {"temp": degrees, "humidity": 40}, "weather": [{"main": condition}], "wind": {"speed": 1.5}})


def test_session_report_counts_a_repeated_upload_once(spark):
    folder = tempfile.mkdtemp(prefix="sessions-")

    def at(n):
        return minute(n).isoformat() + "Z"

    ride = doc([("veh-a", [[
        pt(36.7083, -4.4652, at(0), 10.0, 0.5), pt(36.7083, -4.4652, at(1), 30.0, 0.25),
        pt(36.7083, -4.4652, at(6), None, None), pt(36.9, -4.4652, at(7), 20.0, 1.0), pt(36.9, -4.4652),
    ]])])
    dry = doc([("veh-b", [[pt(36.9, -4.4652)]])])
    files = [("b.gpx", T0, ride), ("a.gpx", T0, ride), ("a.gpx", T0, ride), ("c.gpx", T0, dry), ("broken.gpx", T0, ride[:200])]
    spark.createDataFrame(files, "file_name string, modified_at timestamp, content string").write.parquet(os.path.join(folder, "gpx_documents.parquet"))
    sky = [("veh-a", minute(0), 0.0, 0.0, 200, _weather_body(10.0, "Rain")), ("veh-a", minute(5), 0.0, 0.0, 200, _weather_body(20.0, "Clear"))]
    spark.createDataFrame(sky, RESPONSE_COLUMNS).write.parquet(os.path.join(folder, "weather_responses.parquet"))
    air = [("veh-a", minute(0), 0.0, 0.0, 200, '{"list": [{"main": {"aqi": 4}}]}')]
    spark.createDataFrame(air, RESPONSE_COLUMNS).write.parquet(os.path.join(folder, "air_responses.parquet"))
    got = sorted(tuple(r) for r in sessions.training_session_report(spark, folder).collect())
    assert got == [
        # fires at minutes 0 and 6; two points under rain, two under a clear sky, so the smaller text wins
        ("a.gpx", "veh-a", 5, minute(0), minute(7), 1.75, 30.0, 3, 2, 15.0, "Clear", 4),
        ("c.gpx", "veh-b", 1, None, None, None, None, 0, 0, None, None, None),
    ]


def test_replayed_lookups_take_the_latest_answer_even_if_it_is_an_error(spark):
    sky = [("d", minute(0), 0.0, 0.0, 200, " {as sent} "), ("d", minute(10), 0.0, 0.0, 503, None), ("e", minute(0), 0.0, 0.0, 200, "other")]
    air = [("d", minute(5), 0.0, 0.0, 200, "air")]
    fetcher = weather.replay_fetcher(spark.createDataFrame(sky, RESPONSE_COLUMNS), spark.createDataFrame(air, RESPONSE_COLUMNS))
    asked = [("d", minute(m), kind, "https://w.example/") for m in (-1, 0, 9, 10, 60 * 24 * 40) for kind in ("weather", "air_quality")]
    requests = spark.createDataFrame(asked, "device string, time timestamp, kind string, url string")
    out = os.path.join(tempfile.mkdtemp(prefix="replay-"), "responses")
    got = {(r.kind, r.timestamp): (r.status, r.body) for r in weather.store_lookups(requests, fetcher, out).collect()}
    old = minute(60 * 24 * 40)
    assert got == {
        ("weather", minute(-1)): (None, None), ("weather", minute(0)): (200, " {as sent} "), ("weather", minute(9)): (200, " {as sent} "),
        ("weather", minute(10)): (503, None), ("weather", old): (503, None),
        ("air_quality", minute(-1)): (None, None), ("air_quality", minute(0)): (None, None), ("air_quality", minute(9)): (200, "air"),
        ("air_quality", minute(10)): (200, "air"), ("air_quality", old): (200, "air"),
    }


def test_gate_splits_messages_and_resumes(spark):
    log = tempfile.mkdtemp(prefix="gate-log-")
    root = tempfile.mkdtemp(prefix="gate-")

    def add(part, values):
        rows = [(b"k", v, "gps_data", 0, part * 100 + i, T0, 0) for i, v in enumerate(values)]
        spark.createDataFrame(rows, MESSAGE_LOG_DDL).coalesce(1).write.mode("append").parquet(log)

    def counts():
        land_behind_gate(log_source(spark, log), root)
        return {r.topic: tuple(r)[1:] for r in gate_report(spark, root).collect()}

    good = json.dumps({"id": "g", "deviceId": "d", "timestamp": minute(1).isoformat(), "speed": 3.5}).encode()
    untimed = b' {"id": "h"} '
    add(0, [good, untimed, None, b"\xff\xfe", b"{broken", b"{}", b'{"speed": "3"}', b'{"deviceID": "d"}'])
    nothing = (0, 0, 0, None, None)
    first = counts()
    assert first == {"gps_data": (8, 2, 6, minute(1), minute(1)), **dict.fromkeys(("vehicle_data", "traffic_data", "weather_data", "emergency_data"), nothing)}
    assert counts() == first
    add(1, [good, b"[]"])
    assert counts()["gps_data"] == (10, 3, 7, minute(1), minute(1))
    kept = spark.read.parquet(os.path.join(root, "gps_data", "quarantine")).collect()
    assert sorted(r.reason for r in kept) == [
        "empty_object", "not_json", "not_json", "not_utf8", "null_value", "type_mismatch", "unknown_key",
    ]
    assert {r.value if r.value is None else bytes(r.value) for r in kept} >= {None, b"{broken", b"[]"}
