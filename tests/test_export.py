"""Export batches, pushes and message round trips (ids and payloads are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from fleetlake.functions.location import parse_location
from fleetlake.operators.decode import decode_values
from fleetlake.plans.export import (
    cut_batches,
    export_batches,
    push_batches,
    republish_messages,
    start_stream_push,
    track_replay_publish,
    vehicle_messages,
)
from fleetlake.plans.feeds import decoded_feed
from fleetlake.schemas import FEEDS
from fleetlake.sources.tables import message_log, vehicle_table
from tests.conftest import assert_same_rows, sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
COLS = "id string, deviceId string, timestamp timestamp, speed double, direction string, make string, model string, year int, fuelType string, latitude double, longitude double"


def _rows(n, device="veh-a"):
    return [(f"id-{i:02d}", device, T0 + dt.timedelta(seconds=i), 10.0 + i, None, "Astera", "A1", 2020, "Petrol", 36.7, -4.4) for i in range(n)]


def test_batches_are_ordered_and_full_except_the_last(spark):
    rows = _rows(23) + _rows(4, device=None) + [(None, "veh-a", None, None, None, None, None, None, None, None, None)]
    batches = cut_batches(spark.createDataFrame(rows, COLS)).collect()
    sizes = sorted((b.deviceId or "", b.batch_no, b.rows) for b in batches)
    assert sizes == [("", 0, 4), ("veh-a", 0, 10), ("veh-a", 1, 10), ("veh-a", 2, 4)]
    first = next(b for b in batches if b.deviceId == "veh-a" and b.batch_no == 0)
    payload = json.loads(first.payload)
    assert payload[0]["id"] is None and payload[0]["timestamp"] is None  # nulls sort first
    assert [p["id"] for p in payload[1:]] == [f"id-{i:02d}" for i in range(9)]
    assert payload[1]["timestamp"] == "2026-03-02T08:00:00.000000+00:00" and "direction" in payload[1]


def failing_second_batch(batch_id: str, payload: str) -> int:
    if batch_id.endswith("/1"):
        raise ConnectionError("dashboard unavailable")  # a made-up outage for the test
    return 200


def test_push_records_one_outcome_per_batch_and_skips_failures(spark):
    batches = cut_batches(spark.createDataFrame(_rows(23), COLS))
    outcomes = {r.batch_no: r for r in push_batches(batches, failing_second_batch, senders=1, min_interval_s=0.0).collect()}
    assert sorted(outcomes) == [0, 1, 2]
    assert outcomes[0].ok and outcomes[2].ok and not outcomes[1].ok
    assert "unavailable" in outcomes[1].error and outcomes[1].batch_id == "veh-a/1"


def _round_trip(spark, messages, feed):
    return decode_values(messages, feed, keep=["topic"])


def test_vehicle_messages_decode_back_to_the_rows(spark):
    folder = sample("odd")
    vehicles = vehicle_table(spark, folder).where(F.col("id").isNotNull())
    msgs = vehicle_messages(vehicle_table(spark, folder))
    back = decode_values(msgs, "vehicle")
    cols = [c for c in FEEDS["vehicle"].columns if c != "location"]
    loc = parse_location(F.col("location"))
    a = back.select(*cols, loc.getField("latitude"), loc.getField("longitude")).collect()
    e = vehicles.select(*cols, loc.getField("latitude"), loc.getField("longitude")).collect()
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in e], "vehicle round trip")
    keyed = msgs.select(F.col("key").cast("string").alias("k"), F.get_json_object(F.col("value").cast("string"), "$.id").alias("i"))
    assert keyed.where(F.col("k").isNull() | (F.col("k") != F.col("i"))).count() == 0


def test_republished_feeds_decode_back_to_the_rows(spark):
    folder = sample("odd")
    msgs = republish_messages(message_log(spark, folder))
    for feed in ("vehicle", "gps", "traffic", "weather", "emergency"):
        topic = FEEDS[feed].topic
        cols = FEEDS[feed].columns
        plain = [c for c in cols if c != "location"]
        original = decoded_feed(spark, folder, feed)
        original = original.where(F.greatest(*[F.col(c).isNotNull() for c in cols]))
        back = decode_values(msgs.where(F.col("topic") == topic), feed)
        def shape(df):
            extra = []
            if "location" in cols:
                loc = parse_location(F.col("location"))
                extra = [loc.getField("latitude"), loc.getField("longitude")]
            return [tuple(r) for r in df.select(*plain, *extra).collect()]
        assert_same_rows(shape(back), shape(original), f"republish {feed}")


def test_stream_push_posts_every_batch(spark):
    root = tempfile.mkdtemp(prefix="push-")
    src = os.path.join(root, "src")
    cols = "id string, deviceId string, timestamp timestamp, location string, speed double, direction string, make string, model string, year int, fuelType string"
    for n, part in enumerate((range(0, 12), range(12, 25))):
        rows = [(f"id-{i:02d}", "veh-a", T0 + dt.timedelta(seconds=i), '{"latitude":36.7,"longitude":-4.4}', 1.0, None, "A", "B", 2020, "Petrol") for i in part]
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(os.path.join(src, f"p{n}"))
    stream = spark.readStream.schema(cols).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    q = start_stream_push(stream, os.path.join(root, "delivered"), os.path.join(root, "ck"), os.path.join(root, "out"), min_interval_s=0.0)
    q.awaitTermination()
    outcomes = spark.read.parquet(os.path.join(root, "out")).collect()
    assert sorted(r.batch_id for r in outcomes) == ["0:veh-a/0", "0:veh-a/1", "1:veh-a/0", "1:veh-a/1"]
    delivered = spark.read.json(os.path.join(root, "delivered")).collect()
    assert all(r.ok for r in outcomes) and sorted(r.batch_id for r in delivered) == sorted(r.batch_id for r in outcomes)
    assert sum(len(json.loads(r.payload)) for r in delivered) == 25


def test_every_batch_has_its_own_id_and_delivery(spark):
    devices = [None, "", "(none)", "a/1", "a_1", "a%2F1", "a b", "a+b"]  # names made up to collide
    batches = cut_batches(spark.createDataFrame([r for d in devices for r in _rows(1, device=d)], COLS))
    folder = os.path.join(tempfile.mkdtemp(prefix="push-"), "delivered")
    outcomes = push_batches(batches, folder).collect()
    assert len({r.batch_id for r in outcomes}) == len(devices) and all(r.ok for r in outcomes)
    assert {r.batch_id for r in spark.read.json(folder).collect()} == {r.batch_id for r in outcomes}


BATCH_MEMBERS_SQL = """
WITH v AS (
  SELECT id, deviceId, timezone('UTC', "timestamp") AS ts, speed, direction, make, model, year, fuelType,
         CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'OBJECT'
              AND json_type(location, '$.latitude') IN ('DOUBLE','BIGINT','UBIGINT') THEN json_extract(location, '$.latitude')::DOUBLE END END AS lat,
         CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'OBJECT'
              AND json_type(location, '$.longitude') IN ('DOUBLE','BIGINT','UBIGINT') THEN json_extract(location, '$.longitude')::DOUBLE END END AS lon
  FROM vehicle_data
), n AS (
  SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY ts NULLS FIRST, id NULLS FIRST, speed NULLS FIRST,
         direction NULLS FIRST, make NULLS FIRST, model NULLS FIRST, year NULLS FIRST, fuelType NULLS FIRST,
         lat NULLS FIRST, lon NULLS FIRST) AS rn
  FROM v
)
SELECT deviceId, ((rn - 1) // 10)::INTEGER AS batch_no, count(*)::INTEGER AS rows,
       list(coalesce(id, '') ORDER BY rn) AS ids
FROM n GROUP BY ALL
"""
