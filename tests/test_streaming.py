"""Streaming operators on small message logs built here (device ids and payloads are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import pickle
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from fleetlake.plans.feeds import decoded_feed
from fleetlake.schemas import MESSAGE_LOG_DDL
from fleetlake.streaming.ingest import (
    land_feed,
    land_live_feeds,
    multi_feed_ingest,
    start_parquet,
    supervise,
    vehicle_feed_ingest,
    vehicle_landing_by_date,
)
from fleetlake.streaming.sources import broker_source, message_stream
from tests.conftest import sample

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
IN, OUT = (36.7083, -4.4652), (36.7500, -4.4652)


def gps_message(i, device, minutes, where=IN, offset=None):
    t = T0 + dt.timedelta(minutes=minutes)
    payload = {"id": f"g{i:04d}", "deviceId": device, "timestamp": t.isoformat(), "latitude": where[0], "longitude": where[1], "speed": 10.0}
    return (f"g{i:04d}".encode(), json.dumps(payload).encode(), "gps_data", 0, offset if offset is not None else i, t, 0)


def write_log(spark, files):
    """Write each list of messages as its own file of a fresh message-log folder."""
    folder = tempfile.mkdtemp(prefix="log-")
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, MESSAGE_LOG_DDL).coalesce(1).write.parquet(os.path.join(folder, f"part{n:03d}"))
    return folder


def run(spark, df):
    root = tempfile.mkdtemp(prefix="run-")
    out = os.path.join(root, "out")
    supervise([start_parquet(df, out, os.path.join(root, "ck"))])
    return spark.read.parquet(out)


END = gps_message(9999, "end", 60 * 24 * 365)


def test_ingest_restart_lands_each_message_once(spark):
    msgs = [gps_message(i, "a", i) for i in range(40)]
    vehicle_like = [(k, v, "vehicle_data", p, o, t, tt) for k, v, _, p, o, t, tt in msgs]
    vfolder = write_log(spark, [vehicle_like[i : i + 10] for i in range(0, 40, 10)])
    root = tempfile.mkdtemp(prefix="ingest-")
    first, out = land_feed(message_stream(spark, os.path.join(vfolder, "*"), max_files_per_trigger=1), "vehicle", root, available_now=False)
    while first.lastProgress is None or first.lastProgress.get("numInputRows", 0) == 0:
        first.awaitTermination(0.2)
    first.stop()
    landed_before = spark.read.parquet(out).count()
    second, _ = land_feed(message_stream(spark, os.path.join(vfolder, "*"), max_files_per_trigger=1), "vehicle", root)
    supervise([second])
    ids = [r.id for r in spark.read.parquet(out).collect()]
    assert 0 < landed_before <= 40 and sorted(ids) == sorted(f"g{i:04d}" for i in range(40))


@pytest.mark.parametrize("size, files", [("64m", range(1, 2)), ("2k", range(4, 100))])
def test_a_large_date_is_written_by_more_tasks(spark, size, files):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    log = write_log(spark, [[gps_message(500 * k + i, "d", i / 60) for i in range(500)] for k in range(8)])
    spark.conf.set(setting, size)
    try:
        query, out = land_feed(message_stream(spark, os.path.join(log, "*")), "gps", tempfile.mkdtemp(prefix="landed-"), by_event_date=True)
        supervise([query])
    finally:
        spark.conf.unset(setting)
    landed = spark.read.parquet(out)
    assert landed.count() == 4000
    assert len(landed.inputFiles()) in files


def test_landing_by_date_partitions_rows(spark):
    folder = sample("sf0.001")
    landed = vehicle_landing_by_date(spark, folder)
    decoded = decoded_feed(spark, folder, "vehicle").withColumn("d", F.to_date("timestamp"))
    day = decoded.where(F.col("d").isNotNull()).select("d").first()[0]
    one_day = landed.where(F.col("event_date") == F.lit(day))
    assert one_day.count() == decoded.where(F.col("d") == F.lit(day)).count()
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()
    assert landed.where(F.col("event_date").isNull()).count() == decoded.where(F.col("d").isNull()).count()


def _fail(v):
    raise ValueError("made-up failure for the test")


def test_supervise_stops_everything_when_one_stream_fails(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = write_log(spark, [[gps_message(i, "a", i) for i in range(5)]])
    root = tempfile.mkdtemp(prefix="supervise-")
    healthy = message_stream(spark, os.path.join(folder, "*")).select("topic")
    broken = message_stream(spark, os.path.join(folder, "*")).select(F.udf(_fail, "string")("topic").alias("topic"))
    slow = start_parquet(healthy, os.path.join(root, "ok"), os.path.join(root, "ok-ck"), available_now=False, processing_time="1 second")
    bad = start_parquet(broken, os.path.join(root, "bad"), os.path.join(root, "bad-ck"))
    with pytest.raises(Exception):
        supervise([slow, bad], poll_seconds=0.2)
    assert not slow.isActive and not bad.isActive


def test_ingest_jobs_resume_below_a_given_root(spark):
    folder, root = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="ingest-")
    log = os.path.join(folder, "feed_messages.parquet")

    def arrive(*numbers):
        rows = [(k, v, "vehicle_data", *rest) for k, v, _, *rest in (gps_message(i, "a", i) for i in numbers)]
        spark.createDataFrame(rows, MESSAGE_LOG_DDL).coalesce(1).write.mode("append").parquet(log)

    arrive(0, 1, 2)
    one, five = os.path.join(root, "one"), os.path.join(root, "five")
    for count in (3, 3, 5):
        if count == 5:
            arrive(3, 4)
        landed = vehicle_feed_ingest(spark, folder, root=one)
        assert sorted(r.id for r in landed.collect()) == [f"g{i:04d}" for i in range(count)]
        assert {r.topic: r.landed_rows for r in multi_feed_ingest(spark, folder, root=five).collect()} == {"vehicle_data": count}


class RecordingReader:
    """Stands in for ``spark.readStream``: keeps the options and gives a stream of a message log."""

    def __init__(self, stream):
        self.stream, self.options = stream, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.stream


def test_live_feeds_subscribe_to_their_own_topics(spark, monkeypatch):
    folder = write_log(spark, [[gps_message(i, "a", i) for i in range(5)]])
    stream, readers = message_stream(spark, os.path.join(folder, "*")), []

    def reader(session):
        readers.append(RecordingReader(stream))
        return readers[-1]

    monkeypatch.setattr(type(spark), "readStream", property(reader))
    source = broker_source(spark, "broker:9092", {"maxOffsetsPerTrigger": "1000"})
    landed = land_live_feeds(source, tempfile.mkdtemp(prefix="live-"))
    monkeypatch.undo()
    assert sorted(r.options["subscribe"] for r in readers) == sorted(landed)
    for r in readers:
        assert r.options["format"] == "kafka" and r.options["kafka.bootstrap.servers"] == "broker:9092"
        assert r.options["startingOffsets"] == "earliest" and r.options["maxOffsetsPerTrigger"] == "1000"
    assert spark.read.parquet(landed["gps_data"]).count() == 5
