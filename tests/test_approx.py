"""Approximate queries against their error bounds, and the late-row audit across offset ranges."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators.decode import event_time
from fleetlake.plans import analytics, feeds
from fleetlake.plans.feeds import decoded_feed
from fleetlake.sources.tables import message_log
from tests.conftest import sample


def _within_rank(values: list[float], got: float, p: float) -> bool:
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    target = p * n
    slack = max(1.0, 0.01 * n)
    return lo - slack <= target <= hi + slack


def test_speed_percentiles_within_bounds(spark):
    folder = sample("sf0.01")
    gps = decoded_feed(spark, folder, "gps").where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
    speeds = gps.select("deviceId", "speed").toPandas().groupby("deviceId")["speed"].apply(list).to_dict()
    for r in analytics.speed_percentiles_approx(spark, folder).collect():
        vals = speeds[r.deviceId]
        assert r.n == len(vals)
        assert _within_rank(vals, r.p50, 0.5) and _within_rank(vals, r.p95, 0.95)


def test_broker_lag_percentiles_within_bounds(spark):
    folder = sample("sf0.01")
    log = message_log(spark, folder).select(
        "topic", ((F.unix_micros("timestamp") - F.unix_micros(event_time(F.col("value")))) / F.lit(1e6)).alias("lag")
    )
    lags = log.where(F.col("lag").isNotNull()).toPandas().groupby("topic")["lag"].apply(list).to_dict()
    for r in feeds.broker_lag_percentiles(spark, folder).collect():
        vals = lags[r.topic]
        assert r.n == len(vals)
        for got, p in ((r.p50_s, 0.5), (r.p95_s, 0.95), (r.p99_s, 0.99)):
            assert _within_rank(vals, got, p)


def test_distinct_devices_within_five_percent(spark):
    folder = sample("sf0.01")
    parts = []
    for feed in ("vehicle", "gps", "traffic", "emergency"):
        d = decoded_feed(spark, folder, feed).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        parts.append(d.select(F.lit(f"{feed}").alias("f"), "deviceId", F.to_date("timestamp").alias("day")).toPandas())
    exact = pd.concat(parts)
    topic = {"vehicle": "vehicle_data", "gps": "gps_data", "traffic": "traffic_data", "emergency": "emergency_data"}
    exact["topic"] = exact["f"].map(topic)
    truth = exact.groupby(["topic", "day"])["deviceId"].nunique().to_dict()
    got = {(r.topic, r.day): r.devices for r in feeds.distinct_devices_approx(spark, folder).collect()}
    assert set(got) == set(truth)
    assert all(math.isclose(got[k], truth[k], rel_tol=0.05) for k in truth)
