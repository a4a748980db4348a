"""Property tests: encoding round trips and partition-independence (inputs are generated)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.location import parse_location
from fleetlake.operators.cooldown import mark_cooldown
from fleetlake.operators.decode import decode_values
from fleetlake.plans.export import vehicle_messages
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 2)
text = st.one_of(st.none(), st.text(max_size=12))
num = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64, min_value=-1e6, max_value=1e6))
when = st.one_of(st.none(), st.integers(0, 30 * 86_400_000_000).map(lambda us: T0 + dt.timedelta(microseconds=us)))
location = st.one_of(
    st.none(),
    st.just("36.7,-4.4"),
    st.tuples(num, num).map(lambda ll: '{"latitude":%s,"longitude":%s}' % tuple("null" if v is None else repr(v) for v in ll)),
)
vehicle_row = st.tuples(
    st.text(min_size=1, max_size=10), text, when, location, num, text, text, text, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), text
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
VEHICLE_DDL = (
    "id string, deviceId string, timestamp timestamp, location string, speed double, direction string, "
    "make string, model string, year int, fuelType string"
)


@SETTINGS
@given(st.lists(vehicle_row, min_size=1, max_size=25))
def test_vehicle_encode_then_decode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, VEHICLE_DDL)
    back = decode_values(vehicle_messages(df), "vehicle")
    plain = [c for c in df.columns if c != "location"]
    loc = parse_location(F.col("location"))

    def shape(frame):
        return [tuple(r) for r in frame.select(*plain, loc.getField("latitude"), loc.getField("longitude")).collect()]

    assert_same_rows(shape(back), shape(df), "round trip")


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4 * 3600), st.integers(0, 3)),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 7),
)
def test_cooldown_does_not_depend_on_partitioning(spark, rows, parts):
    data = [(d, T0 + dt.timedelta(seconds=s), f"{i}-{k}") for i, (d, s, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "device string, t timestamp, id string")
    one = {r.id: r.kept for r in mark_cooldown(df.coalesce(1), ["device"], "t", ["id"], 600).collect()}
    many = {r.id: r.kept for r in mark_cooldown(df.repartition(parts), ["device"], "t", ["id"], 600, chunk_seconds=1200).collect()}
    assert one == many
    kept = sorted((d, t) for (d, t, i) in data if one[i])
    for dev in ("a", "b"):
        times = [t for d, t in kept if d == dev]
        assert all((b - a).total_seconds() >= 600 for a, b in zip(times, times[1:]))
