"""Strict reading of payloads. The damaged payloads are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.json_text import is_json
from fleetlake.operators.decode import decode_values
from fleetlake.plans.export import vehicle_messages
from fleetlake.plans.feeds import quarantine_reasons
from fleetlake.schemas import MESSAGE_LOG_DDL

GOOD = ['{"id":"a"}', ' {"id":"a","x":{"b":[1,{"c":2}]}}\n', '{"id":"a","x":"},\\"b\\":{"}', "{}", "[]", "1", '"t"', "null", '[{"a":1},{"b":2}]']
BAD = [
    "", " ", '{"id":"a"} tail', '{"id":"a"}{"id":"b"}', '{"id":"a"},"b":{"c":2}', '{"id":"a"},{"b":2}', '{"id":"a"},1],[1', '{"id":"a"}],"x":[{"b":1}',
    '{"id":"a"},"__end_of_text":1},{"v":1', '{"id":"a"', "{'id':'a'}", '{"id":NaN}', '{"id":"a"},', ',{"id":"a"}', "[1", "1]",
]


def test_only_one_whole_value_is_json(spark):
    rows = spark.createDataFrame([(t,) for t in [*GOOD, *BAD, None]], "text string").select("text", is_json(F.col("text"))).collect()
    assert {r[0]: r[1] for r in rows} == {**dict.fromkeys(GOOD, True), **dict.fromkeys([*BAD, None], False)}


def _messages(spark, payloads):
    rows = [(b"k", p.encode(), "gps_data", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_LOG_DDL)


@pytest.mark.parametrize("payload", [t for t in BAD if t.strip()])
def test_damaged_payloads_decode_to_nulls_and_are_quarantined(spark, payload):
    messages = _messages(spark, [payload])
    assert set(decode_values(messages, "gps").first()) == {None}
    assert quarantine_reasons(messages).first()["reason"] == "not_json"


def test_times_and_repeated_keys(spark):
    payloads = [
        '{"id":"a","timestamp":"2026-03-02T10:00:00\\n"}', '{"id":"a","timestamp":"2026-03-02T10:00:00"}',
        '{"id":"a","speed":"n/a","speed":"n/a"}', '{"id":"a","speed":"n/a","speed":5}', '{"id":"a","speed":5,"speed":"n/a"}',
    ]
    messages = _messages(spark, payloads)
    found = [(r.offset, r.timestamp is None, r.speed) for r in decode_values(messages, "gps", keep=["offset"]).orderBy("offset").collect()]
    assert found == [(0, True, None), (1, False, None), (2, True, None), (3, True, 5.0), (4, True, 5.0)]
    reasons = [r.reason for r in quarantine_reasons(messages).orderBy("offset").collect()]
    assert reasons == ["type_mismatch", None, "type_mismatch", None, "type_mismatch"]


def test_vehicle_messages_carry_both_coordinates_or_null(spark):
    cases = {
        '{"latitude":36.7,"longitude":-4.4}': {"latitude": 36.7, "longitude": -4.4}, '{"latitude":1.5,"x":2}': {"latitude": 1.5, "longitude": None},
        "36.71292,-4.47733": None, None: None, "{}": {"latitude": None, "longitude": None}, '{"latitude":1.5},"b":{}': None,
    }
    columns = "id string, deviceId string, timestamp timestamp, location string, speed double, direction string, make string, model string, year int, fuelType string"
    rows = spark.createDataFrame([(str(i), None, None, text, *[None] * 6) for i, text in enumerate(cases)], columns)
    values = {r.key.decode(): json.loads(r.value) for r in vehicle_messages(rows).collect()}
    assert [values[str(i)]["location"] for i in range(len(cases))] == list(cases.values())
    assert all(len(v) == 10 for v in values.values())
