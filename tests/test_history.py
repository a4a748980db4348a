"""Landed history read under a later schema equals decoding the messages anew."""

import json

import pytest

from fleetlake.operators.decode import decode_values, decode_wide_weather
from fleetlake.schemas import FEEDS, MESSAGE_LOG_DDL, WIDE_WEATHER_DDL, Feed, ddl_schema
from fleetlake.sources.tables import message_log
from fleetlake.streaming.history import land_with_payload, read_landed, weather_history_wide
from fleetlake.streaming.ingest import supervise
from fleetlake.streaming.sources import message_stream
from tests.conftest import assert_same_rows, sample

WIDE = ddl_schema(WIDE_WEATHER_DDL)


def _rows(df):
    """Rows with objects in text columns compared by value, not by the order of their keys."""
    def plain(v):
        return json.dumps(json.loads(v), sort_keys=True) if isinstance(v, str) and v.startswith("{") else v
    return [tuple(map(plain, r)) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_old_rows_have_the_columns_added_later(spark, folder):
    found = weather_history_wide(spark, sample(folder))
    assert found.columns == WIDE.fieldNames()
    assert_same_rows(_rows(found), _rows(decode_wide_weather(message_log(spark, sample(folder)))))


def test_a_landing_that_goes_on_with_a_wider_layout(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "landed")
    first, second = message_log(spark, sample("sf0.001")).randomSplit([0.5, 0.5], seed=3)
    for part, feed in ((first, FEEDS["weather"]), (second, Feed("weather", "weather_data", WIDE_WEATHER_DDL))):
        part.write.mode("append").parquet(log)
        query, out = land_with_payload(message_stream(spark, log), feed, root)
        supervise([query])
    assert_same_rows(_rows(read_landed(spark, out, WIDE)), _rows(decode_wide_weather(spark.read.parquet(log))))


def test_values_that_do_not_fit_are_null_as_when_decoded(spark, tmp_path):
    # Messages made up for the test.
    values = [b'{"a": 5, "b": 5, "c": "2026-03-02T08:00:00Z", "d": true, "e": {"x": [1]}}', b'{"a": 5.0, "b": 1e400, "c": "2026-03-02", "d": "true", "e": 7}',
              b'{"a": "5", "b": "5", "c": 5, "d": 1, "e": null}', b'{"a": 3000000000, "b": 0.5, "A": 1}', b"[1]", b"{", b"\xff", None]
    messages = spark.createDataFrame([(None, v, "weather_data", 0, n, None, 0) for n, v in enumerate(values)], MESSAGE_LOG_DDL)
    messages.write.parquet(str(tmp_path / "log"))
    query, out = land_with_payload(message_stream(spark, str(tmp_path / "log")), FEEDS["weather"], str(tmp_path / "landed"))
    supervise([query])
    later = Feed("weather", "weather_data", "a int, b double, c timestamp, d boolean, e string")
    found = read_landed(spark, out, later.schema)
    decoded = decode_values(messages, later)
    # 5.0 is a whole number in a payload, though not in a message
    assert_same_rows(_rows(found.drop("a")), _rows(decoded.drop("a")))
    assert [r.a for r in found.where("a is not null").collect()] == [5, 5]


def test_columns_of_other_types_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        spark.range(0).write.parquet(str(tmp_path / "none"))
        read_landed(spark, str(tmp_path / "none"), ddl_schema("x binary"))
