"""Health records of the landing against the batch job's hourly figures."""

import posixpath

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.feeds import feed_quality_hourly
from fleetlake.schemas import DEFAULT_TOPICS
from fleetlake.streaming import health
from fleetlake.streaming.sources import message_stream
from tests.conftest import assert_same_rows, sample


def test_totals_equal_the_hourly_figures_however_messages_are_cut(spark, tmp_path, monkeypatch):
    log, root = str(tmp_path / "log"), str(tmp_path / "landed")
    spark.read.parquet(posixpath.join(sample("sf0.001"), "feed_messages.parquet")).repartition(2).write.parquet(log)
    source = lambda topic: message_stream(spark, log, max_files_per_trigger=1)
    quality = health.message_quality

    def fails(messages, by):
        raise RuntimeError("lost")

    monkeypatch.setattr(health, "message_quality", fails)  # rows are written, their record is not
    with pytest.raises(Exception):
        health.land_with_health(source, root)
    assert {tuple(r)[1:] for r in health.health_totals(spark, root).collect()} == {(0, 0, 0, 0, None)}
    monkeypatch.setattr(health, "message_quality", quality)
    health.land_with_health(source, root)

    sums = [F.sum(c).alias(c) for c in ("messages", "undecodable", "no_event_time", "late")]
    hourly = feed_quality_hourly(spark, sample("sf0.001")).where(F.col("topic").isin(*DEFAULT_TOPICS.live().values()))
    expected = hourly.groupBy("topic").agg(*sums, F.max("max_delay_s")).collect()
    found = health.health_totals(spark, root).collect()
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in expected])
    assert health.health_records(spark, root).count() == 10
    assert health.landed_rows(spark, root, "gps").count() == {r.topic: r.messages for r in found}[DEFAULT_TOPICS.topic("gps")]
