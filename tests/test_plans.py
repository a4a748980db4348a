"""Physical-plan guards: decoding keeps column pruning and filter pushdown at the scan."""

from __future__ import annotations

import re

from fleetlake.plans import analytics, dashboard
from tests.conftest import sample


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_jobs_read_only_topic_and_value_with_topic_pushed(spark):
    plan = _plan(analytics.top_speed_devices(spark, sample("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<value:binary,topic:string>" for s in schemas)
    assert "EqualTo(topic,gps_data)" in plan


def test_dashboard_is_one_scan_and_projection(spark):
    plan = _plan(dashboard.vehicle_dashboard(spark, sample("sf0.001")))
    assert "Exchange" not in plan and "ArrowEvalPython" not in plan and plan.count("FileScan parquet") == 1
