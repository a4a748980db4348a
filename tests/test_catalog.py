"""Catalog registration, compaction and warehouse range splitting on small tables built here."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetlake.plans.catalog import compact_table, register_folders, warehouse_ranges
from tests.conftest import assert_same_rows


def test_warehouse_ranges_cover_every_row_once(spark):
    values = [None, -50, 0, 1, 99, 100, 101, 250, None, 10_000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    preds = warehouse_ranges("v", 0, 100, 7)
    hits = [r.i for p in preds for r in df.where(p).collect()]
    assert sorted(hits) == list(range(len(values)))


def test_registration_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    folders = {}
    for name, n in (("alpha", 3), ("beta", 5)):
        path = os.path.join(root, name)
        spark.range(n).write.parquet(path)
        folders[name] = path
    first = sorted(tuple(r) for r in register_folders(spark, folders, "reg_test").collect())
    second = sorted(tuple(r) for r in register_folders(spark, folders, "reg_test").collect())
    assert first == second == [("alpha", 3), ("beta", 5)]


def test_compaction_keeps_rows_and_reduces_files(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    src = os.path.join(root, "src")
    rows = [(i % 7, None if i % 5 == 0 else f"v{i}") for i in range(200)] + [(1, "v1")] * 3
    spark.createDataFrame(rows, "k int, v string").repartition(20).write.parquet(src)
    spark.sql("CREATE DATABASE IF NOT EXISTS compact_test")
    spark.catalog.createTable("compact_test.t", path=src, source="parquet")
    before = [tuple(r) for r in spark.table("compact_test.t").collect()]
    out = compact_table(spark, "compact_test.t", target_file_bytes=1 << 30, out=os.path.join(root, "new"))
    after = [tuple(r) for r in spark.table("compact_test.t").collect()]
    assert_same_rows(after, before, "compaction")
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 1 and len([f for f in os.listdir(src) if f.endswith(".parquet")]) == 20
    assert spark.table("compact_test.t").where(F.col("v").isNull()).count() == sum(1 for r in rows if r[1] is None)


def test_incident_merge_inserts_updates_and_is_idempotent(spark):
    from fleetlake.plans.analytics import merge_incidents

    t0 = "2026-03-02 08:00:00"
    cols = "incidentId string, id string, timestamp timestamp, type string, status string, deviceId string, location string"

    def frame(rows):
        return spark.createDataFrame(rows, cols)

    root = tempfile.mkdtemp(prefix="incidents-")
    first = frame([("i1", "m1", dt(t0), "Fire", "Active", "veh-a", '{"latitude":36.7,"longitude":-4.4}')])
    a = {r.incidentId: (r.status, r.updates) for r in merge_incidents(spark, first, root).collect()}
    second = frame([("i1", "m2", dt("2026-03-02 08:05:00"), "fire ", "Resolved", "veh-a", None), ("i2", "m3", dt(t0), "Medical", "Active", "veh-b", None)])
    b = {r.incidentId: (r.type, r.status, r.updates) for r in merge_incidents(spark, second, root).collect()}
    c = {r.incidentId: (r.type, r.status, r.updates) for r in merge_incidents(spark, second, root).collect()}
    assert a == {"i1": ("Active", 1)}
    assert b == c == {"i1": ("Fire", "Resolved", 2), "i2": ("Medical", "Active", 1)}


def dt(text):
    import datetime

    return datetime.datetime.fromisoformat(text)
