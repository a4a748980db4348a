"""Landed tables: rows landed, replayed and compacted are each visible once. The rows are made up for the tests."""

import os
import threading
import uuid

import pytest

from fleetlake.streaming.compaction import LandedTable

COLUMNS = "id string, timestamp timestamp"


@pytest.fixture
def table(spark, tmp_path):
    database = f"landed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/database'")
    yield LandedTable(spark, f"{database}.gps", str(tmp_path / "gps"), COLUMNS)
    spark.sql(f"DROP DATABASE {database} CASCADE")


def _rows(spark, number, size=30):
    times = ["2026-03-02 10:00:00", "2026-03-03 10:00:00", None, "2100-01-01 00:00:00"]
    return spark.createDataFrame([(f"{number}-{k}", times[k % 4]) for k in range(size)], "id string, time string").selectExpr("id", "cast(time as timestamp) timestamp")


def _ids(table):
    return sorted(r.id for r in table.spark.table(table.name).collect())


def test_rows_are_visible_once_before_during_and_after_compaction(spark, table):
    expected = []
    for number in range(3):
        table.land(_rows(spark, number), number)
        expected += [f"{number}-{k}" for k in range(30)]
    table.land(_rows(spark, 2), 2)  # replayed
    assert _ids(table) == sorted(expected)

    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append(spark.table(table.name).count())

    reader = threading.Thread(target=read)
    reader.start()
    assert table.compact() == 3  # two past days and rows without a time, of all but the newest micro-batch
    table.land(_rows(spark, 3), 3)
    stop.set()
    reader.join()
    expected += [f"3-{k}" for k in range(30)]
    assert set(seen) <= {90, 120} and _ids(table) == sorted(expected)
    table.land(_rows(spark, 3), 3)
    assert table.compact(ended=True) == 3 and _ids(table) == sorted(expected)
    past = spark.table(table.name).where("event_date < '2027-01-01'")
    assert len(past.inputFiles()) == 2 and table.compact(ended=True) == 0


def test_replaced_files_are_removed_later_and_a_restart_keeps_all_rows(spark, table):
    for number in range(3):
        table.land(_rows(spark, number), number)
    files = lambda: sum(name.endswith(".parquet") for _, _, names in os.walk(table.root) for name in names)
    table.compact(ended=True)
    before = files()
    again = LandedTable(spark, table.name, table.root, COLUMNS)  # as after a restart
    assert len(_ids(again)) == 90 and len(again._retired) == 9
    table.compact(keep_seconds=0)
    assert files() < before and len(_ids(table)) == 90 and not table._retired
    table.compact(target_bytes=1)
    assert len(_ids(table)) == 90


def test_an_interrupted_compaction_hides_what_it_wrote(spark, table, monkeypatch):
    for number in range(2):
        table.land(_rows(spark, number), number)
    add = table._add

    def dies(rows, piece):
        add(rows, piece)
        raise RuntimeError("lost")

    monkeypatch.setattr(table, "_add", dies)
    with pytest.raises(RuntimeError):
        table.compact(ended=True)
    again = LandedTable(spark, table.name, table.root, COLUMNS)
    assert len(_ids(again)) == 60
    again.compact(keep_seconds=0, ended=True)
    assert len(_ids(again)) == 60
