"""Bucketed merges: repeatable, safe to interrupt, and limited to the buckets they touch."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import keyed_table
from fleetlake.operators.keyed_table import merge_rows, read_merged

DDL = "k string, n long"


def largest(df):
    return df.groupBy("k").agg(F.max("n").alias("n"))


def rows_of(spark, root, part="rows"):
    return sorted(tuple(r) for r in read_merged(spark, root, DDL, part).collect())


def test_merge_inserts_updates_and_leaves_other_buckets_alone(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    assert rows_of(spark, root) == []
    merge_rows(spark.createDataFrame([], DDL), root, "k", largest)
    assert rows_of(spark, root) == []
    merge_rows(spark.createDataFrame([(f"k{i}", i) for i in range(40)] + [(None, 5)], DDL), root, "k", largest)
    _, before = keyed_table._newest(spark, root)
    change = spark.createDataFrame([("k3", 100), ("k3", 7), ("new", 1)], DDL)
    merge_rows(change, root, "k", largest)
    merge_rows(change, root, "k", largest)
    _, after = keyed_table._newest(spark, root)
    expected = {f"k{i}": i for i in range(40)} | {"k3": 100, "new": 1, None: 5}
    assert {r.k: r.n for r in read_merged(spark, root, DDL).collect()} == expected
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2


def test_a_merge_that_died_is_never_read_and_can_be_run_again(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    merge_rows(spark.createDataFrame([("a", 1)], DDL), root, "k", largest, largest)

    def dies(df):
        raise RuntimeError("made-up failure for the test")

    change = spark.createDataFrame([("a", 2), ("b", 3)], DDL)
    with pytest.raises(RuntimeError):
        merge_rows(change, root, "k", largest, dies)
    assert rows_of(spark, root) == rows_of(spark, root, "view") == [("a", 1)]
    merge_rows(change, root, "k", largest, largest)
    assert rows_of(spark, root) == rows_of(spark, root, "view") == [("a", 2), ("b", 3)]
