"""Shared fixtures: one local Spark session and helpers to compare results.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1, odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlake.session import configure


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-tests-"))
    configure(session)
    yield session


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "", digits: int = 9) -> None:
    """Equal as multisets, floats compared to ``digits`` significant digits."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a == e:
        return
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\nunexpected: {extra}\nmissing: {missing}")


def assert_rows_close(actual: list[tuple], expected: list[tuple], key_len: int, label: str = "", rel: float = 1e-9) -> None:
    """Rows matched on their first ``key_len`` values; floats equal within ``rel`` (relative)."""
    a = {tuple(_norm(v) for v in r[:key_len]): r for r in actual}
    e = {tuple(_norm(v) for v in r[:key_len]): r for r in expected}
    assert len(a) == len(actual) and len(e) == len(expected), f"{label}: duplicate keys"
    assert set(a) == set(e), f"{label}: keys differ: {sorted(set(a) ^ set(e), key=str)[:5]}"
    for k, ra in a.items():
        re_ = e[k]
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), f"{label}: {k}: {x} != {y}"
            else:
                assert _norm(x) == _norm(y), f"{label}: {k}: {x} != {y}"
