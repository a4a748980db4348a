"""Micro-batches written to folders of their own, so that a repeated one counts once.

An attempt writes its parts below ``<root>/batches/<number>/<attempt>``, the
deciding part last. Readers take the first attempt of each micro-batch whose
deciding part is finished; what an interrupted attempt wrote is never read.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import list_folder, path_exists


def new_attempt(root: str, number: int) -> str:
    return posixpath.join(root, "batches", str(number), uuid.uuid4().hex)


def finished(spark: SparkSession, root: str, last: str, before: int | None = None) -> dict[int, str]:
    """The attempt that counts for each micro-batch (below ``before``) whose part ``last`` is finished."""
    batches, found = posixpath.join(root, "batches"), {}
    for number in sorted(map(int, list_folder(spark, batches))):
        if before is None or number < before:
            attempts = [posixpath.join(batches, str(number), a) for a in sorted(list_folder(spark, posixpath.join(batches, str(number))))]
            whole = [a for a in attempts if path_exists(spark, posixpath.join(a, last, "_SUCCESS"))]
            if whole:
                found[number] = whole[0]
    return found


def read_part(spark: SparkSession, attempts: dict[int, str], part: str, schema: str) -> DataFrame:
    paths = [posixpath.join(folder, part) for folder in attempts.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
