"""Pushing dashboard batches so that an interrupted run can be continued.

Every answer goes into a delivery ledger while the run goes on. The batches
still to deliver are dealt out to many short tasks, and a task's answers are
in the ledger's folder as soon as the task ends, not when the job does. A
later run posts only batches that have no success there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.plans.export import batch_id
from fleetlake.session import list_folder, reuse

LEDGER_DDL = "deviceId string, batch_no int, payload_sha256 string, run long, posted_at timestamp, status int, error string"
#: More tasks than this are not planned; beyond, a task posts several batches.
MOST_TASKS = 20_000
SUCCESS = 200


def read_ledger(like: DataFrame, ledger: str) -> DataFrame:
    """All answers so far, one row per post; none before the first run."""
    spark = like.sparkSession
    if not any(name.startswith("part-") for name in list_folder(spark, ledger)):
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(ledger)


def _with_digest(batches: DataFrame) -> DataFrame:
    return batches.withColumn("payload_sha256", F.sha2("payload", 256))


def _same_batch(a: DataFrame, b: DataFrame):
    """A batch is known by device, number and payload; rows without a device are a shard too."""
    return a.deviceId.eqNullSafe(b.deviceId) & (a.batch_no == b.batch_no) & (a.payload_sha256 == b.payload_sha256)


def push_undelivered(
    batches: DataFrame, sender: Callable[[str, str], int], ledger: str, min_interval_s: float = 0.0, posts_per_task: int = 10
) -> None:
    """Post each of ``batches`` that has no success in the ``ledger`` folder, and record every answer there.

    ``sender`` takes a batch's id and payload and returns an HTTP status, as
    ``export.http_sender(url)`` does; only 200 is a success. If it raises, the
    error is recorded without a status and the next batch is posted. A batch
    whose payload has changed counts as a new one. After each post a task waits
    ``min_interval_s``. If the run is killed, at most the posts of the tasks
    then running (``posts_per_task`` each) are unrecorded; they are posted
    again under the same id. With 1 each answer is recorded at once, at the cost
    of a task for each batch. One run at a time may use a ledger.
    """
    known = _with_digest(batches)
    done = read_ledger(batches, ledger).where(F.col("status") == SUCCESS).select("deviceId", "batch_no", "payload_sha256").distinct()
    left = reuse(known.join(done, _same_batch(known, done), "left_anti").select("deviceId", "batch_no", "payload_sha256", batch_id().alias("batch_id"), "payload"))
    count, run = left.count(), time.time_ns()

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            answers = []
            for identity, payload in zip(frame["batch_id"], frame["payload"]):
                status, error = None, None
                try:
                    status = int(sender(identity, payload))
                except Exception as failure:  # recorded; the batch is left to the next run
                    error = f"{type(failure).__name__}: {failure}"
                answers.append((run, pd.Timestamp.now(tz="UTC"), status, error))
                time.sleep(min_interval_s)
            answered = pd.DataFrame(answers, columns=["run", "posted_at", "status", "error"], index=frame.index).astype({"status": "Int32"})
            yield pd.concat([frame[["deviceId", "batch_no", "payload_sha256"]], answered], axis=1)

    if count:
        tasks = min(-(-count // posts_per_task), MOST_TASKS)
        # with this committer a task's file is in place once the task ends
        left.repartition(tasks).mapInPandas(post, LEDGER_DDL).write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        ).parquet(ledger)


def delivery_state(batches: DataFrame, ledger: str) -> DataFrame:
    """Per batch posted as it is now: its ``rows``, ``attempts``, and the answers to its first and last post."""
    known = _with_digest(batches).select("deviceId", "batch_no", "rows", "payload_sha256")
    when = F.struct("run", "posted_at")
    answers = read_ledger(batches, ledger).groupBy("deviceId", "batch_no", "payload_sha256").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.min_by("status", when).alias("first_status"), F.max_by("status", when).alias("last_status")
    )
    return known.join(answers, _same_batch(known, answers)).select(
        known.deviceId, known.batch_no, "rows", "attempts", "first_status", "last_status"
    )
