"""Export and publishing: dashboard batches and pushes, keyed topic messages.

Batches are cut per shard (device) in a total order, using the bucketed
running count so a hot device is numbered in parallel over its days; each
batch is at most ``batch_size`` rows, so collecting one batch into a JSON
array is bounded. Pushes run inside tasks (one sender per partition, paced),
write one outcome row per batch and never stop the job on a failed batch.
"""

from __future__ import annotations

import posixpath
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.encode import encode_rows, json_object, time_text
from fleetlake.functions.location import flatten_location, location_value, pack_location, parse_location
from fleetlake.operators.decode import decoded_struct
from fleetlake.operators.ordered import day_bucket, running_count
from fleetlake.plans.tracks import fence_points, suspension_records
from fleetlake.functions.geo import FENCE_CENTRE, FENCE_RADIUS_KM, geodesic_km
from fleetlake.plans.weather import ENRICHED_COLUMNS, enrich_with_readings, enriched_track_points, parse_air, parse_weather
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, TopicRegistry
from fleetlake.session import job_folder
from fleetlake.sources.broker import MessageTarget, messages_per_topic, read_message_folder, write_messages
from fleetlake.sources.gpx import track_points
from fleetlake.sources.tables import air_responses, gpx_documents, message_log, vehicle_table, weather_responses

BATCH_SIZE = 10
EXPORT_FIELDS = ["id", "deviceId", "timestamp", "speed", "direction", "make", "model", "year", "fuelType", "latitude", "longitude"]


# --- dashboard batches -------------------------------------------------------


def cut_batches(rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut flattened vehicle rows into ordered batches per device (null is a shard too).

    Within a shard rows are ordered by timestamp, id, then the other columns,
    nulls first; consecutive rows form batches numbered 0, 1, ...; only the
    last batch of a shard may be short.
    """
    order = [F.col(c).asc_nulls_first() for c in ["timestamp", "id"] + [c for c in EXPORT_FIELDS if c not in ("timestamp", "id")]]
    numbered = running_count(rows, ["deviceId"], order, F.lit(True), day_bucket("timestamp"), "__rn")
    numbered = numbered.withColumn("batch_no", F.floor((F.col("__rn") - 1) / F.lit(batch_size)).cast("int"))
    obj = F.struct(
        *[(time_text(F.col(c)) if c == "timestamp" else F.col(c)).alias(c) for c in EXPORT_FIELDS]
    )
    batches = numbered.groupBy("deviceId", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col("__rn").alias("pos"), obj.alias("row")))).alias("__rows")
    )
    return batches.select(
        "deviceId",
        "batch_no",
        F.size("__rows").alias("rows"),
        F.to_json(F.transform("__rows", lambda x: x["row"]), {"ignoreNullFields": "false"}).alias("payload"),
    )


def export_batches(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Flattened vehicle rows cut into ordered ten-row JSON batches per device."""
    return cut_batches(flatten_location(vehicle_table(spark, folder)), batch_size)


# --- pushing batches ---------------------------------------------------------

OUTCOME_DDL = "deviceId string, batch_no int, batch_id string, status int, ok boolean, sent_at timestamp, error string"


def http_sender(url: str, timeout_s: float = 30.0) -> Callable[[str, str], int]:
    """POST a JSON payload to ``url`` with a stable batch id header; returns the HTTP status."""

    def send(batch_id: str, payload: str) -> int:
        req = urllib.request.Request(
            url,
            data=payload.encode("utf-8"),
            headers={"Content-Type": "application/json", "X-Batch-Id": batch_id},
            method="POST",
        )
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return int(resp.status)

    return send


def batch_id(prefix: str = "") -> Column:
    """A batch's stable id: device and batch number, the device URL-encoded (``(none)`` without one)."""
    return F.concat(F.lit(prefix), F.coalesce(F.url_encode("deviceId"), F.lit("(none)")), F.lit("/"), F.col("batch_no"))


def _push_partitions(endpoint: str | Callable[[str, str], int], min_interval_s: float):
    def push(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = endpoint if callable(endpoint) else http_sender(endpoint)
        last = None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if last is not None:
                    wait = min_interval_s - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                status, error = None, None
                try:
                    status = send(rec["batch_id"], rec["payload"])
                except Exception as exc:  # a failed batch is logged and skipped
                    error = f"{type(exc).__name__}: {exc}"
                    status = getattr(exc, "code", None)
                last = time.monotonic()
                out.append(
                    {
                        "deviceId": rec["deviceId"],
                        "batch_no": int(rec["batch_no"]),
                        "batch_id": rec["batch_id"],
                        "status": status,
                        "ok": status == 200,
                        "sent_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "error": error,
                    }
                )
            yield pd.DataFrame(out, columns=["deviceId", "batch_no", "batch_id", "status", "ok", "sent_at", "error"])

    return push


def push_batches(
    batches: DataFrame,
    endpoint: str | Callable[[str, str], int],
    senders: int | None = None,
    min_interval_s: float = 1.0,
    id_prefix: str = "",
) -> DataFrame:
    """Post each batch's payload; one outcome row per batch.

    ``endpoint`` is an ``http(s)://`` URL, a sender ``(batch_id, payload) ->
    status``, or a folder on any file system that Spark writes to. Each
    partition is one sender that waits ``min_interval_s`` between posts, so the
    request rate is bounded by the number of senders. A failed post is recorded
    and the next batch is sent. A folder gets ``batch_id`` and ``payload`` as
    JSON lines at once; batches that are sent again keep their id.
    """
    frame = batches.select("deviceId", "batch_no", batch_id(id_prefix).alias("batch_id"), "payload")
    if isinstance(endpoint, str) and not endpoint.startswith(("http://", "https://")):
        frame.select("batch_id", "payload").write.mode("append").json(endpoint)
        return frame.select(
            "deviceId", "batch_no", "batch_id", F.lit(200).alias("status"), F.lit(True).alias("ok"),
            F.current_timestamp().alias("sent_at"), F.lit(None).cast("string").alias("error"),
        )
    if senders is None:
        senders = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frame = frame.repartition(senders, "deviceId", "batch_no")
    return frame.mapInPandas(_push_partitions(endpoint, min_interval_s), OUTCOME_DDL)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (cutting its lineage) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_push(spark: SparkSession, folder: str, endpoint: str | None = None, min_interval_s: float = 1.0) -> DataFrame:
    """Push every export batch to the dashboard endpoint; return one outcome row per batch.

    Without an endpoint, batches are delivered to a folder below the job folder.
    """
    root = job_folder(spark, "export_push")
    batches = _materialise(export_batches(spark, folder), posixpath.join(root, "batches"))
    target = endpoint or posixpath.join(root, "delivered")
    return _materialise(push_batches(batches, target, min_interval_s=min_interval_s), posixpath.join(root, "outcomes"))


def register_landed_table(spark: SparkSession, name: str, path: str, schema: str = "landed") -> str:
    """Expose a landed Parquet folder as an external catalog table (idempotent)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    full = f"`{schema}`.`{name}`"
    if not spark.catalog.tableExists(f"{schema}.{name}"):
        spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
    return full


def dashboard_export(
    spark: SparkSession, folder: str, endpoint: str | None = None, min_interval_s: float = 1.0, schema: str = "landed"
) -> DataFrame:
    """Serve and export as one job: read the vehicle table by name, flatten, batch and push.

    Returns the batches; delivery outcomes are written beside them.
    """
    root = job_folder(spark, "dashboard_export")
    # A schema per run, so runs over different folders never read each other's table.
    run_schema = f"{schema}_{posixpath.basename(root.rstrip('/'))}"
    table = register_landed_table(spark, "vehicle_data", posixpath.join(folder, "vehicle_data.parquet"), run_schema)
    rows = flatten_location(spark.table(table))
    batches = _materialise(cut_batches(rows), posixpath.join(root, "batches"))
    target = endpoint or posixpath.join(root, "delivered")
    push_batches(batches, target, min_interval_s=min_interval_s).write.parquet(posixpath.join(root, "outcomes"))
    return batches


# --- topic messages ----------------------------------------------------------


def vehicle_messages(vehicles: DataFrame, topic: str = "vehicle_data") -> DataFrame:
    """Vehicle rows (with an id) as keyed JSON messages, nulls and microseconds kept."""
    rows = vehicles.where(F.col("id").isNotNull())
    fields = {c: F.col(c) for c in FEEDS["vehicle"].columns}
    fields["timestamp"] = time_text(F.col("timestamp"))
    fields["location"] = parse_location(F.col("location"))  # both keys, or null for text that is no object
    return encode_rows(rows, topic, F.col("id"), fields)


def vehicle_message_encode(spark: SparkSession, folder: str, topic: str = "vehicle_data") -> DataFrame:
    """Encode the landed vehicle rows as keyed JSON messages for the vehicle topic."""
    return vehicle_messages(vehicle_table(spark, folder), topic)


def republish_messages(log: DataFrame, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Decoded rows of the five live feeds routed back to their topics as keyed JSON messages.

    One scan of the log: each message is decoded by its own topic's schema
    inside a CASE on the topic, so all five feeds come out of one projection.
    Rows that decode to all nulls are left out.
    """
    live = topics.live()
    rows = log.where(F.col("topic").isin(list(live.values())))
    # Decode each message once, into the column of its own feed.
    rows = rows.select(
        "topic",
        *[F.when(F.col("topic") == t, decoded_struct(F.col("value"), f)).alias(f"__d_{f}") for f, t in live.items()],
    )
    key, value, keep = None, None, None
    for feed, topic in live.items():
        cols = FEEDS[feed].columns
        d = F.col(f"__d_{feed}")
        fields = {}
        for c in cols:
            if c == "timestamp":
                fields[c] = time_text(d.getField(c))
            elif c == "location":
                fields[c] = location_value(d.getField(c))
            else:
                fields[c] = d.getField(c)
        any_value = F.coalesce(F.greatest(*[d.getField(c).isNotNull() for c in cols]), F.lit(False))
        k = d.getField("id") if "id" in cols else F.lit(None).cast("string")
        v = json_object(fields)
        is_topic = F.col("topic") == topic
        key = F.when(is_topic, k) if key is None else key.when(is_topic, k)
        value = F.when(is_topic, v) if value is None else value.when(is_topic, v)
        keep = F.when(is_topic, any_value) if keep is None else keep.when(is_topic, any_value)
    rows = rows.select("topic", key.alias("__key"), value.alias("__value"), keep.alias("__keep"))
    hit = F.struct(
        F.col("topic"), F.col("__key").cast("binary").alias("key"), F.col("__value").cast("binary").alias("value")
    )
    # A generator keeps the decoding in one projection (a filter would be
    # pushed below it and decode every payload again).
    kept = F.when(F.col("__keep"), F.array(hit)).otherwise(
        F.array().cast("array<struct<topic:string,key:binary,value:binary>>")
    )
    return rows.select(F.inline(kept))


def feed_republish(spark: SparkSession, folder: str, topics: TopicRegistry = DEFAULT_TOPICS) -> DataFrame:
    """Route decoded rows of the live feeds back to their topics; return the messages written."""
    root = job_folder(spark, "feed_republish")
    target = MessageTarget(folder=posixpath.join(root, "messages"))
    write_messages(republish_messages(message_log(spark, folder), topics), target)
    return read_message_folder(spark, target.folder)


def failure_messages(records: DataFrame, topic: str = "failures_data") -> DataFrame:
    """Suspension records as keyed failure messages (key: the record's stable id)."""
    fields = {
        "id": F.col("id"),
        "deviceId": F.col("device"),
        "incidentId": F.col("incidentId"),
        "type": F.col("type"),
        "timestamp": time_text(F.col("time")),
        "location": pack_location(),
        "description": F.col("description"),
        "num_failures": F.col("num_failures"),
    }
    return encode_rows(records, topic, F.col("id"), fields)


def weather_messages(enriched: DataFrame, topic: str = "weather_data") -> DataFrame:
    """Enriched track points as keyed weather messages (key: the device)."""
    fields = {
        "temperature": F.col("temperature"),
        "weatherCondition": F.col("weatherCondition"),
        "windSpeed": F.col("windSpeed"),
        "humidity": F.col("humidity"),
        "airQualityIndex": F.col("airQualityIndex"),
        "id": F.col("device"),
        "timestamp": time_text(F.col("time")),
    }
    return encode_rows(enriched, topic, F.col("device"), fields)


def _publish(spark: SparkSession, job: str, messages: DataFrame) -> DataFrame:
    root = job_folder(spark, job)
    target = MessageTarget(folder=posixpath.join(root, "messages"))
    write_messages(messages, target)
    return read_message_folder(spark, target.folder)


def track_failure_messages(spark: SparkSession, folder: str, topic: str = "failures_data") -> DataFrame:
    """Publish suspension records to the failures topic; return the messages written."""
    records = suspension_records(fence_points(spark, folder))
    return _publish(spark, "track_failure_messages", failure_messages(records, topic))


def track_weather_messages(spark: SparkSession, folder: str, topic: str = "weather_data") -> DataFrame:
    """Publish each enriched track point as a weather message; return the messages written."""
    return _publish(spark, "track_weather_messages", weather_messages(enriched_track_points(spark, folder), topic))


def track_replay_publish(
    spark: SparkSession,
    folder: str,
    weather_topic: str = "weather_data",
    failures_topic: str = "failures_data",
    target: MessageTarget | None = None,
) -> DataFrame:
    """Replay the uploaded tracks for the whole fleet as one job: corpus -> enrichment and suspensions -> topics.

    The corpus is parsed once and materialised (lineage cut) so both branches
    reuse it. Malformed files give no points; failed lookups give no readings.
    Messages are written below the job folder and, with a ``target``, sent on
    from there. Returns messages written per topic.
    """
    root = job_folder(spark, "track_replay_publish")
    points = _materialise(track_points(gpx_documents(spark, folder)), posixpath.join(root, "points"))
    pts = points.where(F.col("device").isNotNull() & F.col("time").isNotNull())
    enriched = enrich_with_readings(
        pts.select("file_name", "track_idx", "segment_idx", "point_idx", "device", "time", "latitude", "longitude"),
        parse_weather(weather_responses(spark, folder)),
        parse_air(air_responses(spark, folder)),
        tiebreak=("file_name", "track_idx", "segment_idx", "point_idx"),
    ).select(*ENRICHED_COLUMNS)
    fenced = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "distance_km", geodesic_km("latitude", "longitude", FENCE_CENTRE[0], FENCE_CENTRE[1])
    )
    fenced = fenced.withColumn("inside", F.col("distance_km") <= F.lit(FENCE_RADIUS_KM))
    own = MessageTarget(folder=posixpath.join(root, "messages"))
    write_messages(weather_messages(enriched, weather_topic), own)
    write_messages(failure_messages(suspension_records(fenced), failures_topic), own)
    messages = read_message_folder(spark, own.folder)
    if target is not None:
        write_messages(messages, target)
    return messages_per_topic(messages)


def start_stream_push(
    vehicle_rows: DataFrame,
    endpoint: str | Callable[[str, str], int],
    checkpoint: str,
    outcomes: str,
    batch_size: int = BATCH_SIZE,
    min_interval_s: float = 1.0,
    senders: int | None = None,
):
    """Push a stream of landed vehicle rows to the dashboard, micro-batch by micro-batch.

    Each micro-batch is flattened and cut into ordered batches per device;
    batch ids carry the micro-batch id, so a retried micro-batch posts the
    same ids again rather than new ones. Outcome rows are appended under
    ``outcomes``.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        cut = cut_batches(flatten_location(batch), batch_size)
        sent = push_batches(cut, endpoint, senders=senders, min_interval_s=min_interval_s, id_prefix=f"{batch_id}:")
        sent.withColumn("micro_batch", F.lit(batch_id)).write.mode("append").parquet(outcomes)

    return (
        vehicle_rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(push)
        .trigger(availableNow=True)
        .start()
    )
