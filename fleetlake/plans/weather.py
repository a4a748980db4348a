"""Weather and air-quality lookups: requests, readings and as-of enrichment.

Logged lookup responses are parsed as VARIANT, which keeps each value's JSON
type, so "a number at main.temp" or "a whole number at list[0].main.aqi" is
checked exactly. Enrichment is a backward as-of join per device: points and
good readings are unioned and each point takes the latest reading at or
before its time (a reading at the same time counts), carried by the
bucketed ordered scan so a hot device is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.json_text import is_json
from fleetlake.operators.ordered import day_bucket, with_last_non_null
from fleetlake.plans.tracks import points_with_flags, refresh_points
from fleetlake.session import job_folder, reuse
from fleetlake.sources.tables import air_responses, weather_responses

# Default lookup endpoints (current weather and air pollution).
WEATHER_URL = "https://api.openweathermap.org/data/2.5/weather"
AIR_QUALITY_URL = "https://api.openweathermap.org/data/2.5/air_pollution"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _variant_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_number(fv: Column) -> Column:
    return F.coalesce(F.schema_of_variant(fv).rlike(_NUMERIC), F.lit(False))


def _is_whole(fv: Column) -> Column:
    num = F.try_variant_get(fv, "$", "double")
    return _is_number(fv) & F.coalesce(
        (num == F.floor(num)) & num.between(-(2**31), 2**31 - 1), F.lit(False)
    )


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _distinct_lookups(df: DataFrame) -> DataFrame:
    """One row per (deviceId, timestamp): rows logged twice are equal copies."""
    return df.dropDuplicates(["deviceId", "timestamp"])


def parse_weather(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Weather readings from logged responses: ok, temperature, condition, wind, humidity.

    ``distinct=False`` skips collapsing rows logged twice (they are equal), as
    streams do: a repeated reading cannot change a last-good value, and
    de-duplicating a stream without a watermark would keep every key forever.
    """
    rows = (_distinct_lookups(responses) if distinct else responses).withColumn("__v", F.when(is_json(F.col("body")), F.try_parse_json("body")))
    v = F.col("__v")
    temp, cond = _variant_at(v, "$.main.temp"), _variant_at(v, "$.weather[0].main")
    wind, hum = _variant_at(v, "$.wind.speed"), _variant_at(v, "$.main.humidity")
    ok = (
        F.coalesce(F.col("status") == 200, F.lit(False))
        & _is_object(v)
        & _is_number(temp)
        & F.coalesce(F.schema_of_variant(cond) == "STRING", F.lit(False))
        & _is_number(wind)
        & _is_whole(hum)
    )
    rows = rows.withColumn("ok", ok)
    return rows.select(
        "deviceId",
        "timestamp",
        "status",
        "ok",
        F.when(F.col("ok"), F.try_variant_get(temp, "$", "double")).alias("temperature"),
        F.when(F.col("ok"), F.try_variant_get(cond, "$", "string")).alias("weatherCondition"),
        F.when(F.col("ok"), F.try_variant_get(wind, "$", "double")).alias("windSpeed"),
        F.when(F.col("ok"), F.try_variant_get(hum, "$", "double").cast("int")).alias("humidity"),
    )


def parse_air(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Air-quality readings: ok when status 200 and a non-empty list with a whole aqi first."""
    rows = (_distinct_lookups(responses) if distinct else responses).withColumn("__v", F.when(is_json(F.col("body")), F.try_parse_json("body")))
    v = F.col("__v")
    aqi = _variant_at(v, "$.list[0].main.aqi")
    is_list = F.coalesce(F.schema_of_variant(_variant_at(v, "$.list")).startswith("ARRAY"), F.lit(False))
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & _is_object(v) & is_list & _is_whole(aqi)
    rows = rows.withColumn("ok", ok)
    return rows.select(
        "deviceId",
        "timestamp",
        "status",
        "ok",
        F.when(F.col("ok"), F.try_variant_get(aqi, "$", "double").cast("int")).alias("airQualityIndex"),
    )


def weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature, condition, wind speed and humidity of each logged weather lookup that succeeded."""
    return parse_weather(weather_responses(spark, folder))


def air_quality_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Air-quality index of each logged air-pollution lookup that succeeded with a non-empty list."""
    return parse_air(air_responses(spark, folder))


def reading_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Weather and air-quality halves of each lookup merged into one record per device and time."""
    w = weather_readings(spark, folder).withColumnRenamed("ok", "weather_ok").drop("status")
    a = air_quality_readings(spark, folder).withColumnRenamed("ok", "air_ok").drop("status")
    merged = w.join(a, on=["deviceId", "timestamp"], how="full_outer")
    return merged.select(
        "deviceId",
        "timestamp",
        F.coalesce("weather_ok", F.lit(False)).alias("weather_ok"),
        F.coalesce("air_ok", F.lit(False)).alias("air_ok"),
        "temperature",
        "weatherCondition",
        "windSpeed",
        "humidity",
        "airQualityIndex",
    )


def lookup_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lookups per kind: requests, usable replies, status-200 replies and errors."""
    w = weather_readings(spark, folder).select("timestamp", "status", "ok", F.lit("weather").alias("kind"))
    a = air_quality_readings(spark, folder).select("timestamp", "status", "ok", F.lit("air_quality").alias("kind"))
    rows = w.unionByName(a)
    return rows.groupBy(F.to_date("timestamp").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
        F.count(F.when(F.col("status") == 200, 1)).alias("status_200"),
        F.count(F.when(F.col("status") != 200, 1)).alias("errors"),
    )


def weather_condition_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary of good weather readings per condition."""
    w = weather_readings(spark, folder).where(F.col("ok"))
    return w.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "weatherCondition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("avg_humidity"),
        F.countDistinct("deviceId").alias("devices"),
    )


def air_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air-quality exposure per device from good readings."""
    a = air_quality_readings(spark, folder).where(F.col("ok"))
    return a.groupBy("deviceId", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("airQualityIndex").alias("min_aqi"),
        F.max("airQualityIndex").alias("max_aqi"),
        F.avg(F.col("airQualityIndex").cast("double")).alias("avg_aqi"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


# --- as-of enrichment --------------------------------------------------------

WEATHER_FIELDS = ["temperature", "weatherCondition", "windSpeed", "humidity"]


def enrich_with_readings(
    points: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    device: str = "device",
    time: str = "time",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Attach to each point the latest ok weather and ok air reading of its device at or before its time.

    The two halves are chosen independently (they may come from different
    lookups); failed lookups never replace a good value; there is no
    staleness limit. Points lacking either half are dropped. ``points`` keeps
    all its columns; ``weather`` / ``air`` are reading tables with
    ``deviceId``, ``timestamp`` and ``ok``.
    """
    w = weather.where(F.col("ok")).select(
        F.col("deviceId").alias(device),
        F.col("timestamp").alias(time),
        F.struct(*WEATHER_FIELDS).alias("__w"),
    )
    a = air.where(F.col("ok")).select(
        F.col("deviceId").alias(device),
        F.col("timestamp").alias(time),
        F.struct("airQualityIndex").alias("__a"),
    )
    pts = points.withColumn("__is_point", F.lit(True))
    # Readings sort before points at the same time, so a point sees a reading
    # taken at its own instant.
    union = pts.unionByName(w, allowMissingColumns=True).unionByName(a, allowMissingColumns=True)
    union = union.withColumn("__rank", F.when(F.col("__is_point"), 1).otherwise(0))
    order = [F.col(time), F.col("__rank"), *[F.col(c) for c in tiebreak]]
    carried = with_last_non_null(
        union,
        [device],
        order,
        {"__lw": F.col("__w"), "__la": F.col("__a")},
        day_bucket(time),
    )
    out = carried.where(F.col("__is_point") & F.col("__lw").isNotNull() & F.col("__la").isNotNull())
    return out.select(
        *points.columns,
        *[F.col(f"__lw.{c}").alias(c) for c in WEATHER_FIELDS],
        F.col("__la.airQualityIndex").alias("airQualityIndex"),
    )


def enriched_track_points(spark: SparkSession, folder: str) -> DataFrame:
    """Track points (with speed) enriched with the latest good readings of their device."""
    pts = reuse(points_with_flags(spark, folder)).where(F.col("device").isNotNull() & F.col("time").isNotNull())
    pts = pts.select(
        "file_name", "track_idx", "segment_idx", "point_idx", "device", "time", "latitude", "longitude", "speed"
    )
    return enrich_with_readings(
        pts,
        weather_readings(spark, folder),
        air_quality_readings(spark, folder),
        tiebreak=("file_name", "track_idx", "segment_idx", "point_idx"),
    )


ENRICHED_COLUMNS = [
    "file_name",
    "track_idx",
    "segment_idx",
    "point_idx",
    "device",
    "time",
    "latitude",
    "longitude",
    "temperature",
    "weatherCondition",
    "windSpeed",
    "humidity",
    "airQualityIndex",
]


def weather_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every track point with its device's latest good weather and air quality at or before its time."""
    return enriched_track_points(spark, folder).select(*ENRICHED_COLUMNS)


def speed_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Riding speed compared across weather conditions, over enriched track points."""
    e = enriched_track_points(spark, folder)
    return e.groupBy("weatherCondition").agg(
        F.count(F.lit(1)).alias("points"),
        F.count("speed").alias("with_speed"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("temperature").alias("avg_temperature"),
        F.countDistinct("device").alias("devices"),
    )


# --- lookup requests ---------------------------------------------------------


@F.pandas_udf(T.StringType())
def shortest_decimal(x: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double (positional notation)."""
    return x.map(lambda v: None if pd.isna(v) else np.format_float_positional(v, unique=True, trim="-"))


def lookup_requests(
    spark: SparkSession,
    folder: str,
    weather_url: str = WEATHER_URL,
    air_quality_url: str = AIR_QUALITY_URL,
) -> DataFrame:
    """Weather and air-quality lookup URLs for every refresh point; the access key is never a column."""
    pts = refresh_points(spark, folder).select(
        "device", "time", shortest_decimal("latitude").alias("lat"), shortest_decimal("longitude").alias("lon")
    )
    query = F.concat(F.lit("?lat="), F.col("lat"), F.lit("&lon="), F.col("lon"))
    kinds = F.array(
        F.struct(F.lit("weather").alias("kind"), F.concat(F.lit(weather_url), query, F.lit("&units=metric")).alias("url")),
        F.struct(F.lit("air_quality").alias("kind"), F.concat(F.lit(air_quality_url), query).alias("url")),
    )
    return pts.select("device", "time", F.inline(kinds))


# --- fetching lookups --------------------------------------------------------

RESPONSE_DDL = "deviceId string, timestamp timestamp, kind string, status int, body string, fetched_at timestamp"


def http_fetcher(api_key: str, timeout_s: float = 30.0):
    """GET a lookup URL with the access key appended; returns (status, body text)."""
    import urllib.error
    import urllib.request

    def fetch(url: str) -> tuple[int | None, str | None]:
        full = f"{url}&appid={api_key}" if "?" in url else f"{url}?appid={api_key}"
        try:
            with urllib.request.urlopen(full, timeout=timeout_s) as resp:
                return int(resp.status), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", "replace")

    return fetch


#: Answers lookup requests: given ``device``, ``time``, ``kind`` and ``url``, returns rows of ``RESPONSE_DDL``,
#: with null status and body for a request that failed.
Fetcher = Callable[[DataFrame], DataFrame]


def _fetch_partitions(get, min_interval_s: float):
    import time as _time

    def run(batches):
        last = None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if last is not None and min_interval_s > 0:
                    wait = min_interval_s - (_time.monotonic() - last)
                    if wait > 0:
                        _time.sleep(wait)
                try:
                    status, body = get(rec["url"])
                except Exception:  # an unreachable service is a failed lookup, not a failed job
                    status, body = None, None
                last = _time.monotonic()
                out.append(
                    {
                        "deviceId": rec["device"],
                        "timestamp": rec["time"],
                        "kind": rec["kind"],
                        "status": status,
                        "body": body,
                        "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                    }
                )
            yield pd.DataFrame(out, columns=["deviceId", "timestamp", "kind", "status", "body", "fetched_at"])

    return run


def service_fetcher(get, min_interval_s: float = 0.0, senders: int | None = None) -> Fetcher:
    """Ask an outside service through ``get(url) -> (status, body)``, such as ``http_fetcher``.

    ``get`` adds the access key itself, so the key never becomes a column. Each
    of the ``senders`` partitions fetches sequentially, ``min_interval_s``
    apart, which bounds the request rate.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        if senders:
            requests = requests.repartition(senders, "device", "time")
        return requests.mapInPandas(_fetch_partitions(get, min_interval_s), RESPONSE_DDL)

    return fetch


def replay_fetcher(weather: DataFrame, air: DataFrame) -> Fetcher:
    """Answer from logged responses: the device's latest of the asked kind at or before the request.

    Error answers are answers like any other. A request without one fails.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        kinds = {"weather": weather, "air_quality": air}
        asked = requests.select(F.col("device").alias("deviceId"), F.col("time").alias("timestamp"), "kind", F.lit(1).alias("asked"))
        rows = asked
        for kind, log in kinds.items():
            answer = F.struct("status", "body", F.col("timestamp").alias("fetched_at"))
            logged = _distinct_lookups(log).select("deviceId", "timestamp", F.lit(kind).alias("kind"), F.lit(0).alias("asked"), answer.alias("answer"))
            rows = rows.unionByName(logged, allowMissingColumns=True)
        rows = with_last_non_null(
            rows, ["deviceId", "kind"], ["timestamp", "asked"], {"latest": F.col("answer")}, day_bucket("timestamp")
        )
        return rows.where(F.col("asked") == 1).select("deviceId", "timestamp", "kind", "latest.status", "latest.body", "latest.fetched_at")

    return fetch


def store_lookups(requests: DataFrame, fetcher: Fetcher, out: str) -> DataFrame:
    """Send ``requests`` to ``fetcher`` and store status and body per request under ``out``.

    Responses are written once and read back, so a reader never repeats a
    request; failed lookups are stored like any other response.
    """
    fetcher(requests).write.mode("error").parquet(out)
    return requests.sparkSession.read.parquet(out)


def fetch_lookups(
    requests: DataFrame, get, out: str, min_interval_s: float = 0.0, senders: int | None = None
) -> DataFrame:
    """Fetch every lookup request from an outside service and store the responses under ``out``."""
    return store_lookups(requests, service_fetcher(get, min_interval_s, senders), out)


def lookup_fetch_replay(spark: SparkSession, folder: str, fetcher: Fetcher | None = None) -> DataFrame:
    """Status and body of every lookup request, stored before anything reads them.

    Without a ``fetcher`` the logged responses are replayed.
    """
    fetcher = fetcher or replay_fetcher(weather_responses(spark, folder), air_responses(spark, folder))
    stored = store_lookups(lookup_requests(spark, folder), fetcher, job_folder(spark, "lookup_fetch_replay"))
    return stored.select(F.col("deviceId").alias("device"), F.col("timestamp").alias("time"), "kind", "status", "body")
