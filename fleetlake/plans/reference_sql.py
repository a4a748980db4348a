"""Reference SQL (DuckDB) that states what several jobs return.

Each constant is one DuckDB statement over the raw tables registered as
views under their own names (``feed_messages``, ``vehicle_data``,
``weather_responses``, ``air_responses``). The statements restate the
decode rules independently of the Spark code: JSON types are read with
``json_type``, undecodable payloads give all-null rows, zoneless times are
UTC. Tests run a job and its statement over the same small tables and
compare the results. Jobs that need geodesic distances or XML have no
statement here; they are checked against brute-force references instead.
"""

from __future__ import annotations

from fleetlake.schemas import FEEDS, WIDE_WEATHER_DDL, ddl_schema

_NUM = "('DOUBLE','BIGINT','UBIGINT')"
_INT = "('BIGINT','UBIGINT')"


def _ts(expr: str) -> str:
    """ISO-8601 text to a UTC timestamp: offsets honoured, zoneless read as UTC."""
    return (
        f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
        f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) ELSE TRY_CAST({expr} AS TIMESTAMP) END"
    )


def _field(obj: str, name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type({obj}, {path})"
    if kind == "string":
        return (
            f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string({obj}, {path}) "
            f"WHEN {jt} IS NULL OR {jt} = 'NULL' THEN NULL ELSE json_extract({obj}, {path})::VARCHAR END"
        )
    if kind == "double":
        return f"CASE WHEN {jt} IN {_NUM} THEN json_extract({obj}, {path})::DOUBLE END"
    if kind == "integer":
        v = f"json_extract({obj}, {path})"
        return f"CASE WHEN {jt} IN {_INT} AND TRY_CAST({v} AS INTEGER) IS NOT NULL THEN {v}::INTEGER END"
    if kind == "timestamp":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN {_ts(f'json_extract_string({obj}, {path})')} END"
    raise ValueError(kind)


def _payload(source: str = "feed_messages", where: str = "TRUE") -> str:
    """Messages with ``o``: the payload text when it is UTF-8 holding a JSON object, else null."""
    return (
        f"(SELECT *, CASE WHEN json_valid(__t) THEN CASE WHEN json_type(__t) = 'OBJECT' THEN __t END END AS o "
        f"FROM (SELECT *, try(decode(value)) AS __t FROM {source} WHERE {where}))"
    )


def decoded_sql(feed: str, keep: tuple[str, ...] = (), ddl: str | None = None) -> str:
    """SELECT of one feed's decoded rows from ``feed_messages``."""
    f = FEEDS[feed]
    schema = ddl_schema(ddl) if ddl else f.schema
    cols = []
    for fld in schema.fields:
        expr = _field("o", fld.name, fld.dataType.typeName())
        if feed == "failures" and fld.name == "deviceId" and ddl is None:
            expr = f"CASE WHEN o IS NOT NULL THEN coalesce({expr}, json_extract_string(o, '$.\"deviceID\"')) END"
        cols.append(f"{expr} AS \"{fld.name}\"")
    front = "".join(f'"{k}", ' for k in keep)
    return f"SELECT {front}{', '.join(cols)} FROM {_payload(where=f'topic = {chr(39)}{f.topic}{chr(39)}')}"


def _loc(text: str, field: str) -> str:
    path = f"'$.{field}'"
    obj = f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"
    return f"CASE WHEN json_type({obj}, {path}) IN {_NUM} THEN json_extract({obj}, {path})::DOUBLE END"


def _hierarchy(ts: str) -> str:
    return (
        f"strftime({ts}, '%Y-%m-%d') AS \"Date\", hour({ts})::INTEGER AS \"Hour\", "
        f"minute({ts})::INTEGER AS \"Minute\", second({ts})::INTEGER AS \"Second\""
    )


VEHICLE_DASHBOARD_SQL = f"""
SELECT id, deviceId, timezone('UTC', "timestamp") AS "timestamp", speed, direction, make, model, year, fuelType,
       {_loc('location', 'latitude')} AS latitude, {_loc('location', 'longitude')} AS longitude,
       {_hierarchy("timezone('UTC', \"timestamp\")")}
FROM vehicle_data
"""

TIME_HIERARCHY_SQL = f"""
SELECT id, "timestamp", {_hierarchy('"timestamp"')} FROM ({decoded_sql('vehicle')})
"""

LOCATION_FLATTEN_SQL = f"""
SELECT id, deviceId, incidentId, type, "timestamp", status, description,
       {_loc('location', 'latitude')} AS latitude, {_loc('location', 'longitude')} AS longitude
FROM ({decoded_sql('emergency')})
"""

VEHICLE_FEED_INGEST_SQL = decoded_sql("vehicle")
GPS_FEED_INGEST_SQL = decoded_sql("gps")
TRAFFIC_FEED_INGEST_SQL = decoded_sql("traffic")
WEATHER_FEED_INGEST_SQL = decoded_sql("weather")
EMERGENCY_FEED_INGEST_SQL = decoded_sql("emergency")
FAILURE_FEED_INGEST_SQL = decoded_sql("failures")
WIDE_WEATHER_FEED_DECODE_SQL = decoded_sql("weather", ddl=WIDE_WEATHER_DDL)

VEHICLE_LANDING_BY_DATE_SQL = f"""
SELECT *, CAST("timestamp" AS DATE) AS event_date FROM ({decoded_sql('vehicle')})
"""

MULTI_FEED_INGEST_SQL = """
SELECT topic, count(*) AS landed_rows FROM feed_messages
WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')
GROUP BY topic
"""

STREAM_DEDUPLICATED_INGEST_SQL = f"""
SELECT DISTINCT ON (id) * FROM ({decoded_sql('vehicle')}) WHERE id IS NOT NULL
"""

MESSAGE_DEDUP_SQL = """
SELECT topic, min(struct_pack(p := "partition", f := "offset")).p AS "partition",
       min(struct_pack(p := "partition", f := "offset")).f AS "offset", count(*)::INTEGER AS copies
FROM feed_messages WHERE value IS NOT NULL
GROUP BY topic, key, value
"""

_EVENT_TIME = _field("o", "timestamp", "timestamp")
_LIVE = "('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')"

LATE_ROW_AUDIT_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", {_EVENT_TIME} AS event_time
  FROM {_payload(where=f"topic IN {_LIVE}")}
), w AS (
  SELECT *, max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
  FROM m
)
SELECT topic, "partition", "offset", event_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS delay_s
FROM w WHERE event_time IS NOT NULL AND event_time < watermark
"""

_DECLARED = ", ".join(
    f"('{f.topic}', '{k}')" for f in FEEDS.values() for k in f.columns + list(f.extra_keys)
)

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH k AS (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(o)) AS json_key
  FROM {_payload()} WHERE o IS NOT NULL
), declared(topic, json_key) AS (VALUES {_DECLARED})
SELECT k.topic, k.json_key, count(*) AS messages, bool_or(d.topic IS NOT NULL) AS in_schema
FROM k LEFT JOIN declared d ON d.topic = k.topic AND d.json_key = k.json_key
GROUP BY k.topic, k.json_key
"""

FEED_QUALITY_HOURLY_SQL = f"""
WITH m AS (
  SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, o IS NOT NULL AS ok,
         {_EVENT_TIME} AS et, timezone('UTC', "timestamp") AS bt
  FROM {_payload()}
)
SELECT topic, hour, count(*) AS messages,
       count(*) FILTER (WHERE NOT ok) AS undecodable,
       count(*) FILTER (WHERE ok AND et IS NULL) AS no_event_time,
       count(*) FILTER (WHERE (epoch_us(bt) - epoch_us(et)) > 120000000) AS late,
       max((epoch_us(bt) - epoch_us(et)) / 1e6) AS max_delay_s
FROM m GROUP BY topic, hour
"""

_GPS = decoded_sql("gps")

TOP_SPEED_DEVICES_SQL = f"""
WITH d AS (SELECT deviceId, max(speed) AS max_speed FROM ({_GPS})
           WHERE deviceId IS NOT NULL AND speed IS NOT NULL GROUP BY deviceId)
SELECT rank::INTEGER AS rank, deviceId, max_speed FROM (
  SELECT row_number() OVER (ORDER BY max_speed DESC, deviceId ASC) AS rank, * FROM d) WHERE rank <= 10
"""

POSITION_GRID_HEATMAP_SQL = f"""
SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
       count(*) AS points, count(DISTINCT deviceId) AS devices, avg(speed) AS avg_speed
FROM (SELECT DISTINCT * FROM ({_GPS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY ALL
"""

CAMERA_SIGHTINGS_HOURLY_SQL = f"""
SELECT cameraId, date_trunc('hour', "timestamp") AS hour, count(*) AS sightings, count(DISTINCT deviceId) AS devices
FROM (SELECT DISTINCT * FROM ({decoded_sql('traffic')}) WHERE cameraId IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY ALL
"""

DEVICE_PROFILE_SQL = f"""
SELECT deviceId, regexp_replace(l.make, '^\\s+|\\s+$', '', 'g') AS make, l.model AS model, l.year AS year,
       l.fuelType AS fuelType, messages, first_seen, last_seen
FROM (
  SELECT deviceId,
         arg_max(struct_pack(make := make, model := model, year := year, fuelType := fuelType),
                 struct_pack(t := "timestamp", i := coalesce(id, ''))) AS l,
         count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM ({decoded_sql('vehicle')}) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY deviceId)
"""

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

INCIDENT_CURRENT_STATE_SQL = f"""
WITH e AS (
  SELECT * FROM ({decoded_sql('emergency')})
  WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL
    AND lower({_STRIP.format(x='type')}) NOT IN ('', 'none')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY incidentId ORDER BY "timestamp" DESC,
           CASE status WHEN 'Resolved' THEN 2 WHEN 'Active' THEN 1 ELSE 0 END DESC, id ASC NULLS LAST) AS rn,
         min("timestamp") OVER (PARTITION BY incidentId) AS first_reported,
         max("timestamp") OVER (PARTITION BY incidentId) AS last_update,
         count(DISTINCT id) OVER (PARTITION BY incidentId) AS updates
  FROM e
)
SELECT incidentId,
       upper(substr({_STRIP.format(x='type')}, 1, 1)) || lower(substr({_STRIP.format(x='type')}, 2)) AS type,
       status, deviceId, {_loc('location', 'latitude')} AS latitude, {_loc('location', 'longitude')} AS longitude,
       first_reported, last_update, updates
FROM r WHERE rn = 1
"""

INCIDENT_COUNTS_DAILY_SQL = f"""
SELECT CAST(first_reported AS DATE) AS day, type, count(*) AS incidents,
       count(*) FILTER (WHERE status = 'Resolved') AS resolved,
       count(*) FILTER (WHERE status = 'Active') AS active,
       avg(updates::DOUBLE) AS avg_updates
FROM ({INCIDENT_CURRENT_STATE_SQL}) GROUP BY ALL
"""

_GPS_POINTS = f"(SELECT DISTINCT * FROM ({_GPS}) WHERE deviceId IS NOT NULL AND \"timestamp\" IS NOT NULL)"

HARSH_SPEED_EVENTS_SQL = f"""
WITH p AS (
  SELECT *, lag("timestamp") OVER w AS pt, lag(speed) OVER w AS prev_speed
  FROM {_GPS_POINTS} WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST)
), r AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(pt)) / 1e6 AS gap FROM p
)
SELECT deviceId, "timestamp", id, prev_speed, speed, (speed - prev_speed) / gap AS rate_kmh_per_s
FROM r WHERE gap > 0 AND gap <= 10 AND speed IS NOT NULL AND prev_speed IS NOT NULL
  AND abs((speed - prev_speed) / gap) > 10
"""

STOP_DETECTION_SQL = f"""
WITH p AS (
  SELECT *, coalesce(speed < 1, false) AS slow,
         lag("timestamp") OVER w AS pt, lag(coalesce(speed < 1, false)) OVER w AS prev_slow
  FROM {_GPS_POINTS} WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST)
), s AS (
  SELECT *, sum(CASE WHEN slow AND (pt IS NULL OR epoch_us("timestamp") - epoch_us(pt) > 300000000 OR NOT prev_slow)
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run_no
  FROM p
), runs AS (
  SELECT deviceId, run_no, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS points,
         arg_min(struct_pack(latitude := latitude, longitude := longitude),
                 struct_pack(t := "timestamp", i := coalesce(id, ''))) AS f
  FROM s WHERE slow GROUP BY deviceId, run_no
)
SELECT deviceId, start_time, end_time, points, f.latitude AS latitude, f.longitude AS longitude FROM runs
WHERE epoch_us(end_time) - epoch_us(start_time) >= 60000000
"""

STREAM_LATEST_POSITION_SQL = f"""
SELECT deviceId, r."timestamp", r.id, r.latitude, r.longitude, r.speed FROM (
  SELECT deviceId, arg_max(struct_pack("timestamp" := "timestamp", id := id, latitude := latitude,
                                       longitude := longitude, speed := speed),
                           struct_pack(t := "timestamp", i := coalesce(id, ''))) AS r
  FROM ({_GPS}) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY deviceId)
"""

STREAM_REFRESH_POINTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT deviceId, "timestamp", id, latitude, longitude,
         row_number() OVER (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY deviceId ORDER BY "timestamp"
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '599999999 microseconds' FOLLOWING) AS before_next
  FROM ({_GPS}) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
), kept(deviceId, rn) AS (
  SELECT deviceId, 1 FROM p WHERE rn = 1
  UNION ALL
  SELECT p.deviceId, p.before_next + 1 FROM kept JOIN p ON p.deviceId = kept.deviceId AND p.rn = kept.rn
)
SELECT p.deviceId, p."timestamp", p.id, p.latitude, p.longitude
FROM kept JOIN p ON p.deviceId = kept.deviceId AND p.rn = kept.rn
"""

STREAM_FEED_COUNTS_WINDOWED_SQL = f"""
WITH m AS (SELECT topic, {_EVENT_TIME} AS et FROM {_payload(where=f"topic IN {_LIVE}")})
SELECT topic, time_bucket(INTERVAL 5 MINUTE, et) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, et) + INTERVAL 5 MINUTE AS window_end, count(*) AS messages
FROM m WHERE et IS NOT NULL GROUP BY ALL
"""

# --- lookup logs ---------------------------------------------------------------

_OBJ_BODY = "CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS body"
_HUM = "json_extract(body, '$.main.humidity')::DOUBLE"

WEATHER_READINGS_SQL = f"""
WITH d AS (SELECT deviceId, "timestamp", status, {_OBJ_BODY} FROM (
           SELECT DISTINCT deviceId, timezone('UTC', "timestamp") AS "timestamp", status, body AS raw
           FROM weather_responses)),
c AS (
  SELECT *, coalesce(status = 200 AND body IS NOT NULL
            AND json_type(body, '$.main.temp') IN {_NUM}
            AND json_type(body, '$.weather[0].main') = 'VARCHAR'
            AND json_type(body, '$.wind.speed') IN {_NUM}
            AND json_type(body, '$.main.humidity') IN {_NUM}
            AND {_HUM} = floor({_HUM}) AND {_HUM} BETWEEN -2147483648 AND 2147483647, false) AS ok
  FROM d
)
SELECT deviceId, "timestamp", status, ok,
       CASE WHEN ok THEN json_extract(body, '$.main.temp')::DOUBLE END AS temperature,
       CASE WHEN ok THEN json_extract_string(body, '$.weather[0].main') END AS weatherCondition,
       CASE WHEN ok THEN json_extract(body, '$.wind.speed')::DOUBLE END AS windSpeed,
       CASE WHEN ok THEN {_HUM}::INTEGER END AS humidity
FROM c
"""

_AQI = "json_extract(body, '$.list[0].main.aqi')::DOUBLE"

AIR_QUALITY_READINGS_SQL = f"""
WITH d AS (SELECT deviceId, "timestamp", status, {_OBJ_BODY} FROM (
           SELECT DISTINCT deviceId, timezone('UTC', "timestamp") AS "timestamp", status, body AS raw
           FROM air_responses)),
c AS (
  SELECT *, coalesce(status = 200 AND body IS NOT NULL AND json_type(body, '$.list') = 'ARRAY'
            AND json_type(body, '$.list[0].main.aqi') IN {_NUM}
            AND {_AQI} = floor({_AQI}) AND {_AQI} BETWEEN -2147483648 AND 2147483647, false) AS ok
  FROM d
)
SELECT deviceId, "timestamp", status, ok, CASE WHEN ok THEN {_AQI}::INTEGER END AS airQualityIndex FROM c
"""

READING_MERGE_SQL = f"""
SELECT coalesce(w.deviceId, a.deviceId) AS deviceId, coalesce(w."timestamp", a."timestamp") AS "timestamp",
       coalesce(w.ok, false) AS weather_ok, coalesce(a.ok, false) AS air_ok,
       w.temperature, w.weatherCondition, w.windSpeed, w.humidity, a.airQualityIndex
FROM ({WEATHER_READINGS_SQL}) w FULL OUTER JOIN ({AIR_QUALITY_READINGS_SQL}) a
  ON w.deviceId = a.deviceId AND w."timestamp" = a."timestamp"
"""

LOOKUP_HEALTH_DAILY_SQL = f"""
WITH r AS (
  SELECT "timestamp", status, ok, 'weather' AS kind FROM ({WEATHER_READINGS_SQL})
  UNION ALL
  SELECT "timestamp", status, ok, 'air_quality' AS kind FROM ({AIR_QUALITY_READINGS_SQL})
)
SELECT CAST("timestamp" AS DATE) AS day, kind, count(*) AS lookups, count(*) FILTER (WHERE ok) AS ok,
       count(*) FILTER (WHERE status = 200) AS status_200, count(*) FILTER (WHERE status <> 200) AS errors
FROM r GROUP BY ALL
"""

WEATHER_CONDITION_HOURLY_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, weatherCondition, count(*) AS readings,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity::DOUBLE) AS avg_humidity, count(DISTINCT deviceId) AS devices
FROM ({WEATHER_READINGS_SQL}) WHERE ok GROUP BY ALL
"""

AIR_QUALITY_DAILY_SQL = f"""
SELECT deviceId, CAST("timestamp" AS DATE) AS day, count(*) AS readings, min(airQualityIndex) AS min_aqi,
       max(airQualityIndex) AS max_aqi, avg(airQualityIndex::DOUBLE) AS avg_aqi,
       min("timestamp") AS first_reading, max("timestamp") AS last_reading
FROM ({AIR_QUALITY_READINGS_SQL}) WHERE ok GROUP BY ALL
"""

GPS_SILENCE_ALERTS_SQL = f"""
WITH p AS (SELECT DISTINCT deviceId, "timestamp" FROM ({_GPS}) WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp") AS nt FROM p)
SELECT deviceId, "timestamp" AS last_seen FROM n
WHERE nt IS NULL OR epoch_us(nt) - epoch_us("timestamp") > 900000000
"""

GPS_WEATHER_ENRICHED_SQL = f"""
WITH p AS (SELECT id, deviceId, "timestamp", latitude, longitude FROM ({_GPS})
           WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT deviceId, "timestamp", temperature, weatherCondition, windSpeed, humidity
      FROM ({WEATHER_READINGS_SQL}) WHERE ok),
a AS (SELECT deviceId, "timestamp", airQualityIndex FROM ({AIR_QUALITY_READINGS_SQL}) WHERE ok)
SELECT p.id, p.deviceId, p."timestamp", p.latitude, p.longitude,
       w.temperature, w.weatherCondition, w.windSpeed, w.humidity, a.airQualityIndex
FROM p ASOF JOIN w ON p.deviceId = w.deviceId AND p."timestamp" >= w."timestamp"
       ASOF JOIN a ON p.deviceId = a.deviceId AND p."timestamp" >= a."timestamp"
"""

TABLE_REGISTRATION_SQL = """
SELECT topic AS table_name, count(*) AS row_count FROM feed_messages
WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')
GROUP BY topic
"""

LANDED_COMPACTION_SQL = """
SELECT id, deviceId, timezone('UTC', "timestamp") AS "timestamp", location, speed, direction, make, model, year, fuelType
FROM vehicle_data
"""

_COORDINATE_TEXT = r"^\s*([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)\s*$"

VEHICLE_CURATED_SQL = f"""
WITH d AS (
  SELECT DISTINCT *, nullif(regexp_replace(make, '^\\s+|\\s+$', '', 'g'), '') AS trimmed FROM vehicle_data
  WHERE coalesce(id, deviceId, "timestamp"::VARCHAR, location, speed::VARCHAR, direction, make, model, year::VARCHAR, fuelType) IS NOT NULL
),
spelling AS (
  SELECT lower(trimmed) AS make_key, trimmed AS make, row_number() OVER (PARTITION BY lower(trimmed) ORDER BY count(*) DESC, trimmed) AS nth
  FROM d WHERE trimmed IS NOT NULL GROUP BY trimmed
)
SELECT d.id, d.deviceId, timezone('UTC', d."timestamp") AS "timestamp",
       coalesce({_loc('location', 'latitude')}, TRY_CAST(regexp_extract(location, '{_COORDINATE_TEXT}', 1) AS DOUBLE)) AS latitude,
       coalesce({_loc('location', 'longitude')}, TRY_CAST(regexp_extract(location, '{_COORDINATE_TEXT}', 2) AS DOUBLE)) AS longitude,
       d.speed, d.direction, s.make, d.model, d.year, d.fuelType
FROM d LEFT JOIN spelling s ON lower(d.trimmed) = s.make_key AND s.nth = 1
"""

DASHBOARD_TIME_ROLLUP_SQL = f"""
WITH v AS (
  SELECT deviceId, CASE WHEN NOT isnan(speed) THEN speed END AS speed, {_hierarchy("timezone('UTC', \"timestamp\")")}
  FROM (SELECT DISTINCT * FROM vehicle_data) WHERE "timestamp" IS NOT NULL
)
SELECT CASE WHEN "Date" IS NULL THEN 'all' WHEN "Hour" IS NULL THEN 'Date' WHEN "Minute" IS NULL THEN 'Hour'
            WHEN "Second" IS NULL THEN 'Minute' ELSE 'Second' END AS level,
       "Date", "Hour", "Minute", "Second", count(*) AS messages, count(DISTINCT deviceId) AS devices,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM v GROUP BY ROLLUP ("Date", "Hour", "Minute", "Second") HAVING count(*) > 0
"""

FAILURE_REASONS_DAILY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day,
       CASE WHEN regexp_matches(description, '^[0-9]+ suspensions: ') THEN regexp_replace(description, '^[0-9]+ suspensions: ', '') END AS reason,
       count(*) AS firings, sum(num_failures)::BIGINT AS suspensions, count(DISTINCT deviceId) AS devices
FROM (SELECT DISTINCT * FROM ({decoded_sql('failures')})) WHERE "timestamp" IS NOT NULL AND num_failures > 0
GROUP BY 1, 2
"""


def _first_of_moment(feed: str, device: str = "deviceId", ddl: str | None = None) -> str:
    """The first message of a feed for each device and time."""
    return (
        f"(SELECT DISTINCT ON ({device}, \"timestamp\") *, {device} AS device FROM ({decoded_sql(feed, ('partition', 'offset'), ddl)}) "
        f"WHERE {device} IS NOT NULL AND \"timestamp\" IS NOT NULL ORDER BY {device}, \"timestamp\", \"partition\", \"offset\")"
    )


LIVE_TELEMETRY_VIEW_SQL = f"""
WITH g AS {_first_of_moment('gps')}, v AS {_first_of_moment('vehicle')}, t AS {_first_of_moment('traffic')},
w AS {_first_of_moment('weather', 'id', 'id string, ' + FEEDS['weather'].ddl)}, e AS {_first_of_moment('emergency')},
k AS (SELECT device, "timestamp" FROM g UNION SELECT device, "timestamp" FROM v UNION SELECT device, "timestamp" FROM t
      UNION SELECT device, "timestamp" FROM w UNION SELECT device, "timestamp" FROM e)
SELECT k.device AS deviceId, k."timestamp", g.latitude, g.longitude, g.speed, g.direction, v.make, v.model, v.fuelType, t.cameraId,
       w.temperature, w.weatherCondition, w.airQualityIndex, e.incidentId, e.type AS incident_type, e.status
FROM k LEFT JOIN g USING (device, "timestamp") LEFT JOIN v USING (device, "timestamp") LEFT JOIN t USING (device, "timestamp")
       LEFT JOIN w USING (device, "timestamp") LEFT JOIN e USING (device, "timestamp")
"""

# Query name -> statement, for the jobs that have one.
REFERENCE_SQL = {
    "vehicle_dashboard": VEHICLE_DASHBOARD_SQL,
    "time_hierarchy": TIME_HIERARCHY_SQL,
    "location_flatten": LOCATION_FLATTEN_SQL,
    "vehicle_feed_ingest": VEHICLE_FEED_INGEST_SQL,
    "gps_feed_ingest": GPS_FEED_INGEST_SQL,
    "traffic_feed_ingest": TRAFFIC_FEED_INGEST_SQL,
    "weather_feed_ingest": WEATHER_FEED_INGEST_SQL,
    "emergency_feed_ingest": EMERGENCY_FEED_INGEST_SQL,
    "failure_feed_ingest": FAILURE_FEED_INGEST_SQL,
    "wide_weather_feed_decode": WIDE_WEATHER_FEED_DECODE_SQL,
    "vehicle_landing_by_date": VEHICLE_LANDING_BY_DATE_SQL,
    "ingest_restart_recovery": VEHICLE_FEED_INGEST_SQL,
    "multi_feed_ingest": MULTI_FEED_INGEST_SQL,
    "table_registration": TABLE_REGISTRATION_SQL,
    "landed_compaction": LANDED_COMPACTION_SQL,
    "message_dedup": MESSAGE_DEDUP_SQL,
    "late_row_audit": LATE_ROW_AUDIT_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "feed_quality_hourly": FEED_QUALITY_HOURLY_SQL,
    "top_speed_devices": TOP_SPEED_DEVICES_SQL,
    "position_grid_heatmap": POSITION_GRID_HEATMAP_SQL,
    "camera_sightings_hourly": CAMERA_SIGHTINGS_HOURLY_SQL,
    "device_profile": DEVICE_PROFILE_SQL,
    "incident_current_state": INCIDENT_CURRENT_STATE_SQL,
    "incident_counts_daily": INCIDENT_COUNTS_DAILY_SQL,
    "harsh_speed_events": HARSH_SPEED_EVENTS_SQL,
    "stop_detection": STOP_DETECTION_SQL,
    "gps_refresh_points": STREAM_REFRESH_POINTS_SQL,
    "gps_silence_alerts": GPS_SILENCE_ALERTS_SQL,
    "gps_weather_enriched": GPS_WEATHER_ENRICHED_SQL,
    "weather_readings": WEATHER_READINGS_SQL,
    "air_quality_readings": AIR_QUALITY_READINGS_SQL,
    "reading_merge": READING_MERGE_SQL,
    "lookup_health_daily": LOOKUP_HEALTH_DAILY_SQL,
    "weather_condition_hourly": WEATHER_CONDITION_HOURLY_SQL,
    "air_quality_daily": AIR_QUALITY_DAILY_SQL,
    "vehicle_curated": VEHICLE_CURATED_SQL,
    "dashboard_time_rollup": DASHBOARD_TIME_ROLLUP_SQL,
    "failure_reasons_daily": FAILURE_REASONS_DAILY_SQL,
    "live_telemetry_view": LIVE_TELEMETRY_VIEW_SQL,
}
