"""Feed schemas and the topic registry.

Each feed is a stream of UTF-8 JSON objects read against a fixed,
all-nullable schema: unknown keys are ignored, absent keys give null, keys
match case-sensitively. The same registry serves reading (ingest) and writing
(republishing), so a renamed topic is renamed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column layouts of the feeds, in schema order.
VEHICLE_DDL = (
    "id string, deviceId string, timestamp timestamp, location string, speed double, "
    "direction string, make string, model string, year int, fuelType string"
)
GPS_DDL = (
    "id string, deviceId string, timestamp timestamp, speed double, direction string, "
    "latitude double, longitude double, vehicleType string"
)
TRAFFIC_DDL = (
    "id string, deviceId string, cameraId string, location string, timestamp timestamp, "
    "snapshot string"
)
WEATHER_DDL = (
    "temperature double, weatherCondition string, windSpeed double, humidity int, "
    "airQualityIndex int, timestamp timestamp"
)
EMERGENCY_DDL = (
    "id string, deviceId string, incidentId string, type string, timestamp timestamp, "
    "location string, status string, description string"
)
FAILURE_DDL = (
    "id string, deviceId string, incidentId string, type string, timestamp timestamp, "
    "location string, description string, num_failures int"
)
WIDE_WEATHER_DDL = (
    "id string, deviceId string, location string, timestamp timestamp, temperature double, "
    "weatherCondition string, precipitation double, windSpeed double, humidity int, "
    "airQualityIndex double"
)

# Raw message log (broker records).
MESSAGE_LOG_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


_FLAT_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat ``name type, ...`` layout as a StructType (all fields nullable).

    Flat layouts are read without a running session; nested ones go through
    Spark's parser.
    """
    fields = []
    for part in ddl.split(","):
        name, _, kind = part.strip().partition(" ")
        if kind.strip() not in _FLAT_TYPES:
            return T.StructType.fromDDL(ddl)
        fields.append(T.StructField(name, _FLAT_TYPES[kind.strip()], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Feed:
    """One feed: its name, default topic and column layout."""

    name: str
    topic: str
    ddl: str
    live: bool = True
    # Payload keys accepted besides the schema columns (weather carries the
    # device in ``id``, failures spell the device ``deviceID``).
    extra_keys: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return ddl_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FEEDS: dict[str, Feed] = {
    "vehicle": Feed("vehicle", "vehicle_data", VEHICLE_DDL),
    "gps": Feed("gps", "gps_data", GPS_DDL),
    "traffic": Feed("traffic", "traffic_data", TRAFFIC_DDL),
    "weather": Feed("weather", "weather_data", WEATHER_DDL, extra_keys=("id",)),
    "emergency": Feed("emergency", "emergency_data", EMERGENCY_DDL),
    "failures": Feed("failures", "failures_data", FAILURE_DDL, live=False),
}

LIVE_FEEDS = tuple(name for name, feed in FEEDS.items() if feed.live)


@dataclass
class TopicRegistry:
    """Feed name -> topic name, defaulting to the standard topics."""

    topics: dict[str, str] = field(default_factory=lambda: {n: f.topic for n, f in FEEDS.items()})

    def topic(self, feed: str) -> str:
        return self.topics[feed]

    def live(self) -> dict[str, str]:
        return {name: self.topics[name] for name in LIVE_FEEDS}


DEFAULT_TOPICS = TopicRegistry()
