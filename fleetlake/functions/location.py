"""Location columns: the JSON text at rest and the struct on the wire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.json_text import is_json, parse_object

COORDINATES = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])


def parse_location(text: Column) -> Column:
    """Parse location text into ``struct<latitude, longitude>``.

    A JSON object gives its two numbers (each null if missing or not a
    number). Null text, text that is not a JSON object (such as ``36.7,-4.4``)
    and malformed text give null fields.
    """
    return parse_object(text, COORDINATES)


def flatten_location(df: DataFrame, column: str = "location") -> DataFrame:
    """Replace a JSON location column by ``latitude`` and ``longitude``.

    The two columns are appended after the others, which keep their order. A
    frame without the column is returned unchanged.
    """
    if column not in df.columns:
        return df
    parsed = parse_location(F.col(column))
    return df.withColumns(
        {"latitude": parsed.getField("latitude"), "longitude": parsed.getField("longitude")}
    ).drop(column)


def pack_location(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Nest a flat coordinate pair as ``struct<latitude, longitude>`` (never null)."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    return F.struct(lat.cast("double").alias("latitude"), lon.cast("double").alias("longitude"))


def location_value(text: Column) -> Column:
    """Location text as a JSON value for output: an object with all its keys, other text as a string, null as null."""
    is_object = is_json(text) & F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))
    in_array = F.to_json(F.array(text))  # ["..."], which escapes the text
    quoted = F.substring(in_array, F.lit(2), F.length(in_array) - 2)
    return F.when(text.isNotNull(), F.try_parse_json(F.when(is_object, text).otherwise(quoted)))
