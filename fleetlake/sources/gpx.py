"""GPX 1.1 documents as rows.

Uploaded tracks arrive as whole XML documents in a column. Spark's XML reader
matches elements by local name, but the track extension must be matched by
namespace URI (a heart-rate extension also uses the local name ``speed``), so
each document is parsed by the standard-library XML parser in a grouped
pandas function. The parse only turns XML into text fields; every cast,
window and aggregate afterwards is Spark.

Parallelism comes from the number of files: documents are hash-partitioned
by file name (which also drops listed-twice copies, whose columns are all
equal) and each group holds one document, so memory is bounded by the
largest file, never by a batch of files.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json_text import iso_time

# XML namespaces: GPX 1.1 and the track extension that carries speed (km/h)
# and length (km since the previous point).
GPX_NS = "http://www.topografix.com/GPX/1/1"
TRACK_EXT_NS = "http://schemas.ridelog.invalid/trackext/1"

RAW_POINT_DDL = (
    "file_name string, track_idx int, segment_idx int, point_idx int, device string, "
    "lat string, lon string, ele string, time string, speed string, length string, has_speed boolean"
)
DOC_DDL = (
    "file_name string, well_formed boolean, tracks int, segments int, points int, no_speed int, times array<string>"
)

POINT_COLUMNS = [
    "file_name",
    "track_idx",
    "segment_idx",
    "point_idx",
    "device",
    "latitude",
    "longitude",
    "elevation",
    "time",
    "speed",
    "length",
]


def _q(ns: str, tag: str) -> str:
    return f"{{{ns}}}{tag}"


def _parse(content: str | None):
    """The document root, or None when the content is empty or not well-formed XML."""
    if content is None or content == "":
        return None
    try:
        return ET.fromstring(content)  # text: the encoding its header names no longer applies
    except ET.ParseError:
        return None


def _text(elem) -> str | None:
    if elem is None:
        return None
    return (elem.text or "").strip()


def _extension(point, ext_ns: str, tag: str):
    ext = point.find(_q(GPX_NS, "extensions"))
    if ext is None:
        return None
    return ext.find(_q(ext_ns, tag))


def point_fields(point, ext_ns: str) -> tuple:
    """The fields of one ``trkpt`` element as text, and whether it has a speed."""
    speed, length = _extension(point, ext_ns, "speed"), _extension(point, ext_ns, "length")
    return (
        point.get("lat"), point.get("lon"), _text(point.find(_q(GPX_NS, "ele"))), _text(point.find(_q(GPX_NS, "time"))),
        _text(speed), _text(length), speed is not None,
    )


def _point_rows(file_name: str, root, ext_ns: str) -> list[tuple]:
    rows: list[tuple] = []
    if root is None or root.tag != _q(GPX_NS, "gpx"):
        return rows
    for ti, trk in enumerate(root.findall(_q(GPX_NS, "trk"))):
        name = trk.find(_q(GPX_NS, "name"))
        device = _text(name)
        for si, seg in enumerate(trk.findall(_q(GPX_NS, "trkseg"))):
            for pi, pt in enumerate(seg.findall(_q(GPX_NS, "trkpt"))):
                rows.append((file_name, ti, si, pi, device, *point_fields(pt, ext_ns)))
    return rows


def _points_of_group(ext_ns: str):
    cols = [c.split(" ")[0] for c in RAW_POINT_DDL.split(", ")]

    def parse(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows of one group share the file name and (being copies) the content.
        name, content = pdf["file_name"].iloc[0], pdf["content"].iloc[0]
        return pd.DataFrame(_point_rows(name, _parse(content), ext_ns), columns=cols)

    return parse


def _structure_of_group(ext_ns: str):
    def parse(pdf: pd.DataFrame) -> pd.DataFrame:
        name, root = pdf["file_name"].iloc[0], _parse(pdf["content"].iloc[0])
        row = {"file_name": name, "well_formed": False, "tracks": None, "segments": None, "points": None, "no_speed": None, "times": None}
        if root is not None and root.tag == _q(GPX_NS, "gpx"):
            trks = root.findall(_q(GPX_NS, "trk"))
            segs = [s for t in trks for s in t.findall(_q(GPX_NS, "trkseg"))]
            pts = [p for s in segs for p in s.findall(_q(GPX_NS, "trkpt"))]
            row |= {
                "well_formed": True,
                "tracks": len(trks),
                "segments": len(segs),
                "points": len(pts),
                "no_speed": sum(_extension(p, ext_ns, "speed") is None for p in pts),
                "times": [_text(p.find(_q(GPX_NS, "time"))) for p in pts],
            }
        elif root is not None:
            row["points"] = 0
        return pd.DataFrame([row])

    return parse


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per file name (rows listed twice are equal copies)."""
    return docs.select("file_name", "content").dropDuplicates(["file_name"])


def raw_points(docs: DataFrame, ext_ns: str = TRACK_EXT_NS) -> DataFrame:
    """Track points of every distinct file as text fields, in document positions."""
    return distinct_documents(docs).groupBy("file_name").applyInPandas(_points_of_group(ext_ns), RAW_POINT_DDL)


def track_points(docs: DataFrame, ext_ns: str = TRACK_EXT_NS) -> DataFrame:
    """One typed row per ``trkpt`` inside ``gpx/trk/trkseg``, with 0-based positions.

    Numbers and times are cast JVM-side; a value that does not parse is null.
    Times honour ``Z`` and offsets. ``has_speed`` tells whether the point has
    a speed element in the extension namespace.
    """
    return typed_points(raw_points(docs, ext_ns))


def typed_points(raw: DataFrame) -> DataFrame:
    """Points as text fields (``RAW_POINT_DDL``) with numbers and times."""
    return raw.select(
        "file_name",
        "track_idx",
        "segment_idx",
        "point_idx",
        "device",
        F.col("lat").try_cast("double").alias("latitude"),
        F.col("lon").try_cast("double").alias("longitude"),
        F.col("ele").try_cast("double").alias("elevation"),
        iso_time(F.col("time")).alias("time"),
        F.col("speed").try_cast("double").alias("speed"),
        F.col("length").try_cast("double").alias("length"),
        "has_speed",
    )


def document_structure(docs: DataFrame, ext_ns: str = TRACK_EXT_NS) -> DataFrame:
    """Per distinct file: whether it is GPX 1.1, its counts, and its points' times as text in document order.

    ``points`` is 0 for other XML and null for text that is not XML.
    """
    return distinct_documents(docs).groupBy("file_name").applyInPandas(_structure_of_group(ext_ns), DOC_DDL)
