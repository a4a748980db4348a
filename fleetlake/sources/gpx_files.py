"""Track points of GPX files of any size, read piece by piece.

Spark cuts each file after every track point and keeps the pieces in order; a
task then feeds them to an incremental XML parser and forgets each point once
it is read. No document is ever held whole, so a track of many gigabytes needs
no more memory than a short one. Any file system that Spark reads will do.
"""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.gpx import GPX_NS, RAW_POINT_DDL, TRACK_EXT_NS, point_fields

#: Pieces end behind a point's closing tag, whatever the prefix of its namespace.
PIECE_END = "trkpt>"
#: Rows with a ``track_idx`` are points. The others close a file: why it was rejected, if it was, a digest of its bytes,
#: and the names of tracks that came after their points.
PARSED_DDL = RAW_POINT_DDL.replace("file_name", "path", 1) + ", error string, digest string, late_names map<int,string>"
_COLUMNS = [c.split()[0] for c in PARSED_DDL.split(", ")]
_POINTS_AT_ONCE = 5_000


class TrackReader:
    """Feeds one document to the parser in pieces and hands out its points as text fields."""

    def __init__(self, ext_ns: str = TRACK_EXT_NS):
        self._parser = ET.XMLPullParser(("start", "end"))
        self._ext_ns = ext_ns
        self._open: list[ET.Element] = []
        self._track = self._segment = self._point = -1
        self._name: str | None = None
        self._named = False
        self.late_names: dict[int, str] = {}

    def _is(self, *tags: str) -> bool:
        """Whether the open elements are exactly these, from the root."""
        return len(self._open) == len(tags) and all(e.tag == f"{{{GPX_NS}}}{t}" for e, t in zip(self._open, tags))

    def feed(self, text: str) -> Iterator[tuple]:
        """The points that end in ``text``. Raises ``ParseError`` where the document is not well-formed."""
        self._parser.feed(text)
        for event, element in self._parser.read_events():
            if event == "start":
                self._open.append(element)
                if self._is("gpx", "trk"):
                    self._track, self._segment, self._name, self._named = self._track + 1, -1, None, False
                elif self._is("gpx", "trk", "trkseg"):
                    self._segment, self._point = self._segment + 1, -1
                continue
            if self._is("gpx", "trk", "trkseg", "trkpt"):
                self._point += 1
                yield self._track, self._segment, self._point, self._name, *point_fields(element, self._ext_ns)
            elif self._is("gpx", "trk", "name") and not self._named:
                self._name, self._named = (element.text or "").strip(), True
                if self._segment >= 0:
                    self.late_names[self._track] = self._name
            self._open.pop()
            if self._open and not (len(self._open) > 3 and self._open[3].tag == f"{{{GPX_NS}}}trkpt"):
                self._open[-1].remove(element)  # read or not needed; only what a point holds is kept until it ends

    def close(self) -> None:
        self._parser.close()
        for _ in self._parser.read_events():
            pass


def _parse_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse the files of a task, whose pieces come in order."""
    path, rows = None, []
    reader = digest = error = None
    size = seen = 0

    def take(piece: bytes) -> None:
        nonlocal error, seen
        seen += len(piece)
        digest.update(piece)
        if error is None:
            try:
                rows.extend((path, *point, None, None, None) for point in reader.feed(piece.decode("utf-8")))
            except (ET.ParseError, UnicodeDecodeError) as failure:
                error = f"not well-formed: {failure}"

    def finish() -> None:
        nonlocal error
        if seen < size:  # the end of the last piece is not part of it
            take(PIECE_END.encode())
        if error is None:
            try:
                reader.close()
            except ET.ParseError as failure:
                error = f"not well-formed: {failure}"
        rows.append((path, *[None] * 11, error, digest.hexdigest(), reader.late_names))

    for frame in frames:
        for at, length, piece in zip(frame["path"], frame["size"], frame["piece"]):
            if at != path:
                if path is not None:
                    finish()
                path, size, seen, reader, digest, error = at, length, 0, TrackReader(), hashlib.sha256(), None
            else:
                take(PIECE_END.encode())
            take(piece)
            if len(rows) >= _POINTS_AT_ONCE:
                yield pd.DataFrame(rows, columns=_COLUMNS).astype(object)
                rows.clear()
    if path is not None:
        finish()
    yield pd.DataFrame(rows, columns=_COLUMNS).astype(object)


def parse_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Points and one closing row for each non-empty file of ``paths``, as ``PARSED_DDL``.

    ``path`` is the file's ``_metadata.file_path``.
    """
    plain = [re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]  # names, not patterns
    pieces = spark.read.option("lineSep", PIECE_END).text(plain).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("piece"),
    )
    in_order = pieces.repartition("path").sortWithinPartitions("path", "block", "place")
    return in_order.select("path", "size", "piece").mapInPandas(_parse_pieces, PARSED_DDL)
