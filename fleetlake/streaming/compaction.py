"""Landed tables that are compacted while their streams still write.

A landed table is read by name. The name is a view over a partitioned table
whose partitions are pieces: what one micro-batch landed for one day, or the
compacted rows of a day. A new piece appears when its partition is added.
Compaction writes a day's pieces anew, adds the result while the view hides it,
and then replaces the view by one that hides the old pieces instead. So each
row is visible exactly once at every moment, and messages that arrive for a day
during or after its compaction are simply further pieces.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.decode import decode_feed
from fleetlake.schemas import DEFAULT_TOPICS, FEEDS, TopicRegistry
from fleetlake.session import _fs_path, list_folder
from fleetlake.streaming.sources import TopicSource

TARGET_BYTES = 256 << 20
#: The day of rows without an event time.
NO_DAY = "none"


class LandedTable:
    """One feed's table ``name`` (with its database), whose files lie below ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str, columns: str):
        self.spark, self.name, self.root, self.pieces = spark, name, root, f"{name}_pieces"
        self._written: set[str] = set()  # folders made in this run, which may be removed again
        self._retired: list[tuple[float, str, str]] = []
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.pieces} ({columns}, day STRING, piece STRING) USING parquet "
                  f"PARTITIONED BY (day, piece) LOCATION '{posixpath.join(root, 'pieces')}'")
        if spark.catalog.tableExists(name):  # what an earlier run had replaced is still hidden
            hidden = spark.sql(f"SHOW TBLPROPERTIES {name} ('hidden')").first()["value"]
            self._retired = [(time.time(), *pair.split("/")) for pair in hidden.split(",") if pair]
        else:
            self._show([])

    def _show(self, hidden: list[tuple[str, str]]) -> None:
        """Let readers see every piece but the ``hidden`` ones, from one moment to the next."""
        pairs = [f"{day}/{piece}" for day, piece in hidden]
        columns = [c for c in self.spark.table(self.pieces).columns if c not in ("day", "piece")]
        listed = ", ".join(f"'{p}'" for p in pairs) or "''"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('hidden' = '{','.join(pairs)}') AS "
            f"SELECT {', '.join(f'`{c}`' for c in columns)}, CAST(nullif(day, '{NO_DAY}') AS DATE) AS event_date "
            f"FROM {self.pieces} WHERE concat(day, '/', piece) NOT IN ({listed})"
        )

    def _present(self) -> list[tuple[str, str]]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.pieces}").collect()  # one for each day and piece
        return [tuple(part.split("=", 1)[1] for part in row[0].split("/")) for row in rows]

    def _add(self, rows: DataFrame, piece: str) -> None:
        """Write ``rows``, which have a ``day``, and make them partitions of the table in one step."""
        folder = posixpath.join(self.root, "written", f"{piece}-{uuid.uuid4().hex}")
        rows.write.partitionBy("day").parquet(folder)
        days = [name.split("=", 1)[1] for name in list_folder(self.spark, folder) if name.startswith("day=")]
        self._written |= {posixpath.join(folder, f"day={day}") for day in days}
        if days:
            parts = " ".join(f"PARTITION (day = '{day}', piece = '{piece}') LOCATION '{posixpath.join(folder, f'day={day}')}'" for day in days)
            self.spark.sql(f"ALTER TABLE {self.pieces} ADD IF NOT EXISTS {parts}")

    def land(self, rows: DataFrame, number: int) -> None:
        """Land a micro-batch; one that is replayed after a restart lands once."""
        piece = f"b{number:012d}"
        if not any(p == piece for _, p in self._present()):
            day = F.coalesce(F.to_date("timestamp").cast("string"), F.lit(NO_DAY))
            self._add(rows.withColumn("day", day), piece)

    def _location(self, day: str, piece: str) -> str:
        described = self.spark.sql(f"DESCRIBE FORMATTED {self.pieces} PARTITION (day = '{day}', piece = '{piece}')")
        return described.where("col_name = 'Location'").first()["data_type"]

    def compact(self, target_bytes: int = TARGET_BYTES, keep_seconds: float = 600, ended: bool = False) -> int:
        """Merge the pieces of each past day that has several; returns the number of days.

        The newest micro-batch is left alone, as it may be replayed, unless the
        stream has ``ended``. Replaced files are removed by a later call, once
        they have been hidden for ``keep_seconds``, longer than any query runs.
        One compaction of a table runs at a time.
        """
        self._remove_retired(keep_seconds)
        hidden = {(day, piece) for _, day, piece in self._retired}
        present = [p for p in self._present() if p not in hidden]
        newest = max((piece for _, piece in present if piece.startswith("b")), default=None)
        today = time.strftime("%Y-%m-%d", time.gmtime())
        days: dict[str, list[str]] = {}
        for day, piece in present:
            if (ended or piece != newest) and (day == NO_DAY or day < today):
                days.setdefault(day, []).append(piece)
        days = {day: pieces for day, pieces in days.items() if len(pieces) > 1}
        if not days:
            return 0

        old = [(day, piece) for day, pieces in days.items() for piece in pieces]
        size = dict.fromkeys(days, 0)
        for day, piece in old:
            fs, path = _fs_path(self.spark, self._location(day, piece))
            size[day] += fs.getContentSummary(path).getLength()
        files = F.create_map(*[F.lit(x) for day in days for x in (day, -(-size[day] // target_bytes) or 1)])
        rows = self.spark.table(self.pieces).where(F.concat("day", F.lit("/"), "piece").isin([f"{d}/{p}" for d, p in old])).drop("piece")
        spread = rows.repartition("day", F.pmod(F.xxhash64(*[c for c in rows.columns if c != "day"]), files[F.col("day")]))
        piece = f"c{time.time_ns()}"
        self._show([*hidden, *((day, piece) for day in days)])
        self._add(spread, piece)
        self._show([*hidden, *old])
        self._retired += [(time.time(), *pair) for pair in old]
        return len(days)

    def _remove_retired(self, keep_seconds: float) -> None:
        """Drop pieces that no reader needs any more, and their files if this run wrote them."""
        due = [r for r in self._retired if r[0] <= time.time() - keep_seconds]
        present = set(self._present())
        for _, day, piece in due:
            if (day, piece) in present:
                location = self._location(day, piece)
                self.spark.sql(f"ALTER TABLE {self.pieces} DROP PARTITION (day = '{day}', piece = '{piece}')")
                fs, path = _fs_path(self.spark, location)
                if any(fs.makeQualified(_fs_path(self.spark, own)[1]).equals(fs.makeQualified(path)) for own in self._written if own.endswith(f"day={day}")):
                    fs.delete(path, True)
        if due:
            self._retired = [r for r in self._retired if r not in due]
            self._show([(day, piece) for _, day, piece in self._retired])


def land_and_compact(
    source: TopicSource, spark: SparkSession, database: str, root: str, topics: TopicRegistry = DEFAULT_TOPICS,
    target_bytes: int = TARGET_BYTES, keep_seconds: float = 600, pause_seconds: float = 5, available_now: bool = True,
) -> dict[str, LandedTable]:
    """Land the five live feeds in tables of ``database`` named after their topics, and compact past days meanwhile.

    Started again with the same ``root`` and catalog, the streams resume.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables, queries = {}, []  # type: dict[str, LandedTable], list[StreamingQuery]
    try:
        for feed, topic in topics.live().items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FEEDS[feed].schema.fields)
            tables[topic] = LandedTable(spark, f"{database}.{topic}", posixpath.join(root, topic), columns)
            writer = decode_feed(source(topic), feed, topics).writeStream.foreachBatch(tables[topic].land)
            writer = writer.option("checkpointLocation", posixpath.join(root, topic, "checkpoint"))
            queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
        while any(q.isActive for q in queries):
            for table in tables.values():
                table.compact(target_bytes, keep_seconds)
            time.sleep(pause_seconds)
        for query in queries:
            if query.exception():
                raise query.exception()
    finally:
        for query in queries:
            query.stop()
    for table in tables.values():
        table.compact(target_bytes, keep_seconds, ended=True)
    return tables


def landed_files(tables: dict[str, LandedTable]) -> DataFrame:
    """Per topic and event date: ``messages`` and the ``files`` that hold them, as readers by name see them."""
    parts = [
        t.spark.table(t.name).select(F.lit(topic).alias("topic"), "event_date", F.input_file_name().alias("file")) for topic, t in tables.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("topic", "event_date").agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("file").cast("int").alias("files"))
