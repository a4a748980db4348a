"""Taking in GPX files from a folder; the small documents are made up for the tests."""

import os
import tracemalloc
from itertools import chain, repeat

import pytest

from fleetlake.sources.gpx import POINT_COLUMNS, track_points
from fleetlake.sources.gpx_files import TrackReader
from fleetlake.streaming import uploads
from tests.conftest import assert_same_rows, sample

HEAD = '<gpx xmlns="http://www.topografix.com/GPX/1/1" xmlns:e="http://schemas.ridelog.invalid/trackext/1">'
POINT = '<trkpt lat="36.7" lon="-4.4"><ele>3</ele><time>2026-03-02T10:00:00Z</time><extensions><e:speed>5</e:speed></extensions></trkpt>'


def _put(folder, name, content, at):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content if isinstance(content, bytes) else content.encode())
    os.utime(path, (at, at))


def _documents():
    ride = f"{HEAD}<trk><name>d1</name><trkseg>{POINT * 3}</trkseg><trkseg/></trk></gpx>"
    return {
        "d1/a.gpx": ride,
        "d1/a (1).gpx": ride,
        "d1/[b] 50%.gpx": f"{HEAD}<wpt lat='1' lon='2'/><trk><trkseg>{POINT}</trkseg><name> late é </name><name>x</name></trk><trk/><trk>{POINT}<trkseg>{POINT}</trkseg></trk></gpx>\n",
        "d2/prefixed.gpx": f"<g:gpx xmlns:g='http://www.topografix.com/GPX/1/1'><g:trk><g:trkseg><g:trkpt lat='x' lon='2'/><g:trkpt lat='1' lon='2'></g:trkpt></g:trkseg></g:trk></g:gpx>",
        "d2/cut.gpx": ride[:-40],
        "d2/cut at the end.gpx": ride[:-1],
        "d2/cut in a tag.gpx": ride[: ride.index("trkpt>") + 5],
        "d2/cut behind a point.gpx": ride[: ride.index("trkpt>") + 6],
        "d2/tail.gpx": ride + "x",
        "d2/other.gpx": "<html><trk/></html>",
        "d2/empty.gpx": "",
    }


def test_points_equal_those_of_whole_documents(spark, tmp_path):
    folder, root, documents = str(tmp_path / "in"), str(tmp_path / "out"), _documents()
    for k, (name, content) in enumerate(documents.items()):
        _put(folder, name, content, 1_800_000_000 + k)
    _put(folder, "d2/not text.gpx", b"<gpx>\xff</gpx>", 1_800_000_100)
    found = uploads.take_in_uploads(spark, folder, root, max_files=4).collect()
    whole = spark.createDataFrame([(n, c) for n, c in documents.items() if n != "d1/a (1).gpx"], "file_name string, content string")
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in track_points(whole).select(*POINT_COLUMNS).collect()])
    assert len(found) == 3 + 2 + 2

    reasons = {r.file_name: r.reason for r in uploads.taken_files(spark, root).collect()}
    assert reasons.keys() == {*documents, "d2/not text.gpx"}
    assert {n for n, r in reasons.items() if r is None} == {"d1/a.gpx", "d1/[b] 50%.gpx", "d2/prefixed.gpx", "d2/other.gpx"}
    assert reasons["d2/empty.gpx"] == "empty" and reasons["d1/a (1).gpx"] == "same content as an earlier file"


def test_later_calls_take_in_only_new_files_and_survive_a_failure(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    rides = {f"d/{k}.gpx": f"{HEAD}<trk><name>{k % 3}</name><trkseg>{POINT}</trkseg></trk></gpx>" for k in range(4)}
    _put(folder, "d/0.gpx", rides["d/0.gpx"], 1_800_000_000)
    assert uploads.take_in_uploads(spark, folder, root).count() == 1
    for k in (1, 2, 3):
        _put(folder, f"d/{k}.gpx", rides[f"d/{k}.gpx"], 1_700_000_000 + k)
    points = uploads.typed_points

    def fails(raw):
        raise RuntimeError("lost")

    monkeypatch.setattr(uploads, "typed_points", fails)
    with pytest.raises(Exception):
        uploads.take_in_uploads(spark, folder, root)
    monkeypatch.setattr(uploads, "typed_points", points)
    assert uploads.ride_points(spark, root).count() == 1
    for _ in range(2):
        landed = sorted((r.file_name, r.device) for r in uploads.take_in_uploads(spark, folder, root).collect())
        assert landed == [("d/0.gpx", "0"), ("d/1.gpx", "1"), ("d/2.gpx", "2")]  # d/3 holds the ride of d/0


def test_memory_stays_flat_however_long_the_track():
    def peak(points):
        reader, count = TrackReader(), 0
        tracemalloc.start()
        for piece in chain([f"{HEAD}<trk><rte/><trkseg>"], repeat(POINT, points), ["</trkseg></trk></gpx>"]):
            count += sum(1 for _ in reader.feed(piece))
        reader.close()
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert count == points
        return used

    assert peak(20_000) < 2 * peak(500) + 100_000


def test_uploaded_sample(spark, tmp_path):
    documents = spark.read.parquet(os.path.join(sample("odd"), "gpx_documents.parquet"))
    for r in documents.dropDuplicates(["file_name"]).collect():
        _put(str(tmp_path / "in"), r.file_name, r.content, r.modified_at.timestamp())
    found = uploads.take_in_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    first = documents.orderBy("modified_at", "file_name").dropDuplicates(["content"])
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in track_points(first).select(*POINT_COLUMNS).collect()])
