"""Map export files read at once and as they arrive.  The exports are made up for the test."""

from __future__ import annotations

import io
import zipfile

from sightline.plans.context import fresh_store
from sightline.plans.exports import LOCATIONS, follow_map_exports, read_map_exports


def export(*numbers):
    folders = "".join(
        "<Folder/>" if n is None else
        f"<Folder><Placemark><description><b>Report {n}: seen</b><a>Class A</a></description><TimeStamp><when>2001-02-03T12:00:00Z"
        f"</when></TimeStamp><LookAt><longitude>20.5</longitude><latitude>{n}</latitude></LookAt></Placemark></Folder>"
        for n in numbers)
    return f"<kml><Document>{folders}</Document></kml>".encode()


def zipped(document):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("doc.kml", document)
    return content.getvalue()


def found(df):
    assert df.schema == LOCATIONS
    return sorted((r.file_name, r.folder_pos, r.number, r.latitude) for r in df.collect())


def test_a_folder_at_once_and_file_by_file(spark, tiny, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a b+1%.KMZ").write_bytes(zipped(export(1, None, 3)))
    (folder / "b.kml").write_bytes(export(1, None, 3))
    (folder / "notes.txt").write_text("no export")
    want = [(name, *row) for name in ("a b+1%.KMZ", "b.kml") for row in ((1, 1, 1.0), (2, None, None), (3, 3, 3.0))]
    assert found(read_map_exports(spark, str(folder))) == want
    store = fresh_store(spark, tiny, "exports")
    assert found(follow_map_exports(store, str(folder), files_per_trigger=1)) == want
    assert store.version_count("map_exports") == 2
    (folder / "c.Kml").write_bytes(export(7))
    assert found(follow_map_exports(store, str(folder))) == [*want, ("c.Kml", 1, 7, 7.0)]
    assert found(follow_map_exports(store, str(folder))) == [*want, ("c.Kml", 1, 7, 7.0)]
