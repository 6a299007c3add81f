"""Map exports: generated KMZ archives give back the locations they were made from.

The archives are made up for these tests, some with deliberately missing values.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from sightline.plans.locations import archive_placemarks, extract_locations, merge_geocoded, scan_archive_placemarks

ARCHIVES = "archive_id long, url string, fetched_at timestamp_ntz, content binary"


def folder(n, cls, when, lon, lat, cdata=False, extra=False, title=None):
    title = title if title is not None else f" Report {n}: Prints by a creek "
    inner = f'<b>{title}</b><a href="r?id={n}">{cls}</a>'
    desc = f"<![CDATA[{inner}]]>" if cdata else inner
    time = f"<TimeStamp><when> {when}</when></TimeStamp>" if when else ""
    second = "<Placemark><name>parking</name><LookAt><longitude>1</longitude><latitude>2</latitude></LookAt></Placemark>"
    return (f"<Folder><name>{cls}</name><Placemark><name>{n}</name><description>{desc}</description>{time}"
            f"<LookAt><longitude>{lon}</longitude><latitude>{lat}</latitude></LookAt></Placemark>"
            f"{second if extra else ''}</Folder>")


def kmz(folders, namespace=False):
    ns = ' xmlns="http://www.opengis.net/kml/2.2"' if namespace else ""
    doc = f'<?xml version="1.0" encoding="UTF-8"?>\n<kml{ns}><Document><name>x</name>{"".join(folders)}</Document></kml>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("doc.kml", doc)
        z.writestr("files/icon.png", b"\x89PNG")
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    one = kmz([folder(1, "Class A", "1994-12-16T12:00:00Z", -99.5, 31.25),
               folder(2, "Class B", None, -120.5, 48.0, extra=True),
               folder(3, "Class B", "1998-08-09T12:00:00Z", -121.0, 46.0, title=" No number here ")])
    two = kmz([folder(1, "Class C", "1994-12-16T12:00:00Z", -99.0, 31.5, cdata=True),
               folder(4, "Class A", "2007-07-15T12:00:00+02:00", -80.75, 28.0)], namespace=True)
    rows = [(10, "u", dt.datetime(2025, 3, 2, 10), one), (20, "u", dt.datetime(2026, 2, 15, 10), two)]
    return spark.createDataFrame(rows, ARCHIVES)


def test_raw_placemarks_keep_text_as_stored(archives):
    got = {(r.archive_id, r.folder_pos, r.placemark_pos): r for r in scan_archive_placemarks(archives).collect()}
    assert len(got) == 6
    assert got[(10, 1, 1)].when_text == " 1994-12-16T12:00:00Z"
    assert got[(10, 2, 2)].description is None and got[(10, 2, 2)].name == "parking"
    assert got[(20, 1, 1)].description.startswith("<b> Report 1: Prints")


def test_one_record_per_folder_from_its_first_placemarks(archives):
    got = {(r.archive_id, r.folder_pos): r for r in archive_placemarks(archives).collect()}
    assert len(got) == 5
    r = got[(10, 2)]
    assert (r.title, r.classification, r.when_text, r.latitude, r.longitude, r.number) == (
        "Report 2: Prints by a creek", "Class B", None, 48.0, -120.5, 2)
    assert got[(10, 3)].number is None
    assert got[(20, 1)].classification == "Class C"  # CDATA description in a namespaced document


def test_typed_locations_and_merge(archives, spark):
    locs = {(r.archive_id, r.number): r for r in extract_locations(archives).collect()}
    assert locs[(20, 4)].timestamp == dt.datetime(2007, 7, 15, 12)  # zone suffix dropped, not shifted
    assert locs[(10, 1)].extraction_date == dt.date(2025, 3, 2)
    assert locs[(10, 1)].hexid.startswith("hex10:")
    batch = extract_locations(archives).where("number IS NOT NULL AND timestamp IS NOT NULL")
    merged = {r.number: r for r in merge_geocoded(None, batch).collect()}
    assert merged[1].classification == "Class C"  # the later archive wins
