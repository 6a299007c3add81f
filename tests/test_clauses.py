"""Details that are easy to get wrong.  All pages, lines and records here are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sightline.functions import cells
from sightline.plans import locations, reports, site
from sightline.sources.files import read_csv, write_csv
from sightline.sources.html import parse_selector, read_page

AS_OF = dt.datetime(2027, 1, 2, 10, 0, 0)


def test_run_time_does_not_shift_with_the_session_time_zone(spark):
    legacy = spark.createDataFrame([(1, '{"REPORT_NUMBER": 7.0, "YEAR": "1999"}')], "row_id long, record string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = reports.migrate_legacy(legacy, AS_OF).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.report_number, row.year, row.pulled_datetime) == (7, "1999", AS_OF)


def test_lines_must_be_exactly_one_object(spark):
    good = ['{"report_number": "1"}', ' {"report_number": "2"} ']
    bad = ['{"report_number": "3"} more', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1}]', '{"a": 1}}', '{"a": 1}, {"b": 2}', "[1]", "", None]
    lines = spark.createDataFrame([(i, 1, x) for i, x in enumerate(good + bad)], "line_id long, batch_id long, line string")
    rows, quarantine = reports.scan_report_lines(lines)
    assert sorted(r.report_number for r in rows.collect()) == [1, 2]
    assert sorted(r.line_id for r in quarantine.collect()) == list(range(2, 11))


LISTING = '<table class="countytbl"><tr><td class="cs">%s<a href="x">X</a></td></tr></table>'


@pytest.mark.parametrize("page", [
    '<a name="top">' + LISTING % "", LISTING % "</div>", "<b>" + LISTING % "</b>", "<div>" + LISTING % "</div>" + "</div>",
])
def test_stray_and_missing_tags_do_not_hide_links(page):
    links, _, _ = read_page(page, "http://site.test/", {"cs": parse_selector("table.countytbl td.cs")}, {}, "field")
    assert [link["target"] for link in links if "cs" in link["selectors"]] == ["http://site.test/x"]


def test_an_ignored_end_tag_does_not_split_text():
    _, _, fields = read_page('<p><span class="field">A:</span>ab</font>cd</p>', None, {}, {}, "field")
    assert fields[0]["texts"] == ["abcd"]


def test_the_link_of_a_repeated_label_stands_in_only_for_nothing(spark):
    field = lambda text, link: f'<p><span class="field">STATE:</span>{text}<a href="x">{link}</a></p>'
    html = [field("", "Ohio"), field("", "Ohio") + field("Iowa", "x"), field("", "Ohio") + field("", "Iowa")]
    url = "https://reports.example.org/db/show_report.asp?id="
    rows = [(i, f"{url}{i}", AS_OF, 200, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string")
    got = {r.page_id: r.state for r in site.report_records(site.read_site(pages)).collect()}
    assert got == {0: "Ohio", 1: "Iowa", 2: "Ohio"}


def test_the_date_line_is_not_a_border(spark):
    points = spark.createDataFrame([(10.0, 180.0), (10.0, -180.0)], "lat double, lon double")
    cell = cells.cell_id(F.col("lat"), F.col("lon"))
    got = points.select(cell.alias("cell"), cells.cell_center(cell)["lon"].alias("lon")).collect()
    assert got[0] == got[1] and abs(got[0].lon) <= 180


def test_csv_keeps_a_value_of_one_null_character(spark, tmp_path):
    frame = spark.createDataFrame([("\u0000", 1), (None, 2), ("", 3)], "a string, b int")
    write_csv(frame, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), frame.schema).collect()), key=lambda r: r[1]) == [
        ("\u0000", 1), (None, 2), ("", 3)]


def _archives(spark, exports):
    """Map exports: (url, day, folders), each folder a (number, latitude, longitude) or None for an empty one."""
    rows = []
    for i, (url, day, folders) in enumerate(exports):
        kml = "".join(
            "<Folder/>" if f is None else
            f"<Folder><Placemark><description><b>Report {f[0]}: x</b><a>Class A</a></description><TimeStamp><when>2001-02-03T12:00:00Z"
            f"</when></TimeStamp><LookAt><longitude>{f[2]}</longitude><latitude>{f[1]}</latitude></LookAt></Placemark></Folder>"
            for f in folders)
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            archive.writestr("doc.kml", f"<kml><Document>{kml}</Document></kml>")
        rows.append((i, url, dt.datetime(2020, 1, day), bytearray(content.getvalue())))
    return spark.createDataFrame(rows, "archive_id long, url string, fetched_at timestamp_ntz, content binary")


def test_an_empty_folder_gives_a_row_without_values(spark):
    archives = _archives(spark, [("u", 1, [(5, 10.0, 20.0), None])])
    got = sorted((r.number or 0, r.latitude) for r in locations.extract_locations(archives).collect())
    assert got == [(0, None), (5, 10.0)]
    assert locations.archive_placemarks(archives).count() == 1
    complete, incomplete = locations.quarantine_incomplete(locations.extract_locations(archives))
    assert (complete.count(), incomplete.count()) == (1, 1)


def test_an_archive_of_empty_folders_is_checked_too(spark):
    archives = _archives(spark, [("u", 1, [None, None]), ("u", 2, [(5, 10.0, 20.0), None]), ("u", 3, [])])
    assert sorted(map(tuple, locations.archive_alignment(archives).collect())) == [
        (0, 0, 0, 0, 0, 0, 0, True), (1, 1, 1, 1, 1, 1, 1, True)]


def test_moves_are_measured_from_the_last_export_with_a_position(spark):
    exports = [("u", 1, [(1, 10.0, 20.0), (2, 0.0, 0.0)]), ("u", 2, [(2, 0.0, 0.0)]), ("u", 3, [(1, 10.0, 20.01), (2, 0.0, 0.0)])]
    rows = locations.moved_locations(_archives(spark, exports)).collect()
    assert [(r.number, r.archive_id, r.previous_archive_id, r.cell_changed) for r in rows] == [(1, 2, 0, True)]
    assert 1090 < rows[0].distance_m < 1100


def test_day_ranges_of_free_text(spark):
    cases = {
        ("1999", "May", "7"): ("1999-05-07", "1999-05-07"), (" 1990S ", None, None): ("1990-01-01", "1999-12-31"),
        ("Late 1990s", "february", "29"): ("1992-02-29", "1996-02-29"), ("1999", "February", "30"): (None, None),
        ("1999", "Feb", "31"): ("1999-01-31", "1999-12-31"), ("0999", "May", "7"): (None, None), (None, "May", "7"): (None, None),
        ("2000", "\u00a0FEBRUARY", "around 5"): ("2000-02-01", "2000-02-29"), ("1999", None, "05"): ("1999-01-05", "1999-12-05"),
    }
    frame = spark.createDataFrame([(i, AS_OF, *c) for i, c in enumerate(cases)],
                                  "report_number long, pulled_datetime timestamp_ntz, year string, month string, date string")
    got = {r.report_number: (r.first_day and str(r.first_day), r.last_day and str(r.last_day)) for r in reports.report_day_ranges(frame).collect()}
    assert got == dict(enumerate(cases.values()))


def test_version_history_joins_equal_neighbours(spark):
    from sightline.schemas import REPORTS

    def row(number, day, county):
        values = dict.fromkeys(REPORTS.names) | {"report_number": number, "county": county}
        return tuple((values | {"pulled_datetime": day and dt.datetime(2020, 1, day)}).values())

    stored = spark.createDataFrame([row(1, 1, "a"), row(1, 1, "a"), row(1, 3, "b"), row(None, 1, "a"), row(2, None, "a")], REPORTS)
    batch = spark.createDataFrame([row(1, 2, "a"), row(1, 4, "a"), row(1, 4, None)], REPORTS)
    got = sorted(
        (r.valid_from.day, r.valid_to and r.valid_to.day, r.county or "") for r in reports.report_version_history(stored, batch).collect())
    assert got == [(1, 3, "a"), (3, 4, "b"), (4, None, ""), (4, None, "a")]
