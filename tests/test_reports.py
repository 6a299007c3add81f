"""Scraped JSON lines, merges into stored reports, and the legacy migration.

The lines, records and reports below are made up for these tests; some lines are
deliberately truncated or untypeable.
"""

from __future__ import annotations

import datetime as dt

from sightline.plans.reports import migrate_legacy, report_merge_changes, scan_report_lines
from sightline.schemas import REPORTS

LINES = "line_id long, batch_id long, file_name string, line string"


def test_scan_types_values_and_quarantines_bad_lines(spark):
    lines = [
        (1, 1, "f", '{"year": "1987", "report_number": "101", "pulled_datetime": "2025-03-01T08:00:00",'
                    ' "a_&_g_references": "x", "update": "ignored", "YEAR": "case matters"}'),
        (2, 1, "f", '{"report_number": 102, "state": "Caf\\u00e9", "county": "Café "}'),
        (3, 1, "f", '{"report_number": "10x"}'),
        (4, 1, "f", '{"pulled_datetime": "yesterday"}'),
        (5, 1, "f", '{"year": "19'),
        (6, 1, "f", '[1, 2]'),
        (7, 1, "f", '{"year": "1987", "report_number": "101", "pulled_datetime": "2025-03-01T08:00:00"}'),
    ]
    good, bad = scan_report_lines(spark.createDataFrame(lines, LINES))
    rows = {r.line_id: r for r in good.collect()}
    assert set(rows) == {1, 2, 7}
    assert (rows[1].year, rows[1].report_number, rows[1].a_and_g_references) == ("1987", 101, "x")
    assert rows[1].pulled_datetime == dt.datetime(2025, 3, 1, 8)
    assert (rows[2].state, rows[2].county, rows[2].report_number) == ("Café", "Café ", 102)
    assert {r.line_id: r.reason for r in bad.collect()} == {
        3: "bad_report_number", 4: "bad_pulled_datetime", 5: "not_json_object", 6: "not_json_object"}


def test_migration_drops_all_null_records_only(spark):
    legacy = spark.createDataFrame([
        (1, '{"YEAR": "1994", "REPORT_NUMBER": 7, "A_&_G_References": "ref", "Season": "Fall"}'),
        (2, '{"YEAR": null, "STATE": null}'),
        (3, '{"YEAR": "", "STATE": null}'),
        (4, '{"YEAR": "1994", "REPORT_NUMBER": 7}'),
    ], "row_id long, record string")
    stamp = dt.datetime(2024, 1, 15, 10)
    got = sorted(migrate_legacy(legacy, stamp).collect(), key=lambda r: (r.year, r.report_number or 0, r.season or ""))
    assert [(r.year, r.season, r.report_number, r.a_and_g_references) for r in got] == [
        ("", None, None, None), ("1994", None, 7, None), ("1994", "Fall", 7, "ref")]
    assert all(r.pulled_datetime == stamp for r in got)


def test_change_log_categories(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    def row(n, obs, t):
        values = {c: None for c in REPORTS.names}
        values.update(report_number=n, observed=obs, pulled_datetime=t)
        return tuple(values[c] for c in REPORTS.names)
    stored = spark.createDataFrame([row(1, "a", t1), row(2, "b", t1), row(3, "c", t2)], REPORTS)
    batch = spark.createDataFrame([row(1, "a", t2), row(2, "B", t2), row(3, "old", t1), row(4, "d", t2)], REPORTS)
    got = {r.report_number: r.change for r in report_merge_changes(stored, batch).collect()}
    assert got == {1: "refreshed", 2: "updated", 3: "kept", 4: "inserted"}
