"""Queries without reference SQL, checked by brute force, round trips or accuracy bounds."""

from __future__ import annotations

import collections
import datetime as dt
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightline.plans import locations, refresh, reports, sightings, site
from sightline.plans.context import load
from sightline.sources.archives import unpack_archives

AS_OF = dt.datetime(2027, 1, 2, 3, 4, 5)


def test_label_inventory_matches_brute_force(spark, sf001):
    fields = site.extract_labeled_fields_job(spark, sf001).toPandas()
    got = {r.label: (r.paragraphs, r.pages, r.known) for r in site.field_label_inventory_job(spark, sf001).collect()}
    want = {
        label: (len(g), g.page_id.nunique(), label in site.KNOWN_LABELS)
        for label, g in fields.groupby("label")
    }
    assert got == want and "update" in got and not got["update"][2]


def test_blank_pages_and_broken_links_match_brute_force(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/site_pages.parquet")
    report = pages[pages.url.str.contains(r"/show_report\.asp(?:\?|$)")]
    failed = set(report[(report.status != 200) | report.html.isna()].page_id)
    got = {r.page_id: r.reason for r in site.blank_report_pages_job(spark, sf001).collect()}
    assert {p for p, why in got.items() if why == "failed"} == failed
    headers = {r.page_id: r for r in site.extract_report_headers_job(spark, sf001).collect()}
    for pid in (p for p, why in got.items() if why == "blank"):
        assert headers[pid].report_number is None and headers[pid].report_class is None

    links = site.extract_page_links_job(spark, sf001).toPandas()
    ok = set(pages[(pages.status == 200) & pages.html.notna()].url)
    county = pages.set_index("page_id").url
    want = {(t, county[p]) for p, s, t in zip(links.page_id, links.selector, links.target)
            if s == "caption" and "show_county_reports.asp" in county[p] and t not in ok}
    got_links = {(r.target, r.listing_url) for r in site.broken_report_links_job(spark, sf001).collect()}
    assert got_links == want


def test_unpack_archives_round_trip(spark):
    # Made-up archive: nested paths, a directory entry, non-ASCII and empty members.
    members = {"doc.kml": b"<kml/>", "files/icône.png": bytes(range(256)), "empty.txt": b""}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("files/", b"")
        for name, data in members.items():
            z.writestr(name, data)
    df = spark.createDataFrame([(5, buf.getvalue())], "archive_id long, content binary")
    got = {r.member: (r.size, bytes(r.content)) for r in unpack_archives(df, ["archive_id"]).collect()}
    assert got == {name: (len(data), data) for name, data in members.items()}
    broken = spark.createDataFrame([(6, b"not a zip")], "archive_id long, content binary")
    with pytest.raises(Exception):
        unpack_archives(broken, ["archive_id"]).collect()


def test_pulled_batch_reads_back_as_the_parsed_reports(spark, tiny):
    got = reports.pull_new_reports_job(spark, tiny, as_of=AS_OF)
    reached = site.crawl_report_site_job(spark, tiny).where("level = 3")
    parsed = site.read_site(load(spark, tiny, "site_pages").where(F.col("status") == 200))
    want = site.parse_report_pages(parsed, AS_OF, urls=reached)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_export_is_one_file_that_reads_back_exactly(spark, tiny):
    got = refresh.export_sightings_csv_job(spark, tiny)
    want = sightings.build_sightings_job(spark, tiny)
    assert got.inputFiles() and len(got.inputFiles()) == 1
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_approximate_summaries_stay_within_their_bounds(spark, sf001):
    rows = sightings.build_sightings_job(spark, sf001).select("state", "season", "hexid", "temperature_high").collect()
    cells = collections.defaultdict(set)
    temps = collections.defaultdict(list)
    for r in rows:
        cells[r.state]
        if r.hexid is not None:
            cells[r.state].add(r.hexid)
        if r.temperature_high is not None:
            temps[r.season].append(r.temperature_high)
    est = {r.state: r.estimated_cells for r in sightings.approx_distinct_cells_by_state_job(spark, sf001).collect()}
    assert set(est) == set(cells)
    for state, exact in cells.items():
        assert (est[state] == 0) if not exact else abs(est[state] - len(exact)) <= 0.05 * len(exact)
    for r in sightings.approx_temperature_quantiles_job(spark, sf001).collect():
        values = temps[r.season]
        assert r.n == len(values)
        for qv, q in ((r.q10, 0.1), (r.q50, 0.5), (r.q90, 0.9)):
            assert qv in values
            assert sum(v <= qv for v in values) / len(values) >= q - 0.01
            assert sum(v < qv for v in values) / len(values) <= q + 0.01


def test_location_change_log_matches_brute_force(spark, sf001):
    stored = load(spark, sf001, "geocoded")
    batch = locations.extract_locations(load(spark, sf001, "map_archives"))
    changes = {r.number: r for r in locations.geocoded_merge_changes(stored, batch).collect()}
    merged = {r.number: r for r in locations.merge_geocoded(stored, locations.quarantine_incomplete(batch)[0]).collect()}
    assert set(changes) == set(merged)
    stored_rows = collections.defaultdict(list)
    for r in stored.collect():
        stored_rows[r.number].append(r)
    for n, ch in changes.items():
        if n not in stored_rows:
            assert ch.change == "inserted" and ch.old_extraction is None
        else:
            assert ch.old_extraction == max(r.extraction_date for r in stored_rows[n])
        assert ch.new_extraction == merged[n].extraction_date


def refresh_cache(spark, folder, day):
    from sightline.plans.weather import backfill_weather_cache_job

    return backfill_weather_cache_job(spark, folder, limit=7, as_of=day).collect()
