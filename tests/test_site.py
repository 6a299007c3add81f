"""A generated report site is crawled level by level and gives back its reports."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.plans.site import FULL_CRAWL, TRIAL_CRAWL, crawl_site, parse_report_pages, read_site

ROOT = "https://reports.example.org/db/"
PAGES = "page_id long, url string, fetched_at timestamp_ntz, status int, html string"
T0 = dt.datetime(2026, 11, 2, 8)


def listing(links, caption=False):
    if caption:
        return "<ul>" + "".join(f'<li><span class="reportcaption"><a href="{h}">t</a></span>' for h in links) + "</ul>"
    cells = "".join(f'<td class="cs"><a href="{h}">x</a></td>' for h in links)
    return f'<script>var t = "</p>";</script><table class="countytbl"><tr>{cells}</tr></table>'


def report(n, cls, fields):
    body = "".join(f'<p><span class="field">{k}:</span> {v}\n</p>' for k, v in fields)
    return f'<span class="reportheader">Report # {n}</span> <span class="reportclassification">({cls})</span>{body}'


@pytest.fixture(scope="module")
def site(spark):
    # A made-up site: two states, three counties, four reports (one never fetched).
    rows = [
        (1, ROOT, listing(["state?s=a", ROOT + "state?s=b"])),
        (2, ROOT + "?page=2", listing(["state?s=b"])),
        (3, ROOT + "state?s=a", listing(["county?c=1", "county?c=2"])),
        (4, ROOT + "state?s=b", listing(["county?c=3", "county?c=1"])),
        (5, ROOT + "county?c=1", listing(["show_report.asp?id=1", "show_report.asp?id=2"], caption=True)),
        (6, ROOT + "county?c=2", listing(["show_report.asp?id=3"], caption=True)),
        (7, ROOT + "county?c=3", listing(["show_report.asp?id=4", "show_report.asp?id=9"], caption=True)),
        (8, ROOT + "show_report.asp?id=1", report(1, "Class A", [("YEAR", "1990"), ("STATE", "North")])),
        (9, ROOT + "show_report.asp?id=2", report(2, "Class B", [("DATE", "12"), ("DATE", "13")])),
        (10, ROOT + "show_report.asp?id=3", "<html><body>nothing here</body></html>"),
        (11, ROOT + "show_report.asp?id=4", report(4, "Class C", [("SEASON", "Fall")])),
    ]
    data = [(pid, url, T0, 200, html) for pid, url, html in rows]
    data.append((12, ROOT + "show_report.asp?id=4", T0 + dt.timedelta(days=1), 200,
                 report(4, "Class A", [("SEASON", "Fall")])))
    data.append((13, ROOT + "show_report.asp?id=9", T0, 404, None))
    return read_site(spark.createDataFrame(data, PAGES))


def test_full_crawl_levels_and_parents(site):
    got = {r.url: (r.level, r.parent_url) for r in crawl_site(site, ROOT, FULL_CRAWL).collect()}
    assert got[ROOT] == (0, None) and got[ROOT + "?page=2"] == (0, None)
    assert got[ROOT + "state?s=b"] == (1, ROOT)  # smallest linking URL one level up
    assert got[ROOT + "county?c=1"] == (2, ROOT + "state?s=a")
    assert {u for u, (lvl, _) in got.items() if lvl == 3} == {
        ROOT + f"show_report.asp?id={i}" for i in (1, 2, 3, 4)}  # id=9 has no page


def test_trial_crawl_slices_by_position(site):
    got = {r.url: r.level for r in crawl_site(site, ROOT, TRIAL_CRAWL).collect()}
    # Index pages follow only their first state; state pages skip their first county.
    assert got == {ROOT: 0, ROOT + "?page=2": 0, ROOT + "state?s=a": 1, ROOT + "state?s=b": 1,
                   ROOT + "county?c=2": 2, ROOT + "county?c=1": 2,
                   ROOT + "show_report.asp?id=1": 3, ROOT + "show_report.asp?id=2": 3,
                   ROOT + "show_report.asp?id=3": 3}


def test_report_pages_give_back_their_records(site):
    stamp = dt.datetime(2027, 1, 1, 9, 30)
    got = {r.report_number: r for r in parse_report_pages(site, stamp).collect()}
    assert set(got) == {1, 2, 4}  # the page with nothing to extract is dropped
    assert (got[1].year, got[1].state, got[1].report_class) == ("1990", "North", "Class A")
    assert got[2].date == "12 13"
    assert got[4].report_class == "Class A"  # the latest fetch of a URL wins
    assert all(r.pulled_datetime == stamp for r in got.values())
