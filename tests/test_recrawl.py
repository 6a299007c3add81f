"""The recrawl schedule against a plain ranking."""

from __future__ import annotations

import datetime as dt
from urllib.parse import parse_qs, urlsplit

import pytest

from sightline.plans.context import load
from sightline.plans.site import crawl_report_site_job, recrawl_schedule_job


@pytest.mark.parametrize("budget", [7, 500])
def test_most_due_pages_of_each_county_come_first(spark, sf001, budget):
    as_of, fetches = dt.date(2027, 1, 1), {}
    for row in load(spark, sf001, "site_pages").collect():
        if row.status == 200 and row.html is not None:
            fetches.setdefault(row.url, []).append((row.fetched_at, row.page_id, row.html))
    counties = {}
    for row in crawl_report_site_job(spark, sf001).where("level = 3").collect():
        known = sorted(fetches[row.url])
        changes = sum(a[2] != b[2] for a, b in zip(known, known[1:]))
        first, last = known[0][0].date(), known[-1][0].date()
        due = (changes + 1) / ((last - first).days + 365) * (as_of - last).days
        query = parse_qs(urlsplit(row.parent_url).query)
        place = tuple(query.get(c, [None])[0] for c in ("state", "county"))
        counties.setdefault(place, []).append((-due, row.url, *place, changes))
    turns = sorted((turn, *page) for pages in counties.values() for turn, page in enumerate(sorted(pages)))
    want = [(i, url, state, county, changes, pytest.approx(-due)) for i, (_, due, url, state, county, changes) in enumerate(turns[:budget], 1)]
    assert len(counties) > 7
    assert sorted(map(tuple, recrawl_schedule_job(spark, sf001, budget, as_of).collect())) == want
