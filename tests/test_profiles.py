"""Ranges answered from daily profiles, against counting their rows."""

from __future__ import annotations

import pytest

from sightline.plans.profiles import day_profiles, merge_profiles, profile_by_day_job, years_and_decades
from sightline.plans.sightings import locations_with_weather_job


def check(found, rows):
    ranges = set()
    for first, last, n, n_weather, cells, *quantiles in found:
        inside = [r for r in rows if first <= r.timestamp.date() <= last]
        temperatures = [r.temperature_high for r in inside if r.temperature_high is not None]
        assert (n, n_weather) == (len(inside), len(temperatures))
        assert cells == pytest.approx(len({r.hexid for r in inside}), rel=0.05)
        for q, value in zip((0.1, 0.5, 0.9), quantiles):
            if not temperatures:
                assert value is None
                continue
            assert value in temperatures
            assert sum(t <= value for t in temperatures) / len(temperatures) >= q - 0.02
            assert sum(t < value for t in temperatures) / len(temperatures) <= q + 0.02
        ranges.add((first.isoformat(), last.isoformat()))
    years = {r.timestamp.year for r in rows}
    decades = {y - y % 10 for y in years}
    assert ranges == {(f"{y:04}-01-01", f"{y:04}-12-31") for y in years} | {(f"{d:04}-01-01", f"{d + 9:04}-12-31") for d in decades}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_years_and_decades_of_a_table(spark, data_root, folder):
    rows = locations_with_weather_job(spark, f"{data_root}/{folder}").collect()
    check(map(tuple, profile_by_day_job(spark, f"{data_root}/{folder}").collect()), rows)


def test_many_rows_in_few_days(spark):
    located = spark.range(60_000).selectExpr(
        "timestamp_ntz'1995-12-30 12:00:00' + make_dt_interval(id % 5) as timestamp", "string(id % 20011) as hexid",
        "if(id % 3 = 0, null, float(pmod(hash(id), 100000) / 1000)) as temperature_high")
    found = merge_profiles(day_profiles(located), years_and_decades())
    check(map(tuple, found.collect()), located.collect())
