"""Closeness in space and time against comparing all pairs."""

import datetime as dt
import json
import math
import random
import statistics

import pytest
from pyspark.sql.functions import expr

from sightline.operators import nearby
from sightline.operators.components import connected_components
from sightline.plans.places import cell_hotspots, nearest_weather, sighting_clusters, sighting_clusters_job, stale_locations
from sightline.plans.reports import report_day_ranges

GEOCODED = "number long, timestamp timestamp_ntz, latitude double, longitude double"
NOON = dt.datetime(2001, 3, 1, 12)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def grouped(nodes, links):
    names = {n: n for n in nodes}

    def top(n):
        while names[n] != n:
            n = names[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        names[high] = low
    return {n: top(n) for n in nodes}


def clusters_by_pairs(rows, max_km, max_days):
    places = sorted({(r[0], r[1].toordinal(), r[2], r[3]) for r in rows}, key=lambda p: p[1])
    links, start = [], 0
    for i, (number, day, *place) in enumerate(places):
        while day - places[start][1] > max_days:
            start += 1
        links += [(number, p[0]) for p in places[start:i] if abs(p[2] - place[0]) <= max_km / 100 and km(p[2:], place) <= max_km]
    found = grouped({r[0] for r in rows}, links)
    sizes = {c: sum(x == c for x in found.values()) for c in set(found.values())}
    return {(n, c, sizes[c]) for n, c in found.items()}


def test_components_of_random_graphs(spark):
    chance = random.Random(2)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(170)]
    links += [(i + 1000, i + 1001) for i in range(120)] + [(2000, i) for i in range(2001, 2200)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == grouped({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("seed, max_km, max_days", [(1, 10, 30), (2, 10, 0), (3, 0.001, 30), (4, 400, 3)])
def test_clusters_at_the_edges_of_the_map(spark, monkeypatch, seed, max_km, max_days):
    monkeypatch.setattr(nearby, "SMALL_PAIR", 4)  # so that cells are halved
    chance = random.Random(seed)
    rows = []
    for lat, lon in ((46.2, -121.9), (0.0, 180.0), (89.97, 10.0), (-90.0, 0.0)):
        for _ in range(70):
            east = lon + chance.gauss(0, 0.12) / max(math.cos(math.radians(lat)), 0.01)
            north = min(max(lat + chance.gauss(0, 0.12), -90.0), 90.0)
            east = (east + 180) % 360 - 180
            rows.append((chance.randrange(250), NOON + dt.timedelta(days=chance.randrange(200)), north, east))
    rows += [(900 + i, NOON + dt.timedelta(days=i // 3), 46.0, -120.0) for i in range(60)] + rows[:5]
    found = sighting_clusters(spark.createDataFrame(rows, GEOCODED), max_km, max_days)
    assert sorted(map(tuple, found.collect())) == sorted(clusters_by_pairs(rows, max_km, max_days))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_of_a_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/geocoded.parquet").select("number", "timestamp", "latitude", "longitude").collect()
    found = sighting_clusters_job(spark, f"{data_root}/{folder}")
    assert found.dtypes == [("number", "bigint"), ("cluster", "bigint"), ("cluster_size", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(clusters_by_pairs(rows, 10, 30))


@pytest.mark.parametrize("folder, max_days, max_km", [("sf0.01", 3, 300), ("odd", 40, 2500)])
def test_nearest_weather_of_a_table(spark, data_root, folder, max_days, max_km):
    geocoded = spark.read.parquet(f"{data_root}/{folder}/geocoded.parquet")
    cache = spark.read.parquet(f"{data_root}/{folder}/weather_cache.parquet")
    replies = []
    for row in cache.collect():
        content = json.loads(row.data) if row.data else {}
        place = content.get("latitude"), content.get("longitude")
        if content.get("days") and all(type(x) in (int, float) for x in place):
            replies.append((row.hexid, row.timestamp, place))
    found = nearest_weather(geocoded, cache, max_days, max_km).collect()
    assert len(found) == geocoded.count()
    lent = 0
    for row in found:
        place = row.latitude, row.longitude
        own = [km(place, p) for hexid, time, p in replies if (hexid, time) == (row.hexid, row.timestamp)]
        days = lambda time: abs((time.date() - row.timestamp.date()).days)
        near = [(days(t), km(place, p)) for _, t, p in replies if days(t) <= max_days]
        near = [x for x in near if x[1] <= max_km]
        want = (0, min(own)) if own else min(near, default=None)
        assert row.own_key == bool(own)
        if want is None:
            assert (row.source_hexid, row.days_apart, row.distance_km, row.summary) == (None,) * 4
        else:
            assert (row.days_apart, row.distance_km) == (want[0], pytest.approx(want[1], abs=6e-4))
            place_of = [p for h, t, p in replies if (h, t) == (row.source_hexid, row.source_timestamp)]
            assert any(km(place, p) == pytest.approx(row.distance_km, abs=6e-4) for p in place_of)
            lent += not own
    assert lent > 0


def test_hot_spots_stand_out_and_shuffled_reports_do_not(spark):
    chance = random.Random(8)
    spread = [(i, chance.uniform(30, 50), chance.uniform(-120, -80)) for i in range(3000)]
    planted = [(5000 + i, 40.5 + chance.uniform(-1, 1), -100.5 + chance.uniform(-1, 1)) for i in range(120)]
    edge = [(7000 + i, 5.5, 180.0 if i % 2 else 179.5) for i in range(60)] + [(8000, 5.5, -179.5)]
    schema = "number long, latitude double, longitude double"
    assert cell_hotspots(spark.createDataFrame(spread, schema)).where("hot").count() == 0
    rows = spread + planted + edge + edge[:9]
    found = {(r.south, r.west): r for r in cell_hotspots(spark.createDataFrame(rows, schema)).collect()}
    numbers = {}
    for number, lat, lon in rows:
        numbers.setdefault((math.floor(lat), -180 if lon == 180 else math.floor(lon)), set()).add(number)
    counts = {square: len(x) for square, x in numbers.items()}
    n, mean, deviation = len(counts), statistics.fmean(counts.values()), statistics.pstdev(counts.values())
    assert set(found) == set(counts)
    for (south, west), row in found.items():
        near = [counts.get((south + i, (west + j + 180) % 360 - 180)) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        near = [x for x in near if x]
        z = (sum(near) - mean * len(near)) / (deviation * math.sqrt((n * len(near) - len(near) ** 2) / (n - 1)))
        assert (row.reports, row.z) == (counts[south, west], pytest.approx(z, abs=2e-6))
        assert row.hot == (n * (1 - statistics.NormalDist().cdf(z)) <= 0.05)
    assert found[40, -101].hot and found[5, -180].hot
    one = spark.createDataFrame(spread[:1], schema)
    assert [tuple(r)[2:] for r in cell_hotspots(one).collect()] == [(1, None, False)]
    assert cell_hotspots(one.limit(0)).count() == 0


def test_stale_locations(spark, data_root):
    for folder in ("sf0.01", "odd"):
        # Some locations are moved to other years, so that their reports rule them out.
        moved = "timestamp + make_interval(number % 5 * if(number % 2 = 0, 1, -1))"
        geocoded = spark.read.parquet(f"{data_root}/{folder}/geocoded.parquet").withColumn("timestamp", expr(moved))
        reports = spark.read.parquet(f"{data_root}/{folder}/reports.parquet")
        ranges = {}
        for row in report_day_ranges(reports).collect():
            if row.first_day:
                ranges.setdefault(row.report_number, set()).add((row.first_day, row.last_day))
        want = []
        for row in geocoded.collect():
            day = row.timestamp.date()
            off = sorted((max((a - day).days, (day - b).days, 0), a, b) for a, b in ranges.get(row.number, ()))
            if off and off[0][0]:
                want.append((row.number, row.extraction_date, row.latitude, row.longitude, day, *off[0][1:], off[0][0]))
        assert want
        assert sorted(map(tuple, stale_locations(geocoded, reports).collect())) == sorted(want)
