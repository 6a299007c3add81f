"""The hexagonal grid: centres index back, points lie near their centre, foreign ids fail."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.functions import cells


def haversine_m(lat1, lon1, lat2, lon2):
    r = 6371008.8
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(a))


@pytest.fixture(scope="module")
def indexed(spark):
    rng = np.random.default_rng(7)
    lats = np.concatenate([rng.uniform(-60, 60, 4000), [0.0, 60.0, -60.0, 45.5]])
    lons = np.concatenate([rng.uniform(-180, 180, 4000), [179.9999, -180.0, 180.0, 0.0]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lats, lons)], "lat double, lon double")
    cell = cells.cell_id(F.col("lat"), F.col("lon"))
    center = cells.cell_center(cell)
    out = df.select("lat", "lon", cell.alias("cell"), center["lat"].alias("clat"), center["lon"].alias("clon"))
    back = cells.cell_id(F.col("clat"), F.col("clon"))
    return out.select("*", back.alias("back")).collect()


def test_centre_indexes_back_to_its_cell(indexed):
    assert all(r.cell == r.back for r in indexed)


def test_points_lie_within_160_m_of_the_centre(indexed):
    worst = max(haversine_m(r.lat, r.lon, r.clat, r.clon) for r in indexed)
    assert worst <= 160, worst


def test_cells_are_about_15000_square_metres():
    edge = cells.cell_edge_m(10)
    assert abs(3 * math.sqrt(3) / 2 * edge ** 2 - 15047.5) < 1e-6
    assert abs(cells.cell_edge_m(9) ** 2 / edge ** 2 - 7) < 1e-9


def test_null_points_and_foreign_ids(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None)], "lat double, lon double")
    assert [r.c for r in df.select(cells.cell_id(F.col("lat"), F.col("lon")).alias("c")).collect()] == [None, None]
    foreign = spark.createDataFrame([("8a9c2da6eacefff",)], "cell string")
    with pytest.raises(Exception, match="not a cell id"):
        foreign.select(cells.cell_center(F.col("cell"))["lat"]).collect()
