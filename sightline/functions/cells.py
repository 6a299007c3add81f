"""A global hexagonal cell grid in plain column arithmetic.

Points are projected with the cylindrical equal-area projection
(x = R * longitude, y = R * sin(latitude), R the authalic Earth radius), which
keeps areas, and the plane is tiled with flat-topped regular hexagons addressed
by axial coordinates (q, r) and found by cube rounding.  At resolution 10 a
cell covers 15,047.5 square metres, the published average cell area at that
resolution of the usual hexagon hierarchy; each coarser level is 7 times larger.
Columns are narrowed by less than a millionth so that a whole number of them goes
round the Earth; a point at longitude 180 and one at -180 share a cell.  Because the
projection stretches north-south by 1/cos(latitude), the farthest point of a cell at
latitude 60 lies about 135 m from its centre.

Ids look like ``hex10:<q>:<r>``.  They are not ids of any other grid: the
prefix says so, and ``cell_center`` rejects ids it did not make.
No Python runs per row: index and centre are JVM expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371007.181  # authalic radius of the WGS84 ellipsoid
RES10_AREA_M2 = 15047.5
DEFAULT_RESOLUTION = 10


def cell_edge_m(res: int = DEFAULT_RESOLUTION) -> float:
    """Edge length (= circumradius) in projected metres of a hexagon at ``res``."""
    area = RES10_AREA_M2 * 7.0 ** (DEFAULT_RESOLUTION - res)
    return math.sqrt(2.0 * area / (3.0 * math.sqrt(3.0)))


def _prefix(res: int) -> str:
    return f"hex{res}:"


def columns_around(res: int = DEFAULT_RESOLUTION) -> int:
    """Columns of cells around the Earth: an even number, so that the grid closes on itself."""
    return 2 * round(2 * math.pi * EARTH_RADIUS_M / (3.0 * cell_edge_m(res)))


def axial_coords(lat: Column, lon: Column, res: int = DEFAULT_RESOLUTION) -> Column:
    """struct<qf, rf>: the fractional axial coordinates of each point; NULL for a NULL input."""
    qf = lon * (columns_around(res) / 360.0)
    rf = F.sin(F.radians(lat)) * (EARTH_RADIUS_M / (math.sqrt(3.0) * cell_edge_m(res))) - qf / 2.0
    return F.struct(qf.alias("qf"), rf.alias("rf"))


def _round_axial(frac: Column, around: int) -> Column:
    """The nearest cell; of the names it has going round the Earth, the one nearest longitude 0."""
    qf, rf = frac["qf"], frac["rf"]
    yf = -qf - rf
    rq, rr, ry = F.round(qf), F.round(rf), F.round(yf)
    dq, dr, dy = F.abs(rq - qf), F.abs(rr - rf), F.abs(ry - yf)
    q = F.when((dq > dy) & (dq > dr), -ry - rr).otherwise(rq)
    r = F.when(~((dq > dy) & (dq > dr)) & ~(dy > dr), -rq - ry).otherwise(rr)
    east = F.pmod(q + around // 2, F.lit(around)) - around // 2
    return F.struct(east.cast("long").alias("q"), (r + (q - east) / 2).cast("long").alias("r"))


def cell_id(lat: Column, lon: Column, res: int = DEFAULT_RESOLUTION) -> Column:
    """The id of the cell holding each point; NULL when latitude or longitude is NULL."""
    qr = _round_axial(axial_coords(lat, lon, res), columns_around(res))
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.concat(F.lit(_prefix(res)), qr["q"].cast("string"), F.lit(":"), qr["r"].cast("string")),
    )


def parse_cell(cell: Column, res: int = DEFAULT_RESOLUTION) -> Column:
    """struct<q, r> of an id of this grid; an id from elsewhere fails the job."""
    pattern = "^" + _prefix(res) + r"(-?\d{1,9}):(-?\d{1,9})$"
    valid = cell.rlike(pattern)
    checked = F.when(cell.isNull() | valid, cell).otherwise(
        F.raise_error(F.concat(F.lit(f"not a cell id of the hex{res} grid: "), cell))
    )
    return F.struct(
        F.regexp_extract(checked, pattern, 1).cast("long").alias("q"),
        F.regexp_extract(checked, pattern, 2).cast("long").alias("r"),
    )


def cell_center(cell: Column, res: int = DEFAULT_RESOLUTION) -> Column:
    """struct<lat: double, lon: double>, the centre of each cell; rejects foreign ids."""
    s = cell_edge_m(res)
    qr = parse_cell(cell, res)
    y = (qr["r"] + qr["q"] / 2.0) * (math.sqrt(3.0) * s)
    sin_lat = F.least(F.greatest(y / EARTH_RADIUS_M, F.lit(-1.0)), F.lit(1.0))
    return F.when(
        cell.isNotNull(),
        F.struct(F.degrees(F.asin(sin_lat)).alias("lat"), (qr["q"] * (360.0 / columns_around(res))).alias("lon")),
    )


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of 6,371 km radius."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * 6_371_000 * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
