"""Estimate where reports happened that the map does not show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.cells import distance_m
from sightline.functions.text import UNICODE_WHITE_SPACE, strip_unicode
from sightline.operators.nearby import AXES, sphere_point
from sightline.plans.context import load
from sightline.plans.reports import latest_reports
from sightline.session import work_root


def _area_centres(positions: DataFrame, area: list[str]) -> DataFrame:
    """The centre of the positions of each area and their mean distance from it.

    The centre is the direction of the sum of the positions' unit vectors, which also
    holds across the 180th meridian and near a pole.
    """
    known = positions.dropna(subset=area)
    sums = known.groupBy(*area).agg(F.count(F.lit(1)).alias("positions"), *[F.sum(axis).alias(axis) for axis in AXES])
    latitude = F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))))
    # Kept before the join back, so that the positions of a busy area can be split.
    centres = sums.select(
        *area, "positions", latitude.alias("centre_latitude"), F.degrees(F.atan2("y", "x")).alias("centre_longitude")
    ).checkpoint(eager=True)
    km = distance_m(*map(F.col, ("latitude", "longitude", "centre_latitude", "centre_longitude"))) / 1000
    spread = known.join(centres, area).groupBy(*area).agg(F.avg(km).alias("mean_km"))
    return centres.join(spread, area).checkpoint(eager=True)


def place_unmapped_reports(reports: DataFrame, geocoded: DataFrame) -> DataFrame:
    """An estimated position for every numbered report without a location.

    It is the centre of the located reports of the same county (``basis`` 'county'), else
    of the same state ('state'), else NULL ('none').  ``positions`` counts them and
    ``mean_km`` is their mean distance from the centre, so it tells how rough the
    estimate is.  Case and outer white space of state and county do not matter.
    """
    work_root(reports.sparkSession)  # names the checkpoint folder where none is set
    name = lambda column: F.lower(strip_unicode(F.col(column))).alias(column)
    areas = latest_reports(reports).select("report_number", name("state"), name("county")).checkpoint(eager=True)
    located = geocoded.select(F.col("number").alias("report_number"), "latitude", "longitude").distinct()
    on_sphere = [c.alias(axis) for axis, c in sphere_point(F.col("latitude"), F.col("longitude")).items()]
    positions = located.dropna().join(areas, "report_number").select("*", *on_sphere).checkpoint(eager=True)

    described = lambda basis: F.struct(
        F.lit(basis).alias("basis"), "positions", F.col("centre_latitude").alias("latitude"),
        F.col("centre_longitude").alias("longitude"), F.round("mean_km", 3).alias("mean_km"),
    ).alias(f"of_{basis}")
    counties = _area_centres(positions, ["state", "county"]).select("state", "county", described("county"))
    states = _area_centres(positions, ["state"]).select("state", described("state"))
    unmapped = areas.join(located.select("report_number"), "report_number", "left_anti")
    best = F.coalesce("of_county", "of_state")
    value = lambda field, otherwise: F.coalesce(best[field], F.lit(otherwise)).alias(field)
    return unmapped.join(counties, ["state", "county"], "left").join(states, "state", "left").select(
        "report_number", value("basis", "none"), value("positions", 0),
        *[best[field].alias(field) for field in ("latitude", "longitude", "mean_km")],
    )


def place_unmapped_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a position for every report that the map lacks."""
    return place_unmapped_reports(load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"))


# ------------------------------------------------------------------ reference SQL
_AREA_SQL = """
  SELECT {area}, count(*) AS positions, degrees(atan2(sum(z), sqrt(sum(x) ** 2 + sum(y) ** 2))) AS lat,
    degrees(atan2(sum(y), sum(x))) AS lon, sqrt(sum(x) ** 2 + sum(y) ** 2 + sum(z) ** 2) AS size,
    sum(x) / size AS cx, sum(y) / size AS cy, sum(z) / size AS cz
  FROM positions GROUP BY {area}"""

PLACE_UNMAPPED_REPORTS_SQL = f"""
WITH latest AS (
  SELECT report_number, lower(trim(state, '{UNICODE_WHITE_SPACE}')) AS state, lower(trim(county, '{UNICODE_WHITE_SPACE}')) AS county
  FROM reports WHERE report_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_number ORDER BY pulled_datetime DESC) = 1),
positions AS (
  SELECT state, county, cos(radians(latitude)) * cos(radians(longitude)) AS x,
    cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
  FROM (SELECT DISTINCT number, latitude, longitude FROM geocoded) g JOIN latest ON number = report_number),
counties AS ({_AREA_SQL.format(area="state, county")}),
states AS ({_AREA_SQL.format(area="state")}),
county_km AS (
  SELECT c.state, c.county, avg(2 * 6371 * asin(sqrt((x - cx) ** 2 + (y - cy) ** 2 + (z - cz) ** 2) / 2)) AS km
  FROM positions p JOIN counties c ON p.state = c.state AND p.county = c.county GROUP BY ALL),
state_km AS (
  SELECT s.state, avg(2 * 6371 * asin(sqrt((x - cx) ** 2 + (y - cy) ** 2 + (z - cz) ** 2) / 2)) AS km
  FROM positions p JOIN states s ON p.state = s.state GROUP BY ALL)
SELECT report_number,
  CASE WHEN c.positions > 0 THEN 'county' WHEN s.positions > 0 THEN 'state' ELSE 'none' END AS basis,
  coalesce(c.positions, s.positions, 0) AS positions, coalesce(c.lat, s.lat) AS latitude,
  coalesce(c.lon, s.lon) AS longitude, round(coalesce(ck.km, sk.km), 3) AS mean_km
FROM latest r
LEFT JOIN counties c ON r.state = c.state AND r.county = c.county
LEFT JOIN county_km ck ON r.state = ck.state AND r.county = ck.county
LEFT JOIN states s ON r.state = s.state LEFT JOIN state_km sk ON r.state = sk.state
WHERE report_number NOT IN (SELECT number FROM geocoded WHERE number IS NOT NULL)
"""
