"""Joins on closeness in space and time.

Places are points of the unit sphere in three dimensions, where the straight
distance grows with the great-circle distance.  So cubes of a plain grid serve as
cells everywhere, at the poles and across the 180th meridian too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import work_root

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
SMALL_PAIR = 4096
RINGS = 4


def sphere_point(latitude: Column, longitude: Column) -> dict[str, Column]:
    """The coordinates ``x``, ``y`` and ``z`` of a place on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def straight_distance(km: float) -> float:
    """The straight distance on the unit sphere between places ``km`` apart."""
    return 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def _cell(scale: float, days: int, level: int) -> Column:
    """The cell of a point; each level halves the cells of the one before exactly."""
    part = lambda value, size: F.floor(value / F.lit(size) * F.lit(float(1 << level)))
    return F.struct(*[part(F.col(axis), scale).alias(axis) for axis in AXES], part(F.col("day"), float(days)).alias("t"))


def _boxes(points: DataFrame, level: int, scale: float, days: int) -> DataFrame:
    """The occupied cells of a level: their parent ``cell``, and the box around their points."""
    sides = [f(c).alias(f"{c}_{name}") for c in (*AXES, "day") for name, f in (("low", F.min), ("high", F.max))]
    parent = _cell(scale, days, max(level - 1, 0)).alias("parent")
    return points.groupBy(parent, _cell(scale, days, level).alias("cell")).agg(F.count(F.lit(1)).alias("n"), *sides)


def _box_pairs(pairs: DataFrame, boxes: DataFrame, limit: float, max_days: int) -> DataFrame:
    """The boxes of both sides of each pair of parents that may hold a link.

    ``near`` marks pairs of boxes whose points are all linked.
    """
    side = lambda s: boxes.select(*[F.col(c).alias(f"{c}_{s}") for c in boxes.columns])
    both = pairs.join(side("a"), "parent_a").join(side("b"), "parent_b")
    gap = lambda c: F.greatest(F.col(f"{c}_low_a") - F.col(f"{c}_high_b"), F.col(f"{c}_low_b") - F.col(f"{c}_high_a"), F.lit(0))
    reach = lambda c: F.greatest(F.col(f"{c}_high_a") - F.col(f"{c}_low_b"), F.col(f"{c}_high_b") - F.col(f"{c}_low_a"))
    squared = lambda f: sum((f(c) * f(c) for c in AXES), F.lit(0.0))
    possible = (squared(gap) <= limit * limit) & (gap("day") <= max_days)
    near = (squared(reach) <= limit * limit) & (reach("day") <= max_days)
    return both.where(possible).select("first", "second", "cell_a", "cell_b", "n_a", "n_b", near.alias("near"))


def _neighbours(boxes: DataFrame, reach: int, scale: float) -> DataFrame:
    """Pairs of different occupied cells up to ``reach`` cells apart in space and one in time, each once."""
    steps = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    cells = boxes.select("cell")
    moved = cells.select("cell", steps.alias("x")).select("*", steps.alias("y")).select("*", steps.alias("z")).select(
        "*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("t")
    )
    other = F.struct(*[(F.col("cell")[c] + F.col(c)).alias(c) for c in (*AXES, "t")])
    middle = lambda c: (F.col("cell")[c] + F.col(c) + 0.5) * scale
    height = F.sqrt(sum((middle(c) * middle(c) for c in AXES), F.lit(0.0)))
    on_surface = F.abs(height - 1) <= scale  # cells inside the Earth or above it are empty
    pairs = moved.where(on_surface).select(F.col("cell").alias("parent_a"), other.alias("parent_b")).where("parent_a < parent_b")
    return pairs.join(cells.select(F.col("cell").alias("parent_b")), "parent_b")


def nearest_within(wanted: DataFrame, offered: DataFrame, max_km: float, max_days: int) -> DataFrame:
    """The closest row of ``offered`` for each row of ``wanted`` that has one within both limits.

    Both have a unique ``id``, ``x``, ``y``, ``z`` and ``day`` (a number).  Fewer days apart
    count first, then the shorter distance.  Returned are ``id``, ``days_apart`` and the
    ``offered`` id.

    The search widens ring by ring, each four times as wide as the last.  A row that has
    found something goes on only with days nearer than that, so where offers are dense,
    no row ever meets the distant ones.
    """
    work_root(wanted.sparkSession)  # names the checkpoint folder where none is set
    limit = straight_distance(max_km) * (1 + 1e-12) + 1e-15
    waiting = wanted.select("id", *AXES, "day", F.lit(max_days).alias("most"))
    found = None
    for ring in range(RINGS - 1, -1, -1):
        width = limit / 4**ring
        cell = [F.floor(F.col(c) / width).alias(f"cell_{c}") for c in AXES]
        offers = offered.select(F.col("id").alias("offered"), *[F.col(c).alias(f"{c}_b") for c in AXES], F.col("day").alias("day_b"), *cell)
        around = waiting
        for c in AXES:
            here = F.floor(F.col(c) / width)
            around = around.withColumn(f"cell_{c}", F.explode(F.sequence(here - 1, here + 1)))
        height = F.sqrt(sum(((F.col(f"cell_{c}") + 0.5) * (F.col(f"cell_{c}") + 0.5) for c in AXES), F.lit(0.0))) * width
        around = around.where(F.abs(height - 1) <= width)  # cells inside the Earth or above it are empty
        around = around.withColumn("day_b", F.explode(F.sequence(F.col("day") - F.col("most"), F.col("day") + F.col("most"))))
        squared = sum(((F.col(c) - F.col(f"{c}_b")) * (F.col(c) - F.col(f"{c}_b")) for c in AXES), F.lit(0.0))
        met = around.join(offers, ["day_b", *[f"cell_{c}" for c in AXES]]).withColumn("squared", squared)
        closest = F.min(F.struct(F.abs(F.col("day") - F.col("day_b")).alias("days_apart"), "squared", "offered"))
        best = met.where(F.col("squared") <= width * width).groupBy("id").agg(closest.alias("best")).checkpoint(eager=True)
        found = best if found is None else found.unionByName(best)
        nearer = best.select("id", (F.col("best.days_apart") - 1).alias("nearer"))
        waiting = waiting.join(nearer, "id", "left").withColumn("most", F.coalesce("nearer", "most")).drop("nearer")
        waiting = waiting.where("most >= 0")
    return found.groupBy("id").agg(F.min("best").alias("best")).select("id", "best.days_apart", "best.offered")


def linked_groups(points: DataFrame, max_km: float, max_days: int) -> tuple[DataFrame, DataFrame]:
    """Cells whose points are all linked with each other, and the links between cells.

    ``points`` has ``id``, ``x``, ``y``, ``z`` and ``day`` (a number).  Two points are linked
    when they lie at most ``max_km`` and ``max_days`` apart.  Returned are ``id`` and ``cell``
    of every point, and the pairs ``first``, ``second`` of cells between which any two
    points are linked.  That is all that connected components need, and it never lists
    the links within a crowded cell.

    Whether two cells are linked is mostly seen from the boxes around their points.
    Where it is not, both are halved again and again, until their parts are clearly near
    or far, or hold so few points that these can be compared.
    """
    work_root(points.sparkSession)  # names the checkpoint folder where none is set
    limit = straight_distance(max_km) * (1 + 1e-12) + 1e-15
    scale, days = limit / math.sqrt(3), max_days + 1
    places = points.select(*AXES, "day").distinct().checkpoint(eager=True)
    boxes = _boxes(places, 0, scale, days).checkpoint(eager=True)
    pairs = _neighbours(boxes, 2, scale).select("*", F.col("parent_a").alias("first"), F.col("parent_b").alias("second"))
    links, small, level = [], [], 0
    while True:
        found = _box_pairs(pairs, boxes, limit, max_days).checkpoint(eager=True)
        near = found.where("near").select("first", "second").distinct()
        links.append(near)
        open_pairs = found.where("not near").join(near, ["first", "second"], "left_anti")
        few = F.col("n_a") * F.col("n_b") <= SMALL_PAIR
        small.append(_compare_points(open_pairs.where(few), places, level, scale, days, limit, max_days))
        pairs = open_pairs.where(~few).select(
            "first", "second", F.col("cell_a").alias("parent_a"), F.col("cell_b").alias("parent_b")
        ).checkpoint(eager=True)
        if pairs.isEmpty():
            break
        level += 1
        boxes = _boxes(places, level, scale, days)
    for more in small:
        links.append(more)
    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)
    return points.select("id", _cell(scale, days, 0).alias("cell")).distinct(), every.distinct()


def _compare_points(pairs: DataFrame, places: DataFrame, level: int, scale: float, days: int, limit: float,
                    max_days: int) -> DataFrame:
    """The pairs of cells that hold two linked points, by comparing all points of their parts."""
    side = lambda s: places.select(_cell(scale, days, level).alias(f"cell_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in (*AXES, "day")])
    both = pairs.join(side("a"), "cell_a").join(side("b"), "cell_b")
    apart = lambda c: F.col(f"{c}_a") - F.col(f"{c}_b")
    linked = (sum((apart(c) * apart(c) for c in AXES), F.lit(0.0)) <= limit * limit) & (F.abs(apart("day")) <= max_days)
    return both.where(linked).select("first", "second").distinct()
