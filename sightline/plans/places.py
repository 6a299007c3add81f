"""What lies close together on the map and in time: waves of sightings, the nearest weather, hot spots."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.cells import distance_m
from sightline.operators.components import connected_components
from sightline.operators.nearby import linked_groups, nearest_within, sphere_point
from sightline.plans.context import load
from sightline.plans.reports import report_day_ranges
from sightline.plans.weather import placed_replies
from sightline.schemas import WEATHER_KEY, WEATHER_MEASURES
from sightline.session import work_root


def _day_number() -> Column:
    return F.datediff(F.col("timestamp").cast("date"), F.lit("1970-01-01").cast("date"))


def _on_sphere() -> list[Column]:
    return [c.alias(name) for name, c in sphere_point(F.col("latitude"), F.col("longitude")).items()]


# ------------------------------------------------------------------ waves of sightings
def sighting_clusters(geocoded: DataFrame, max_km: float = 10, max_days: int = 30) -> DataFrame:
    """The cluster of every report number: all that are linked with it, directly or through others.

    Two numbers are linked when a location of one and a location of the other lie at
    most ``max_km`` apart and their days differ by at most ``max_days``.  A cluster is
    named by its smallest number.
    """
    located = geocoded.where("number is not null").select(
        F.col("number").alias("id"), *_on_sphere(), _day_number().alias("day")
    )
    members, links = linked_groups(located.dropna(), max_km, max_days)
    members = members.checkpoint(eager=True)
    named = members.groupBy("cell").agg(F.min("id").alias("name")).checkpoint(eager=True)
    name_of = lambda column, name: named.select(F.col("cell").alias(column), F.col("name").alias(name))
    between = links.join(name_of("first", "a"), "first").join(name_of("second", "b"), "second").select("a", "b")
    within = members.join(named, "cell").select(F.col("id").alias("a"), F.col("name").alias("b"))
    found = connected_components(within.unionByName(between)).checkpoint(eager=True)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint(eager=True)
    clustered = found.join(sizes, "component").select(
        F.col("node").alias("number"), F.col("component").alias("cluster"), "cluster_size"
    )
    numbers = located.select(F.col("id").alias("number")).distinct()
    alone = numbers.join(clustered.select("number"), "number", "left_anti")
    return clustered.unionByName(alone.select("number", F.col("number").alias("cluster"), F.lit(1).cast("long").alias("cluster_size")))


def sighting_clusters_job(spark: SparkSession, data_dir: str, max_km: float = 10, max_days: int = 30) -> DataFrame:
    """Group sightings that lie close together in place and time, to find waves of sightings."""
    return sighting_clusters(load(spark, data_dir, "geocoded"), max_km, max_days)


# ------------------------------------------------------------------ the nearest weather
def nearest_weather(geocoded: DataFrame, cache: DataFrame, max_days: int = 3, max_km: float = 300) -> DataFrame:
    """Every location with day weather: its own where cached, else the closest reply within both limits.

    Fewer days apart count first, then the shorter distance.  ``own_key`` tells whether the
    reply is the location's own; ``source_hexid`` and ``source_timestamp`` name it.
    """
    place = ["latitude", "longitude"]
    replies = placed_replies(cache).dropDuplicates([*WEATHER_KEY, *place])
    replies = replies.withColumn("offered", F.monotonically_increasing_id()).checkpoint(eager=True)
    wanted = geocoded.select(*WEATHER_KEY, *place).distinct()
    wanted = wanted.withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    source = replies.select(
        F.col("hexid").alias("source_hexid"), F.col("timestamp").alias("source_timestamp"), "offered",
        F.col("latitude").alias("source_latitude"), F.col("longitude").alias("source_longitude"),
        *WEATHER_MEASURES,
    )
    km = distance_m(*map(F.col, (*place, "source_latitude", "source_longitude"))) / 1000

    same = (F.col("hexid") == F.col("source_hexid")) & (F.col("timestamp") == F.col("source_timestamp"))
    own = wanted.join(source, same).groupBy("id").agg(F.min_by("offered", km).alias("offered")).checkpoint(eager=True)
    others = wanted.join(own, "id", "left_anti").select("id", *_on_sphere(), _day_number().alias("day")).dropna()
    offers = replies.select(F.col("offered").alias("id"), *_on_sphere(), _day_number().alias("day"))
    lent = nearest_within(others, offers.dropDuplicates([*"xyz", "day"]), max_km, max_days)
    chosen = own.select("id", "offered", F.lit(True).alias("own_key"), F.lit(0).alias("days_apart")).unionByName(
        lent.select("id", "offered", F.lit(False).alias("own_key"), "days_apart")
    )
    weather = wanted.join(chosen, "id").join(source, "offered").withColumn("distance_km", F.round(km, 3))
    weather = weather.drop("id", "offered", "source_latitude", "source_longitude").checkpoint(eager=True)
    rows = geocoded.select("number", *WEATHER_KEY, *place).join(weather, [*WEATHER_KEY, *place], "left")
    return rows.select(
        "number", *WEATHER_KEY, *place, F.coalesce("own_key", F.lit(False)).alias("own_key"), "source_hexid", "source_timestamp",
        "days_apart", "distance_km", *WEATHER_MEASURES,
    )


def nearest_weather_job(spark: SparkSession, data_dir: str, max_days: int = 3, max_km: float = 300) -> DataFrame:
    """Give every stored location day weather: its own where cached, else the closest cached reply."""
    return nearest_weather(load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_cache"), max_days, max_km)


# ------------------------------------------------------------------ hot spots
def cell_hotspots(geocoded: DataFrame, chance: float = 0.05) -> DataFrame:
    """Squares of one degree around which more reports lie than chance explains.

    Each square is judged together with the squares that touch it, also across the 180th
    meridian, by the Getis-Ord statistic ``z`` over all squares with reports.  ``hot`` squares
    pass a one-sided test whose ``chance`` of any false alarm holds for the whole map.
    """
    work_root(geocoded.sparkSession)  # names the checkpoint folder where none is set
    west = F.when(F.col("longitude") == 180, -180).otherwise(F.floor("longitude")).cast("int")
    squares = geocoded.where("number is not null").select(
        F.floor("latitude").cast("int").alias("south"), west.alias("west"), "number"
    ).dropna().groupBy("south", "west").agg(F.count_distinct("number").alias("reports")).checkpoint(eager=True)
    n, mean, deviation = squares.agg(F.count(F.lit(1)), F.avg("reports"), F.stddev_pop("reports")).first()

    rows = F.explode(F.array(*[F.col("south") + i for i in (-1, 0, 1)]))
    columns = F.explode(F.array(*[F.pmod(F.col("west") + i + 180, F.lit(360)) - 180 for i in (-1, 0, 1)]))
    around = squares.select("reports", "west", rows.alias("south")).select("reports", "south", columns.alias("west"))
    sums = around.groupBy("south", "west").agg(F.count(F.lit(1)).alias("w"), F.sum("reports").alias("s"))
    spread = (deviation or 0.0) * F.sqrt((F.lit(float(n)) * F.col("w") - F.col("w") * F.col("w")) / F.lit(float(max(n - 1, 1))))
    z = F.when(spread > 0, (F.col("s") - F.lit(mean or 0.0) * F.col("w")) / spread)
    least = -NormalDist().inv_cdf(min(chance / max(n, 1), 0.5))
    return squares.join(sums, ["south", "west"]).select(
        "south", "west", "reports", F.round(z, 6).alias("z"), F.coalesce(z >= least, F.lit(False)).alias("hot")
    )


def cell_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas of the map where sightings concentrate more than chance explains."""
    return cell_hotspots(load(spark, data_dir, "geocoded"))


# ------------------------------------------------------------------ wrong matches
def stale_locations(geocoded: DataFrame, reports: DataFrame) -> DataFrame:
    """Locations whose day lies outside all ranges of days that their report's text allows.

    ``first_day`` and ``last_day`` are the nearest such range and ``days_off`` the days to it.
    Reports whose text gives no range rule nothing out.
    """
    ranges = report_day_ranges(reports).where("first_day is not null").select(
        F.col("report_number").alias("number"), "first_day", "last_day").distinct()
    days = geocoded.select("number", F.col("timestamp").cast("date").alias("day")).distinct()
    off = F.greatest(F.datediff("first_day", "day"), F.datediff("day", "last_day"), F.lit(0))
    nearest = days.join(ranges, "number").groupBy("number", "day").agg(
        F.min(F.struct(off.alias("days_off"), "first_day", "last_day")).alias("nearest"))
    ruled_out = nearest.where("nearest.days_off > 0").select(
        "number", "day", "nearest.first_day", "nearest.last_day", "nearest.days_off")
    located = geocoded.select("number", "extraction_date", "latitude", "longitude", F.col("timestamp").cast("date").alias("day"))
    return located.join(ruled_out, ["number", "day"]).select(
        "number", "extraction_date", "latitude", "longitude", "day", "first_day", "last_day", "days_off")


def stale_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored locations whose day the text of their report rules out."""
    return stale_locations(load(spark, data_dir, "geocoded"), load(spark, data_dir, "reports"))
