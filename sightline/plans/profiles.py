"""Small profiles of every day's sightings, from which any range of days is answered.

A profile holds exact counts and two mergeable sketches.  Profiles of new days are added
to the stored ones, and a range of days merges its profiles without reading a sighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.context import fresh_store
from sightline.plans.sightings import locations_with_weather_job

CELLS_PRECISION = 14  # 2**14 registers: the standard error is below 1 percent
QUANTILES_SIZE = 800  # ranks are right within half a percent
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def day_profiles(located: DataFrame) -> DataFrame:
    """One profile per calendar day of ``located`` (``timestamp``, ``hexid``, ``temperature_high``)."""
    return located.groupBy(F.col("timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("temperature_high").alias("weather_count"),
        F.hll_sketch_agg("hexid", CELLS_PRECISION).alias("cells"),
        F.kll_sketch_agg_float("temperature_high", QUANTILES_SIZE).alias("temperatures"))


def merge_profiles(profiles: DataFrame, ranges: Column) -> DataFrame:
    """Counts, distinct cells and temperature quantiles of ranges of days.

    ``ranges`` gives, for the ``day`` of a profile, the array of ranges (``first_day``,
    ``last_day``) that it belongs to.  Quantiles are NULL without a temperature.
    """
    merged = profiles.select("*", F.inline(ranges)).groupBy("first_day", "last_day").agg(
        F.sum("row_count").alias("row_count"), F.sum("weather_count").alias("weather_count"),
        F.hll_union_agg("cells").alias("cells"),
        F.kll_merge_agg_float(F.when(F.col("weather_count") > 0, F.col("temperatures"))).alias("temperatures"))
    quantile = lambda q: F.when(F.col("weather_count") > 0, F.kll_sketch_get_quantile_float("temperatures", F.lit(q)))
    return merged.select(
        "first_day", "last_day", "row_count", "weather_count", F.hll_sketch_estimate("cells").cast("double").alias("cells"),
        *[quantile(q).alias(name) for name, q in QUANTILES.items()])


def years_and_decades() -> Column:
    """The calendar year and the decade of a ``day``."""
    year = F.year("day")
    span = lambda first, last: F.struct(
        F.make_date(first, F.lit(1), F.lit(1)).alias("first_day"), F.make_date(last, F.lit(12), F.lit(31)).alias("last_day"))
    decade = year - F.pmod(year, F.lit(10))
    return F.array(span(year, year), span(decade, decade + 9))


def profile_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of each day's sightings and sum up every year and decade from them."""
    store = fresh_store(spark, data_dir, "profiles")
    profiles = store.publish("day_profiles", day_profiles(locations_with_weather_job(spark, data_dir)))
    return merge_profiles(profiles, years_and_decades())
