"""Stored reports and locations that their source no longer shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import path_ends_with
from sightline.operators.links import extract_links
from sightline.operators.merge import rank_versions
from sightline.plans.context import load
from sightline.plans.locations import archive_placemarks
from sightline.plans.site import REPORT_PAGE, best_fetch_per_url, crawl_site, read_site


def listed_numbers(pages: DataFrame) -> DataFrame:
    """Report numbers that the county listings within reach of the site's index link to."""
    parsed = read_site(pages.where(F.col("status") == 200)).checkpoint(eager=True)
    listings = crawl_site(parsed).where("level = 2").select("url").distinct()
    links = extract_links(best_fetch_per_url(parsed).join(listings, "url", "left_semi"), ["caption"], ["url"])
    number = F.regexp_extract("target", r"[?&]id=([0-9]+)(?:[&#]|$)", 1)
    reports = links.where(path_ends_with(F.col("target"), REPORT_PAGE))
    return reports.select(number.try_cast("long").alias("number")).where("number is not null").distinct()


def mapped_numbers(archives: DataFrame) -> DataFrame:
    """Report numbers on the latest map export of each address."""
    latest = rank_versions(
        archives.select("archive_id", "url", "fetched_at"), ["url"],
        [F.col("fetched_at").desc_nulls_last(), F.col("archive_id").desc()])
    current = archives.join(latest.select("archive_id"), "archive_id", "left_semi")
    return archive_placemarks(current).select("number").where("number is not null").distinct()


def withdrawn_reports(reports: DataFrame, geocoded: DataFrame, pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Numbers that are stored but no longer on the site's listings or on the current map."""
    stored = reports.groupBy(F.col("report_number").alias("number")).agg(F.max("pulled_datetime").alias("last_pulled"))
    placed = geocoded.groupBy("number").agg(F.max("extraction_date").alias("last_extracted"))
    gone = lambda table, shown, flag: table.where("number is not null").join(
        shown.withColumn("_shown", F.lit(True)), "number", "left").withColumn(flag, F.col("_shown").isNull()).drop("_shown")
    both = gone(stored, listed_numbers(pages), "left_site").join(
        gone(placed, mapped_numbers(archives), "left_map"), "number", "full")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("left_site", "left_map")]
    return both.select("number", *flags, "last_pulled", "last_extracted").where("left_site or left_map")


def withdrawn_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reports and locations that have left the site or the map."""
    return withdrawn_reports(*[load(spark, data_dir, t) for t in ("reports", "geocoded", "site_pages", "map_archives")])
