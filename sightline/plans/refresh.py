"""One incremental refresh of the whole warehouse, resumable after a stop.

Steps, each reading what the previous one published:

1. crawl the stored site and publish the scraped batch (JSON lines);
2. merge the batch into ``reports``;
3. extract all map archives and merge them into ``geocoded``;
4. refresh ``weather_cache`` within the call budget;
5. check the sources, then build, check and publish ``weather`` and ``sightings``.

Every completed step is recorded as a marker (``refresh_progress``) under the
run's parameters.  Published versions carry the name of the run and step, so a step
whose publish landed just before a stop is recognised too, whatever other runs did since.
Restarting with the same parameters skips completed steps, so a run stopped at
any point ends with the same published tables as an uninterrupted one.  An error stops the run: tables published before it
stay published, later ones are untouched.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.context import fresh_store, load
from sightline.plans.locations import merge_geocoded_batch
from sightline.plans.reports import merge_report_batch, pull_new_reports
from sightline.plans.sightings import build_sightings
from sightline.plans.warehouse import build_warehouse
from sightline.plans.weather import DEFAULT_LIMIT, build_weather, cache_replies, refresh_weather_cache
from sightline.schemas import GEOCODED, SIGHTINGS_COLUMNS
from sightline.session import run_clock
from sightline.sources import files
from sightline.sources.store import TableStore

STEPS = ["pull_new_reports", "merge_reports", "merge_geocoded", "refresh_weather_cache", "build_warehouse"]
# The table whose new version marks each step's work as published.
OUTPUT = {
    "pull_new_reports": "report_batch",
    "merge_reports": "reports",
    "merge_geocoded": "geocoded",
    "refresh_weather_cache": "weather_calls",
    "build_warehouse": "warehouse_checks",
}


def batch_lines(store: TableStore, run: str) -> DataFrame:
    """The batch that ``run`` scraped, as ``line_id, batch_id, line`` rows."""
    path = next(v.path for v in reversed(store.versions("report_batch")) if v.run == f"{run}-pull_new_reports")
    text = store.spark.read.text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("long").alias("batch_id"),
        F.col("value").alias("line"))


def run_full_refresh(
    store: TableStore,
    site_pages: DataFrame,
    map_archives: DataFrame,
    weather_service: DataFrame,
    as_of: _dt.datetime | None = None,
    limit: int = DEFAULT_LIMIT,
    trial: bool = False,
) -> DataFrame:
    """Run (or resume) one refresh; returns the warehouse check rows."""
    as_of = run_clock(as_of)
    run = f"{as_of:%Y%m%dT%H%M%S}-{limit}-{'trial' if trial else 'full'}"
    done = store.marks("refresh_progress")
    cache_replies(store)
    for step in STEPS:
        if f"{run}-{step}" in done:
            continue
        # A stop may lie between a step's publish and its marker.
        if not store.published_by(OUTPUT[step], f"{run}-{step}"):
            with store.as_run(f"{run}-{step}"):
                if step == "pull_new_reports":
                    pull_new_reports(store, site_pages, as_of, trial)
                elif step == "merge_reports":
                    merge_report_batch(store, batch_lines(store, run))
                elif step == "merge_geocoded":
                    merge_geocoded_batch(store, map_archives)
                elif step == "refresh_weather_cache":
                    refresh_weather_cache(store, store.read("geocoded", GEOCODED), weather_service, limit, as_of.date())
                elif step == "build_warehouse":
                    store.publish("warehouse_checks", build_warehouse(store))
        store.mark("refresh_progress", f"{run}-{step}")
    return store.read("warehouse_checks")


def published_tables(store: TableStore) -> DataFrame:
    """``table_name`` and ``row_count`` of every table that a refresh has published."""
    counts = [
        store.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in ("reports", "geocoded", "weather_cache", "weather", "sightings", "warehouse_checks") if store.has(name)
    ]
    return reduce(DataFrame.unionByName, counts)


def export_sightings_csv(store: TableStore, sightings: DataFrame) -> DataFrame:
    """Publish the sightings as one headed CSV file and return the rows read back.

    Where all machines mount the store's folder, many tasks write and read the file
    together.  Other file systems let only one task write a file (``repartition(1)``, not
    ``coalesce(1)``, so the rows are still computed in parallel).
    """
    if store.is_mounted():
        ranges = []
        path = store.publish_with("sightings_csv", lambda p: ranges.extend(files.write_one_csv(sightings, p, "sightings.csv")))
        return files.read_csv_ranges(store.spark, f"{path}/sightings.csv", sightings.schema, ranges)
    path = store.publish_with("sightings_csv", lambda p: files.write_csv(sightings.repartition(1), p))
    names = store.data_files(path)
    if len(names) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {names}")
    return files.read_csv(store.spark, f"{path}/{names[0]}", sightings.schema)


# -------------------------------------------------------------------------- jobs
def run_full_refresh_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None,
                         limit: int = DEFAULT_LIMIT, trial: bool = False) -> DataFrame:
    store = fresh_store(spark, data_dir, "refresh")
    return run_full_refresh(
        store, load(spark, data_dir, "site_pages"), load(spark, data_dir, "map_archives"),
        load(spark, data_dir, "weather_service"), as_of, limit, trial,
    )


def export_sightings_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sightings = build_sightings(
        load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"),
        build_weather(load(spark, data_dir, "weather_cache")),
    ).select(*SIGHTINGS_COLUMNS)
    return export_sightings_csv(fresh_store(spark, data_dir, "export"), sightings)
