"""Work through a backlog of scrapes and map exports, one run per day of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.context import fresh_store, load
from sightline.plans.locations import extract_locations, merge_geocoded, quarantine_incomplete
from sightline.plans.reports import merge_reports, scan_report_lines
from sightline.schemas import GEOCODED, REPORTS
from sightline.sources.store import TableStore


LINES = "catch_up_lines"


def _publish_merge(store: TableStore, name: str, key: str, merged: DataFrame, run_date, run: str) -> None:
    """Publish a merge whose column ``_from_run`` marks rows of this run, and log what it changed."""
    before = store.read(name).select(F.col(key).alias("_key")).distinct().withColumn("_held", F.lit(True))
    merged = merged.checkpoint(eager=True)
    held = merged.join(before, F.col(key).eqNullSafe(F.col("_key")), "left")
    log = held.agg(
        F.lit(run_date).alias("run_date"), F.lit(name).alias("table_name"),
        F.count_if(F.col("_held").isNull()).alias("inserted"),
        F.count_if(F.col("_held").isNotNull() & F.col("_from_run")).alias("replaced"),
        F.count("*").alias("row_count"),
    )
    store.publish(f"catch_up/{name}-{run_date}", log)
    with store.as_run(run):
        store.publish(name, merged.drop("_from_run"))


def _unmerged(store: TableStore, rows: DataFrame) -> DataFrame:
    """Scraped lines that no completed merge has taken."""
    completed = {v.run for v in store.versions("reports")}
    taken = [v.path for v in store.versions(LINES) if v.run in completed]
    return rows.join(store.spark.read.schema("line_id long").parquet(*taken), "line_id", "left_anti") if taken else rows


def catch_up_refreshes(store: TableStore, batches: DataFrame, archives: DataFrame) -> DataFrame:
    """Merge the backlog run by run, each run on the tables that the last one published.

    There is one run per day on which map archives were fetched.  A scraped line
    belongs to the first run on or after its day, a later one to the last run, one
    without a time to the first.  Lines that arrive when their run is over go to the
    next one, or are merged in the name of the last.  Returns what each run changed in
    each table.  After a stop, the first unfinished merge is next.
    """
    # One date per export day.
    days = sorted(r[0] for r in archives.select(F.to_date("fetched_at")).distinct().collect() if r[0] is not None)
    rows, _ = scan_report_lines(batches)
    day = F.coalesce(F.to_date("pulled_datetime"), F.lit(days[0])) if days else None
    for run_date in days:
        run, last = f"catch-up-{run_date}", run_date == days[-1]
        done = store.published_by("reports", run)
        if last and done and not _unmerged(store, rows).isEmpty():
            run, done = f"{run}-late-{store.version_count('reports')}", False
        if not done:
            lines = _unmerged(store, rows).where(F.lit(last) | (day <= F.lit(run_date)))
            with store.as_run(run):
                store.publish(LINES, lines.select("line_id"))
            merged = merge_reports(store.read("reports", REPORTS), lines, flag_new="_from_run")
            _publish_merge(store, "reports", "report_number", merged, run_date, run)
        if not store.published_by("geocoded", f"catch-up-{run_date}"):
            fetched = archives.where(F.to_date("fetched_at") == F.lit(run_date))
            complete, _ = quarantine_incomplete(extract_locations(fetched))
            merged = merge_geocoded(store.read("geocoded", GEOCODED), complete, flag_new="_from_run")
            _publish_merge(store, "geocoded", "number", merged, run_date, f"catch-up-{run_date}")
    schema = "run_date date, table_name string, inserted long, replaced long, row_count long"
    logs = [store.current_path(f"catch_up/{name}-{d}") for d in days for name in ("reports", "geocoded")]
    return store.spark.read.schema(schema).parquet(*logs) if logs else store.spark.createDataFrame([], schema)


def catch_up_refreshes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "catch-up")
    return catch_up_refreshes(store, load(spark, data_dir, "report_batches"), load(spark, data_dir, "map_archives"))
