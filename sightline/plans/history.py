"""The report table as it stood at any moment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.context import load
from sightline.plans.reports import merge_reports, scan_report_lines
from sightline.schemas import REPORT_COLUMNS, REPORTS
from sightline.session import new_run_dir
from sightline.sources.store import TableStore


def publish_by_day(store: TableStore, batches: DataFrame) -> None:
    """Merge scraped lines into ``reports`` day by day, as if every day had had its own run.

    The first version takes the lines without a time.  Each further one takes the lines of
    one day and counts as published at its end.
    """
    rows, _ = scan_report_lines(batches)
    rows = rows.withColumn("_day", F.to_date("pulled_datetime")).checkpoint(eager=True)
    # One date per scrape run.
    days = sorted(r[0] for r in rows.select("_day").distinct().collect() if r[0] is not None)
    ends = {day: _dt.datetime.combine(day, _dt.time()) + _dt.timedelta(days=1) for day in days}
    start = min([*ends.values(), _dt.datetime(1970, 1, 2)]) - _dt.timedelta(days=1)
    for day in (None, *days):
        lines = rows.where(F.col("_day").eqNullSafe(F.lit(day).cast("date"))).drop("_day")
        with store.as_run(f"scrape-{day or 'undated'}"):
            store.publish("reports", merge_reports(store.read("reports", REPORTS), lines), ends.get(day, start))


def table_as_of(store: TableStore, name: str, at: _dt.datetime) -> DataFrame:
    """The last version of a table published at or before ``at``, else its first one.

    ``version`` counts from 0.
    """
    version = store.version_at(name, at) or store.versions(name)[0]
    return store.spark.read.parquet(version.path).withColumn("version", F.lit(version.number - 1))


def table_as_of_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """Publish a version of the report table per scrape run and read it as it stood at ``as_of``.

    Versions older than that one are removed again.
    """
    store = TableStore(spark, new_run_dir(spark, "history"), seed_dir=data_dir)
    publish_by_day(store, load(spark, data_dir, "report_batches"))
    found = table_as_of(store, "reports", as_of)
    store.remove_versions_before("reports", found.first()["version"] + 1 if not found.isEmpty() else 1)
    return found.select("version", *REPORT_COLUMNS)
