"""Report state: scraped JSON-lines batches, merges into the stored table,
legacy migration, change logs and file round trips.

Stored reports keep one version per report number; the version is
``pulled_datetime`` and the latest wins.  Batches arrive as JSON lines, one
object per scraped page, with the report number as quoted text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.json import STRICT, is_json_object
from sightline.functions.text import format_second, month_number, strip_unicode
from sightline.operators.matching import match_texts
from sightline.operators.merge import latest_per_key, merge_versions
from sightline.operators.once import select_once
from sightline.plans.context import fresh_store, load
from sightline.plans.site import TRIAL_CRAWL, FULL_CRAWL, crawl_site, parse_report_pages, read_site
from sightline.schemas import (
    A_AND_G_COLUMN, A_AND_G_KEY, REPORT_COLUMNS, REPORT_TEXT_COLUMNS, REPORT_VALUE_COLUMNS, REPORTS,
)
from sightline.session import run_stamp
from sightline.sources import files
from sightline.sources.store import TableStore

# JSON key of each report column.
KEY_OF_COLUMN = {c: (A_AND_G_KEY if c == A_AND_G_COLUMN else c) for c in REPORT_COLUMNS}
LINE_SCHEMA = T.StructType([T.StructField(KEY_OF_COLUMN[c], T.StringType()) for c in REPORT_COLUMNS])
ISO_SECOND = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


# ------------------------------------------------------------------ JSON lines
def _typed_lines(batches: DataFrame) -> DataFrame:
    """Parse each line once: every key as text, then typed, with a rejection reason."""
    parsed = select_once(batches, ["line_id", "batch_id"], [
        F.from_json("line", LINE_SCHEMA, STRICT).alias("_j"),
        is_json_object(F.col("line")).alias("_object"),
    ])
    number_text = F.col("_j")[KEY_OF_COLUMN["report_number"]]
    time_text = F.col("_j")[KEY_OF_COLUMN["pulled_datetime"]]
    number = F.when(number_text.rlike(r"^[0-9]+$"), number_text.try_cast("long"))
    stamp = F.when(time_text.rlike(ISO_SECOND), time_text.try_cast("timestamp_ntz"))
    reason = (
        F.when(~F.col("_object"), F.lit("not_json_object"))
        .when(number_text.isNotNull() & number.isNull(), F.lit("bad_report_number"))
        .when(time_text.isNotNull() & stamp.isNull(), F.lit("bad_pulled_datetime"))
    )
    values = [F.col("_j")[KEY_OF_COLUMN[c]].alias(c) for c in REPORT_TEXT_COLUMNS]
    return parsed.select(
        "line_id", "batch_id", reason.alias("reason"), *values,
        number.alias("report_number"),
        F.col("_j")[KEY_OF_COLUMN["report_class"]].alias("report_class"),
        F.col("_j")[KEY_OF_COLUMN["a_and_g_references"]].alias("a_and_g_references"),
        stamp.alias("pulled_datetime"),
    )


def scan_report_lines(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed rows ``line_id, batch_id, <19 columns>`` of the
    good lines, and ``line_id, batch_id, reason`` of lines that are not one JSON
    object or whose number or time cannot be typed.  Repeated lines stay repeated."""
    typed = _typed_lines(batches)
    good = typed.where(F.col("reason").isNull()).select("line_id", "batch_id", *REPORT_COLUMNS)
    bad = typed.where(F.col("reason").isNotNull()).select("line_id", "batch_id", "reason")
    return good, bad


def report_items_json(reports: DataFrame) -> DataFrame:
    """Render report rows as JSON lines: lower-case keys, NULLs left out, the
    number as quoted decimal text and the time as ``yyyy-MM-ddTHH:mm:ss``."""
    fields = []
    for c in REPORT_COLUMNS:
        v = F.col(c)
        if c == "report_number":
            v = v.cast("string")
        elif c == "pulled_datetime":
            v = format_second(v)
        fields.append(v.alias(KEY_OF_COLUMN[c]))
    return reports.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"))


# ---------------------------------------------------------------------- merges
def merge_reports(stored: DataFrame | None, batch_rows: DataFrame, flag_new: str | None = None) -> DataFrame:
    """Latest pulled_datetime per report number; a batch row wins a tie with a
    stored row; NULL numbers form one group; a NULL version loses."""
    return merge_versions(
        None if stored is None else stored.select(*REPORT_COLUMNS),
        batch_rows.select(*REPORT_COLUMNS), ["report_number"], "pulled_datetime",
        keep="latest", tie="new", flag_new=flag_new,
    )


def merge_report_batch(store: TableStore, batches: DataFrame) -> DataFrame:
    """Merge JSON-lines batches into the stored reports and publish the result.

    Bad lines are published to ``report_line_quarantine``.  The new reports
    version becomes current only once fully written, so a failed run leaves the
    stored table as it was.
    """
    rows, bad = scan_report_lines(batches)
    store.publish("report_line_quarantine", bad)
    stored = store.read_or_empty("reports", REPORTS)
    return store.publish("reports", merge_reports(stored, rows))


def report_merge_changes(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """How a merge changes each report number.

    'inserted': no stored row has the number; 'kept': the stored row won;
    'updated': a batch row won and differs from the latest stored row in a value
    column; 'refreshed': a batch row won with the same values (only the version
    moved).  NULL numbers are one group, compared null-safely.
    """
    merged = merge_reports(stored, batch_rows, flag_new="_from_batch")
    previous = latest_per_key(stored.select(*REPORT_COLUMNS), ["report_number"], "pulled_datetime")
    compared = [c for c in REPORT_VALUE_COLUMNS if c != "report_number"]
    prev = previous.select(
        F.col("report_number").alias("_n"), F.col("pulled_datetime").alias("old_pulled"),
        F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in compared],
    )
    joined = merged.join(prev, merged["report_number"].eqNullSafe(prev["_n"]), "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(~F.col("_from_batch"), "kept")
        .when(same, "refreshed")
        .otherwise("updated")
    )
    return joined.select(
        "report_number", change.alias("change"), "old_pulled", F.col("pulled_datetime").alias("new_pulled"))


def stale_batch_lines(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Lines older than the stored version of their report (they change nothing)."""
    newest = stored.where(F.col("report_number").isNotNull()).groupBy("report_number").agg(
        F.max("pulled_datetime").alias("stored_pulled"))
    lines = batch_rows.where(F.col("report_number").isNotNull() & F.col("pulled_datetime").isNotNull())
    return lines.join(newest, "report_number").where(F.col("pulled_datetime") < F.col("stored_pulled")).select(
        "line_id", "batch_id", "report_number", "pulled_datetime", "stored_pulled")


def report_day_ranges(reports: DataFrame) -> DataFrame:
    """The first and last calendar day that the free-text year, month and date of each
    report allow; NULL without a usable year or if no such day exists."""
    clean = lambda c: F.lower(strip_unicode(F.col(c)))
    year = F.regexp_extract(clean("year"), r"^([1-9][0-9]{3})$", 1)
    decade = F.regexp_extract(clean("year"), r"(?sU)^(?:.*\s)?([1-9][0-9]{2}0)s$", 1)
    first = F.when(year != "", year).when(decade != "", decade).cast("int")
    day = F.nullif(F.regexp_extract(clean("date"), r"^(0?[1-9]|[12][0-9]|3[01])$", 1), F.lit("")).cast("int")
    parts = reports.select(
        "report_number", "pulled_datetime", day.alias("_day"), month_number(F.col("month")).alias("_month"),
        F.sequence(first, first + F.when(year != "", 0).otherwise(9)).alias("_years"))

    def days(any_month: int, any_day: bool):
        """The day in each year, leaving out years whose month is too short for it."""
        month = F.coalesce("_month", F.lit(any_month))
        end = lambda y: F.dayofmonth(F.last_day(F.make_date(y, month, F.lit(1))))
        fits = F.filter("_years", lambda y: F.coalesce(F.col("_day") <= end(y), F.lit(True)))
        return F.transform(fits, lambda y: F.make_date(y, month, F.coalesce("_day", end(y) if any_day else F.lit(1))))

    return parts.select(
        "report_number", "pulled_datetime",
        F.array_min(days(1, False)).alias("first_day"), F.array_max(days(12, True)).alias("last_day"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest version of every numbered report."""
    return latest_per_key(reports.where("report_number is not null"), ["report_number"], "pulled_datetime")


def match_unnumbered(unnumbered: DataFrame, known: DataFrame) -> DataFrame:
    """The likeliest number of reports that came without one: ``id``, ``matched_number``, ``score``.

    ``unnumbered`` has a unique ``id``, ``state`` and ``observed``; ``known`` is one row per
    numbered report.  Numbers are found by what was observed, even if words of it changed;
    none is given twice.  Reports without a match keep NULLs.
    """
    side = lambda df, key: df.select(F.col(key).alias("id"), F.col("state").alias("label"), F.col("observed").alias("text"))
    found = match_texts(side(unnumbered, "id"), side(known, "report_number"))
    return unnumbered.select("id").join(found.hint("merge"), "id", "left").select("id", F.col("original").alias("matched_number"), "score")


def report_version_history(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Every version of every report with the time span in which it was the latest.

    A version is the same content at consecutive times of its number; ``valid_to`` is
    the number's next time after it, NULL for the current one.
    """
    content = [c for c in REPORT_COLUMNS if c not in ("report_number", "pulled_datetime")]
    known = stored.select(*REPORT_COLUMNS).unionByName(batch_rows.select(*REPORT_COLUMNS)).where(
        "report_number is not null and pulled_datetime is not null").distinct()
    by_time = Window.partitionBy("report_number").orderBy("pulled_datetime")
    times = known.select("report_number", "pulled_datetime").distinct().select(
        "*", F.row_number().over(by_time).alias("_nth"), F.lead("pulled_datetime").over(by_time).alias("_next"))
    # Within equal content, place minus rank stays the same as long as the times are consecutive.
    alike = Window.partitionBy("report_number", *content).orderBy("_nth")
    runs = known.join(times, ["report_number", "pulled_datetime"]).withColumn("_run", F.col("_nth") - F.row_number().over(alike))
    return runs.groupBy("report_number", "_run", *content).agg(
        F.min("pulled_datetime").alias("valid_from"), F.max(F.struct("_nth", "_next")).alias("_last"),
    ).select("report_number", "valid_from", F.col("_last._next").alias("valid_to"), *content)


def repair_reports(stored: DataFrame) -> DataFrame:
    """Collapse repeated report numbers to the latest version of each."""
    return latest_per_key(stored.select(*REPORT_COLUMNS), ["report_number"], "pulled_datetime")


# ---------------------------------------------------------------- legacy export
def migrate_legacy(legacy: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Legacy records (keys in any case, '&' for 'and') to stored report rows.

    Records whose 18 values are all NULL are dropped; an empty string keeps a
    record.  Every row gets ``as_of`` as its version; nothing is deduplicated.
    """
    entries = F.map_entries(F.from_json("record", "map<string,string>", {"mode": "FAILFAST"}))
    parsed = select_once(legacy, [], [entries.alias("_entries")])

    def value_of(column: str):
        hits = F.filter("_entries", lambda e: F.lower(F.regexp_replace(e["key"], "&", "and")) == F.lit(column))
        return F.get(hits, 0)["value"]

    rows = select_once(parsed, [], [value_of(c).alias(c) for c in REPORT_VALUE_COLUMNS])
    # JSON writes a whole number as 7 or as 7.0.
    number = F.regexp_replace("report_number", r"\.0+$", "").cast("long")
    rows = rows.withColumn("report_number", number)
    keep = F.lit(False)
    for c in REPORT_VALUE_COLUMNS:
        keep = keep | F.col(c).isNotNull()
    stamp = run_stamp(as_of).alias("pulled_datetime")
    return rows.where(keep).select(*REPORT_VALUE_COLUMNS, stamp).select(*REPORT_COLUMNS)


# ----------------------------------------------------------------- round trips
def csv_round_trip(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as headed CSV under ``name`` and read it back with its schema."""
    path = store.publish_with(name, lambda p: files.write_csv(df, p))
    return files.read_csv(store.spark, path, df.schema)


def ndjson_round_trip(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as JSON lines (replacing the earlier version) and read it back."""
    path = store.publish_with(name, lambda p: files.write_ndjson(df, p))
    return files.read_ndjson(store.spark, path, df.schema)


# ------------------------------------------------------------- scrape to batch
def pull_new_reports(store: TableStore, pages: DataFrame, as_of: _dt.datetime | None = None,
                     trial: bool = False) -> DataFrame:
    """Crawl the stored site, extract every reached report page and publish the
    items as one JSON-lines batch (``report_batch``) replacing the earlier one.

    Returns the rows of the written batch, read back with the batch parser.
    """
    parsed = read_site(pages.where(F.col("status") == 200)).checkpoint(eager=True)
    reached = crawl_site(parsed, hops=TRIAL_CRAWL if trial else FULL_CRAWL).where(F.col("level") == 3)
    rows = parse_report_pages(parsed, as_of, urls=reached)
    path = store.publish_with("report_batch", lambda p: report_items_json(rows).write.text(p))
    written = store.spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("long").alias("batch_id"),
        F.col("value").alias("line"))
    good, _ = scan_report_lines(written)
    return good.select(*REPORT_COLUMNS)


# -------------------------------------------------------------------------- jobs
def scan_report_ndjson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the scraped lines; bad lines go to a published quarantine."""
    store = fresh_store(spark, data_dir, "scan-lines")
    good, bad = scan_report_lines(load(spark, data_dir, "report_batches"))
    store.publish("report_line_quarantine", bad)
    return good


def merge_report_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "merge-reports")
    return merge_report_batch(store, load(spark, data_dir, "report_batches"))


def replace_table_in_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merge of ``reports`` under the name ``reports`` itself, then read it.

    The store first takes the stored table as its current version; the merge then
    reads that version and publishes a new one next to it.
    """
    store = fresh_store(spark, data_dir, "replace")
    store.publish("reports", load(spark, data_dir, "reports"))
    merge_report_batch(store, load(spark, data_dir, "report_batches"))
    return store.read("reports", REPORTS)


def report_day_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_day_ranges(load(spark, data_dir, "reports"))


def report_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = scan_report_lines(load(spark, data_dir, "report_batches"))
    return report_version_history(load(spark, data_dir, "reports"), rows)


def report_merge_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = scan_report_lines(load(spark, data_dir, "report_batches"))
    return report_merge_changes(load(spark, data_dir, "reports"), rows)


def stale_batch_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = scan_report_lines(load(spark, data_dir, "report_batches"))
    return stale_batch_lines(load(spark, data_dir, "reports"), rows)


def repair_report_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "repair-reports")
    return store.publish("reports", repair_reports(load(spark, data_dir, "reports")))


def migrate_legacy_reports_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Migrate the legacy export and write it as the first stored version of reports."""
    store = TableStore(spark, fresh_store(spark, data_dir, "migrate").root)
    return store.publish("reports", migrate_legacy(load(spark, data_dir, "legacy_exports"), as_of))


def reports_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(fresh_store(spark, data_dir, "csv"), "reports_csv", load(spark, data_dir, "reports"))


def documents_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(fresh_store(spark, data_dir, "csv"), "documents_csv", load(spark, data_dir, "documents"))


def documents_ndjson_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "ndjson")
    docs = load(spark, data_dir, "documents")
    ndjson_round_trip(store, "documents_ndjson", docs)
    return ndjson_round_trip(store, "documents_ndjson", docs)


def pull_new_reports_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None,
                         trial: bool = False) -> DataFrame:
    store = fresh_store(spark, data_dir, "pull")
    return pull_new_reports(store, load(spark, data_dir, "site_pages"), as_of, trial)


def report_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped lines that cannot be merged: line_id, batch_id, reason
    ('not_json_object', 'bad_report_number' or 'bad_pulled_datetime')."""
    _, bad = scan_report_lines(load(spark, data_dir, "report_batches"))
    return bad


# --------------------------------------------------------------- reference SQL
def _key_sql(column: str) -> str:
    return f"json_extract_string(line, '$.\"{KEY_OF_COLUMN[column]}\"')"


_LINES_TYPED = (
    "SELECT line_id, batch_id, "
    + ", ".join(f"{_key_sql(c)} AS {c}" for c in REPORT_TEXT_COLUMNS)
    + f", CAST({_key_sql('report_number')} AS BIGINT) AS report_number"
    + f", {_key_sql('report_class')} AS report_class"
    + f", {_key_sql('a_and_g_references')} AS a_and_g_references"
    + f", CAST({_key_sql('pulled_datetime')} AS TIMESTAMP) AS pulled_datetime"
    + " FROM report_batches WHERE json_valid(line) AND json_type(line) = 'OBJECT'"
    + f" AND ({_key_sql('report_number')} IS NULL OR regexp_full_match({_key_sql('report_number')}, '[0-9]+'))"
    + f" AND ({_key_sql('pulled_datetime')} IS NULL OR regexp_full_match({_key_sql('pulled_datetime')},"
    + " '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'))"
)

# Typed rows of the scraped JSON lines that parse.
SCAN_REPORT_NDJSON_SQL = _LINES_TYPED

_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in REPORT_VALUE_COLUMNS if c != "report_number")

# Stored reports merged with the batch lines, latest version per number.
MERGE_REPORT_BATCH_SQL = f"""
WITH batch AS ({_LINES_TYPED}),
united AS (
  SELECT {', '.join(REPORT_COLUMNS)}, 0 AS src FROM reports
  UNION ALL SELECT {', '.join(REPORT_COLUMNS)}, 1 AS src FROM batch
)
SELECT {', '.join(REPORT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY report_number
                               ORDER BY pulled_datetime DESC NULLS LAST, src DESC, {_TIE_BREAK}) AS rn
  FROM united) WHERE rn = 1
"""

# Stored reports with repeated numbers collapsed to the latest version.
REPAIR_REPORT_STATE_SQL = f"""
SELECT {', '.join(REPORT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY report_number ORDER BY pulled_datetime DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM reports) WHERE rn = 1
"""

# Batch lines older than the stored version of their report.
STALE_BATCH_LINES_SQL = f"""
WITH batch AS ({_LINES_TYPED}),
newest AS (SELECT report_number, max(pulled_datetime) AS stored_pulled FROM reports
           WHERE report_number IS NOT NULL GROUP BY 1)
SELECT b.line_id, b.batch_id, b.report_number, b.pulled_datetime, n.stored_pulled
FROM batch b JOIN newest n ON b.report_number = n.report_number
WHERE b.pulled_datetime IS NOT NULL AND b.pulled_datetime < n.stored_pulled
"""

# The stored tables read back unchanged.
REPORTS_ROUND_TRIP_SQL = "SELECT * FROM reports"
DOCUMENTS_ROUND_TRIP_SQL = "SELECT * FROM documents"

_COMPARED = [c for c in REPORT_VALUE_COLUMNS if c != "report_number"]

# Per report number of the merge: inserted, kept, updated or refreshed.
REPORT_MERGE_CHANGES_SQL = f"""
WITH batch AS ({_LINES_TYPED}),
united AS (
  SELECT {', '.join(REPORT_COLUMNS)}, 0 AS src FROM reports
  UNION ALL SELECT {', '.join(REPORT_COLUMNS)}, 1 AS src FROM batch
),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_number
                                 ORDER BY pulled_datetime DESC NULLS LAST, src DESC, {_TIE_BREAK}) AS rn
    FROM united) WHERE rn = 1
),
prev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_number
                                 ORDER BY pulled_datetime DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM reports) WHERE rn = 1
)
SELECT m.report_number,
       CASE WHEN p.rn IS NULL THEN 'inserted'
            WHEN m.src = 0 THEN 'kept'
            WHEN {' AND '.join(f'm.{c} IS NOT DISTINCT FROM p.{c}' for c in _COMPARED)} THEN 'refreshed'
            ELSE 'updated' END AS change,
       p.pulled_datetime AS old_pulled, m.pulled_datetime AS new_pulled
FROM merged m LEFT JOIN prev p ON m.report_number IS NOT DISTINCT FROM p.report_number
"""

_NUMBER_TEXT = _key_sql("report_number")
_TIME_TEXT = _key_sql("pulled_datetime")

# Scraped lines that cannot be merged, with the first reason.
REPORT_LINE_QUARANTINE_SQL = f"""
SELECT line_id, batch_id, reason FROM (
  SELECT line_id, batch_id,
         CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'not_json_object'
              WHEN {_NUMBER_TEXT} IS NOT NULL AND NOT regexp_full_match({_NUMBER_TEXT}, '[0-9]+')
                THEN 'bad_report_number'
              WHEN {_TIME_TEXT} IS NOT NULL
                   AND NOT regexp_full_match({_TIME_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN 'bad_pulled_datetime'
         END AS reason
  FROM report_batches) WHERE reason IS NOT NULL
"""
