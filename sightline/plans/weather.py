"""Weather: unpack cached replies, find and budget cache misses, fetch and merge.

The cache is keyed by (hexid, timestamp): one grid cell and the noon of one
day.  A stored NULL payload is a failed call, cached for good so that it is not
retried; the earliest pull of a key wins.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import cells
from sightline.functions.json import STRICT, is_json_object
from sightline.functions.text import format_second, null_if_token
from sightline.functions.weather import (
    NUMERIC_MEMBERS, PAYLOAD_AS_TEXT, first_day_columns, number_or_null, parse_payload,
)
from sightline.operators.budget import deal_budgets, take_budget
from sightline.operators.fetch import fetch_from_replies, fetch_with_client, replies_to_cache_rows
from sightline.operators.lookup import missing_keys
from sightline.operators.merge import earliest_per_key, merge_versions, rank_versions
from sightline.operators.once import select_once
from sightline.plans.context import fresh_store, load
from sightline.schemas import WEATHER_CACHE, WEATHER_CACHE_COLUMNS, WEATHER_KEY, WEATHER_MEMBERS
from sightline.session import run_date
from sightline.sources.store import TableStore
from sightline.sources.tables import read_table

DAILY_QUOTA = 1000
DEFAULT_LIMIT = 900
# Stands in for the address of the weather service in use.
EXAMPLE_SERVICE_URL = "https://weather.example.org/timeline/"


# --------------------------------------------------------------------------- build
def build_weather(cache: DataFrame, strict: bool = True) -> DataFrame:
    """One typed row per cache row with a payload: hexid, timestamp and 17 measures.

    The payload is parsed once per row (one ``from_json`` feeding all columns).
    Strict mode fails the job on a payload that is not a JSON object (empty
    text included), a ``days`` that is not an array of objects, or a numeric
    member holding other text.
    """
    parsed = select_once(cache.where(F.col("data").isNotNull()), ["hexid", "timestamp"], [
        parse_payload(F.col("data"), strict).alias("_p"), is_json_object(F.col("data")).alias("_object")])
    if strict:
        refused = F.raise_error(F.lit("weather payload is not JSON")).cast(PAYLOAD_AS_TEXT)
        payload = F.when(F.col("_object"), F.col("_p")).otherwise(refused)
        parsed = parsed.select("hexid", "timestamp", payload.alias("_p"))
    return parsed.select("hexid", "timestamp", *first_day_columns(F.col("_p"), strict))


def payload_problems(cache: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of every row with a payload, and ``reason``: why strict typing would reject it, or NULL."""
    data = F.col("data")
    parsed = select_once(cache.where(data.isNotNull()), keep, [
        parse_payload(data, strict=False).alias("_p"),
        F.from_json(data, "struct<days: string>", STRICT)["days"].alias("_days"),
        F.from_json(data, "struct<days: array<string>>", STRICT)["days"].alias("_items"),
        (~is_json_object(data)).alias("_not_object"),
    ])
    day = F.get(F.col("_p")["days"], 0)
    bad_number = F.lit(False)
    for m in NUMERIC_MEMBERS:
        text = null_if_token(day[m])
        bad_number = bad_number | (text.isNotNull() & number_or_null(text).isNull())
    raw_days = F.col("_days")
    not_array = raw_days.isNotNull() & ~F.ltrim(raw_days).startswith("[")
    non_object_item = F.exists(F.col("_items"), lambda e: e.isNotNull() & ~F.ltrim(e).startswith("{"))
    reason = (
        F.when(F.col("_not_object"), F.lit("not_json"))
        .when(not_array | F.coalesce(non_object_item, F.lit(False)), F.lit("bad_days"))
        .when(bad_number, F.lit("bad_number"))
    )
    return parsed.select(*keep, reason.alias("reason"))


def weather_payload_quarantine(cache: DataFrame) -> DataFrame:
    """Payloads that strict typing would reject, with the first reason:
    'not_json' (not one JSON object), 'bad_days' (``days`` present but not an
    array of objects) or 'bad_number' (a numeric member of the first day holding
    text that is not a number, or an object, array or boolean)."""
    return payload_problems(cache, ["hexid", "timestamp", "date_pulled"]).where("reason is not null")


def placed_replies(cache: DataFrame) -> DataFrame:
    """Weather that can be lent to other places: build_weather's columns, with the reply's own
    ``latitude`` and ``longitude``.  Replies without a day, without a place given in numbers, or
    that strict typing would reject are left out."""
    sound = payload_problems(cache, ["hexid", "timestamp", "data"]).where("reason is null")
    parsed = select_once(sound, ["hexid", "timestamp"], [
        parse_payload(F.col("data"), strict=False).alias("_p"),
        F.from_json("data", "struct<latitude: double, longitude: double>", STRICT).alias("_place"),
    ])
    placed = parsed.where((F.size("_p.days") > 0) & F.col("_place.latitude").isNotNull() & F.col("_place.longitude").isNotNull())
    return placed.select("hexid", "timestamp", "_place.*", *first_day_columns(F.col("_p"), strict=False))


def failed_weather_keys(cache: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Keys whose kept cache row (earliest pull) is a stored failure, with the
    number of locations that use each key."""
    kept = earliest_per_key(cache.select(*WEATHER_CACHE_COLUMNS), WEATHER_KEY, "date_pulled")
    failed = kept.where(F.col("data").isNull()).select(*WEATHER_KEY, "date_pulled")
    uses = geocoded.where(F.col("hexid").isNotNull() & F.col("timestamp").isNotNull()).groupBy(*WEATHER_KEY).agg(
        F.count(F.lit(1)).alias("reports")
    )
    return failed.join(uses, WEATHER_KEY, "left").select(
        *WEATHER_KEY, "date_pulled", F.coalesce("reports", F.lit(0)).cast("long").alias("reports")
    )


# ------------------------------------------------------------------ misses & budget
def missing_weather_keys(geocoded: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Keys used by locations with no cache row at all, and how many locations use each."""
    return missing_keys(geocoded, cache, WEATHER_KEY, count_as="reports")


def weather_fetch_budget(geocoded: DataFrame, cache: DataFrame | None, limit: int = DEFAULT_LIMIT,
                         exclude: DataFrame | None = None) -> DataFrame:
    """The first ``limit`` missing keys in (hexid, timestamp) order, with rank and
    ``limit_reached``.  ``exclude`` holds keys not to call (timed out earlier)."""
    missing = missing_keys(geocoded, cache, WEATHER_KEY)
    if exclude is not None:
        missing = missing.join(exclude.select(*WEATHER_KEY), WEATHER_KEY, "left_anti")
    return take_budget(missing, WEATHER_KEY, limit).select(*WEATHER_KEY, "rank", "limit_reached")


def weather_requests(budget: DataFrame, geocoded: DataFrame, base_url: str) -> DataFrame:
    """One ``request`` per budgeted key, ``{base_url}{lat},{lon}/{yyyy-MM-ddTHH:mm:ss}``,
    with the ``latitude`` and ``longitude`` asked for.

    A hexid of this library's grid asks for its cell's centre.  One of another grid
    has no computable centre; it asks for the centre of this grid's cell that holds
    one of its locations (the smallest such cell id), the same for all its keys.
    The client adds the service's access key at call time.
    """
    prefix = f"hex{cells.DEFAULT_RESOLUTION}:"
    own = F.col("hexid").startswith(prefix)
    located = (
        geocoded.join(budget.where(~own).select("hexid").distinct(), "hexid", "left_semi")
        .groupBy("hexid").agg(F.min(cells.cell_id(F.col("latitude"), F.col("longitude"))).alias("_cell"))
    )
    cell = F.when(own, F.col("hexid")).otherwise(F.col("_cell"))
    center = cells.cell_center(cell)
    asked = budget.join(located, "hexid", "left").select(
        *budget.columns, center["lat"].alias("latitude"), center["lon"].alias("longitude"))
    return asked.withColumn("request", F.format_string(
        "%s%.6f,%.6f/%s", F.lit(base_url), F.col("latitude"), F.col("longitude"), format_second(F.col("timestamp"))))


def fetch_weather_payloads(budget: DataFrame, replies: DataFrame, as_of: _dt.date) -> DataFrame:
    """Stored rows for the budgeted calls that got an answer (status not NULL)."""
    fetched = fetch_from_replies(budget.select(*WEATHER_KEY), replies, WEATHER_KEY)
    return replies_to_cache_rows(fetched, WEATHER_KEY, as_of)


def merge_cache(cache: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Earliest ``date_pulled`` per key wins, even a failure; a stored row beats a new one."""
    return merge_versions(
        None if cache is None else cache.select(*WEATHER_CACHE_COLUMNS),
        new_rows.select(*WEATHER_CACHE_COLUMNS), WEATHER_KEY, "date_pulled", keep="earliest", tie="old",
    )


# --------------------------------------------------------------------- refreshes
# One row per call to the service, timeouts (NULL status) included.
WEATHER_CALLS = T.StructType([
    T.StructField("run", T.IntegerType()), *WEATHER_CACHE.fields[:2],
    T.StructField("called_on", T.DateType()), T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()), T.StructField("body", T.StringType()),
])


@dataclass
class RefreshResult:
    cache: DataFrame
    calls: int
    timeouts: int
    limit_reached: bool
    published: bool


def _adopt_cache(store: TableStore) -> None:
    """Publish the stored cache once with one row per key; later runs only add rows to it."""
    version = store.current_path("weather_cache")
    if version is None or not store.marked("weather_cache_adopted", version.rsplit("/", 1)[-1]):
        stored = store.read_or_empty("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)
        _replace_cache(store, earliest_per_key(stored, WEATHER_KEY, "date_pulled"))


def _replace_cache(store: TableStore, cache: DataFrame) -> None:
    store.publish("weather_cache", cache)
    store.mark("weather_cache_adopted", store.current_path("weather_cache").rsplit("/", 1)[-1])


def cache_replies(store: TableStore) -> None:
    """Add the replies of the last run's calls to the cache, unless they are there.

    A run stores its replies before this, so one that stopped in between is
    completed here by the next, and no call is repeated.
    """
    last = store.current_path("weather_calls")
    if last is None or store.marked("weather_calls_cached", last.rsplit("/", 1)[-1]):
        return
    _adopt_cache(store)
    rows = store.spark.read.schema(WEATHER_CALLS).parquet(last).where("status is not null")
    if last in store.new_keys:
        store.new_keys.remove(last)  # a second attempt must look at what the first one added
    else:
        # At most one run's calls, so the cache is only scanned for them, never shuffled.
        keys = F.broadcast(rows.select(*WEATHER_KEY))
        held = store.read("weather_cache", WEATHER_CACHE).select(*WEATHER_KEY).join(keys, WEATHER_KEY, "left_semi")
        rows = rows.join(held.distinct().checkpoint(eager=True), WEATHER_KEY, "left_anti")
    store.append("weather_cache", rows.select(
        *WEATHER_KEY, F.col("called_on").alias("date_pulled"), F.when(F.col("status") == 200, F.col("body")).alias("data")))
    store.mark("weather_calls_cached", last.rsplit("/", 1)[-1])


def _call_service(store: TableStore, budget: DataFrame, geocoded: DataFrame, replies, as_of: _dt.date,
                  client_partitions: int, base_url: str | None, uncached: bool = True) -> DataFrame:
    """Call the budgeted keys of a ``run``, store the replies once, then cache them; returns the run's calls.

    ``uncached`` tells that the cache has none of the keys, so it need not be searched for them.
    """
    if callable(replies):
        if base_url is None:
            raise ValueError("a live client needs the base_url of its service")
        fetched = fetch_with_client(weather_requests(budget, geocoded, base_url), replies, client_partitions, WEATHER_KEY)
        fetched = fetched.withColumn("latency_ms", F.lit(None))
    else:
        fetched = fetch_from_replies(budget, replies, WEATHER_KEY)
    log = store.publish("weather_calls", fetched.select(
        "run", *WEATHER_KEY, F.lit(as_of).cast("date").alias("called_on"),
        F.col("status").cast("int"), F.col("latency_ms").cast("int"), "body"))
    if uncached:
        store.new_keys.add(store.current_path("weather_calls"))
    cache_replies(store)
    return log


def refresh_weather_cache(
    store: TableStore,
    geocoded: DataFrame,
    replies,
    limit: int = DEFAULT_LIMIT,
    as_of: _dt.date | None = None,
    client_partitions: int = 4,
    base_url: str | None = None,
) -> RefreshResult:
    """One budgeted refresh of the stored cache.

    ``replies`` is either a table of recorded service replies (hexid, timestamp,
    status, latency_ms, body), answered by a join, or a client ``fn(request_row) ->
    (status, body)`` called once per budgeted request (the row carries the
    ``request`` built from ``base_url``) by at most ``client_partitions`` concurrent
    tasks.  The replies of a run are stored in the log ``weather_calls`` before
    anything reads them, and then added to ``weather_cache``.  Keys that are called
    are absent from the cache, so a run writes its own rows and nothing else.  With
    no key to call, nothing is written and the stored cache is returned unchanged.
    """
    cache_replies(store)
    cache = store.read_or_empty("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)
    missing = missing_keys(geocoded, cache, WEATHER_KEY)
    budget = take_budget(missing, WEATHER_KEY, limit).checkpoint(eager=True)
    first = budget.select("limit_reached").first()
    if first is None:
        return RefreshResult(cache, 0, 0, limit == 0 and not missing.isEmpty(), False)
    budget = budget.withColumn("run", F.lit(store.version_count("weather_calls") + 1))
    log = _call_service(store, budget, geocoded, replies, run_date(as_of), client_partitions, base_url)
    counts = log.agg(F.count("*").alias("calls"), F.count_if(F.col("status").isNull()).alias("timeouts")).first()
    cache = store.read("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)
    return RefreshResult(cache, counts["calls"], counts["timeouts"], first["limit_reached"], True)


def backfill_weather_cache(
    store: TableStore,
    geocoded: DataFrame,
    replies,
    limit: int = DEFAULT_LIMIT,
    as_of: _dt.date | None = None,
    max_runs: int | None = None,
    client_partitions: int = 4,
    base_url: str | None = None,
) -> DataFrame:
    """Call every missing key once, at most ``limit`` per run, and return the final cache.

    The missing keys are found once and dealt to the runs in key order, and recorded replies
    with them, so a run reads and writes its own rows only, however many runs there are.
    The log ``weather_calls`` lasts between runs: a backfill that stopped goes on
    with the keys that it has no call for on ``as_of``, timeouts included.
    """
    as_of = run_date(as_of)
    cache_replies(store)
    _adopt_cache(store)
    called = store.read_all("weather_calls", WEATHER_CALLS).where(F.col("called_on") == F.lit(as_of))
    missing = missing_keys(geocoded, store.read("weather_cache", WEATHER_CACHE), WEATHER_KEY)
    pending = missing.join(called.select(*WEATHER_KEY), WEATHER_KEY, "left_anti")
    for budget, answers in islice(_budgets(store, pending, replies, limit), max_runs):
        _call_service(store, budget, geocoded, answers, as_of, client_partitions, base_url)
    return store.read("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)


def _budgets(store: TableStore, pending: DataFrame, replies, limit: int) -> Iterator[tuple[DataFrame, object]]:
    """Keys and replies of each run that it takes to call ``pending`` in order, at most ``limit`` at a time.

    A client answers for any key, so it is the same for all runs.
    """
    if limit < 1:
        return

    def by_run(name: str, rows: DataFrame) -> DataFrame:
        return store.read_staged(store.stage(name, rows.repartition("run"), by="run"), rows.schema)

    first = store.version_count("weather_calls") + 1
    budgets = by_run("weather_budgets", deal_budgets(pending.select(*WEATHER_KEY), WEATHER_KEY, limit, first))
    last = budgets.agg(F.max("run")).first()[0]
    if last is None:
        return
    if not callable(replies):
        wanted = replies.select(*WEATHER_KEY, "status", "latency_ms", "body")
        answers = by_run("weather_answers", wanted.join(budgets.select(*WEATHER_KEY, "run"), WEATHER_KEY))

    def own(rows: DataFrame, run: int) -> DataFrame:
        # One run's rows are few: one task joins them without a shuffle.
        return rows.where(F.col("run") == run).coalesce(1)

    for run in range(first, last + 1):
        yield own(budgets, run), replies if callable(replies) else own(answers, run).drop("run")


def retry_failed_weather(
    store: TableStore,
    geocoded: DataFrame,
    replies,
    limit: int = DEFAULT_LIMIT,
    as_of: _dt.date | None = None,
    client_partitions: int = 4,
    base_url: str | None = None,
) -> DataFrame:
    """Call the cached failures that locations still use once more, at most ``limit`` per
    run, and put good replies in their place.

    A key with any reply in the cache keeps its earliest one and is not called.  The
    log of calls lasts, so after a stop no key is called again on the same day and
    replies that had not reached the cache still do.
    """
    as_of = run_date(as_of)

    def today() -> DataFrame:
        return store.read_all("weather_calls", WEATHER_CALLS).where(F.col("called_on") == F.lit(as_of))

    def heal(cache: DataFrame) -> None:
        good = today().where("status = 200 and body is not null").select(
            *WEATHER_KEY, F.struct(F.col("called_on").alias("date_pulled"), F.col("body").alias("data")).alias("_new"))
        new = F.when(F.col("data").isNull(), F.col("_new"))
        _replace_cache(store, cache.join(good, WEATHER_KEY, "left").select(
            *WEATHER_KEY, F.coalesce(new["date_pulled"], "date_pulled").alias("date_pulled"), F.coalesce("data", new["data"]).alias("data")))

    cache_replies(store)
    cache = store.read_or_empty("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)
    heal(rank_versions(cache, WEATHER_KEY, [F.col("data").isNull(), F.col("date_pulled").asc_nulls_last(), F.col("data")]))
    failed = store.read("weather_cache", WEATHER_CACHE).where("data is null").select(*WEATHER_KEY)
    wanted = failed.join(geocoded.select(*WEATHER_KEY), WEATHER_KEY, "left_semi")
    pending = wanted.join(today().select(*WEATHER_KEY), WEATHER_KEY, "left_anti")
    for budget, answers in _budgets(store, pending, replies, limit):
        _call_service(store, budget, geocoded, answers, as_of, client_partitions, base_url, uncached=False)
        heal(store.read("weather_cache", WEATHER_CACHE))
    return store.read("weather_cache", WEATHER_CACHE).select(*WEATHER_CACHE_COLUMNS)


def weather_fetch_log(store: TableStore) -> DataFrame:
    """Every call made so far: its run, key, day, status, latency and whether its reply was stored."""
    calls = store.read_all("weather_calls", WEATHER_CALLS)
    return calls.select("run", *WEATHER_KEY, "called_on", "status", "latency_ms", F.col("status").isNotNull().alias("stored"))


def call_quota_by_day(calls: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Calls, failures and timeouts of each day of a call log, and what they left of the quota.

    Every call counts, also refused and repeated ones; ``quota_left`` is negative on days
    that went over the quota."""
    n = F.count(F.lit(1))
    return calls.groupBy(F.col("called_at").cast("date").alias("day")).agg(
        n.alias("calls"), F.count_if(F.col("status") != 200).alias("failures"), F.count_if(F.col("status").isNull()).alias("timeouts"),
        (F.lit(quota) - n).alias("quota_left"))


CALL_QUOTA_BY_DAY_SQL = """
SELECT CAST(called_at AS DATE) AS day, count(*) AS calls, count(*) FILTER (status <> 200) AS failures,
       count(*) FILTER (status IS NULL) AS timeouts, 1000 - count(*) AS quota_left
FROM weather_calls GROUP BY 1
"""


# -------------------------------------------------------------------------- jobs
def call_quota_by_day_job(spark: SparkSession, data_dir: str, quota: int = DAILY_QUOTA) -> DataFrame:
    """Compare the weather calls of each day with the daily quota."""
    return call_quota_by_day(read_table(spark, data_dir, "weather_calls"), quota)


def build_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table built from the stored cache."""
    return build_weather(load(spark, data_dir, "weather_cache"))


def weather_payload_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_payload_quarantine(load(spark, data_dir, "weather_cache"))


def failed_weather_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_weather_keys(load(spark, data_dir, "weather_cache"), load(spark, data_dir, "geocoded"))


def missing_weather_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_weather_keys(load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_cache"))


def take_fetch_budget_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    return weather_fetch_budget(load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_cache"), limit)


def build_weather_requests_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                               base_url: str = EXAMPLE_SERVICE_URL) -> DataFrame:
    """The requests of the next run; ``base_url`` is the service's address, with a final '/'."""
    geocoded = load(spark, data_dir, "geocoded")
    budget = weather_fetch_budget(geocoded, load(spark, data_dir, "weather_cache"), limit).checkpoint(eager=True)
    return weather_requests(budget, geocoded, base_url).select(*WEATHER_KEY, "latitude", "longitude", "request")


def weather_fetch_log_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                          as_of: _dt.date | None = None) -> DataFrame:
    """Backfill the weather cache and list every call that took."""
    store = fresh_store(spark, data_dir, "fetch-log")
    backfill_weather_cache(store, load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_service"), limit, as_of)
    return weather_fetch_log(store)


def fetch_weather_payloads_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                               as_of: _dt.date | None = None) -> DataFrame:
    """Answer the budgeted calls from the recorded service replies and store them once."""
    store = fresh_store(spark, data_dir, "fetch")
    geocoded = load(spark, data_dir, "geocoded")
    budget = weather_fetch_budget(geocoded, load(spark, data_dir, "weather_cache"), limit)
    rows = fetch_weather_payloads(budget, load(spark, data_dir, "weather_service"), run_date(as_of))
    return store.publish("weather_fetches", rows)


def refresh_weather_cache_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                              as_of: _dt.date | None = None) -> DataFrame:
    store = fresh_store(spark, data_dir, "refresh")
    return refresh_weather_cache(
        store, load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_service"), limit, as_of
    ).cache


def backfill_weather_cache_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                               as_of: _dt.date | None = None) -> DataFrame:
    store = fresh_store(spark, data_dir, "backfill")
    return backfill_weather_cache(
        store, load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_service"), limit, as_of
    )


def retry_failed_weather_job(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT,
                             as_of: _dt.date | None = None) -> DataFrame:
    store = fresh_store(spark, data_dir, "retry")
    return retry_failed_weather(
        store, load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_service"), limit, as_of
    )


def repair_weather_cache_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated cell-day keys to the earliest pull and publish the cache."""
    store = fresh_store(spark, data_dir, "repair-cache")
    return store.publish("weather_cache", earliest_per_key(
        load(spark, data_dir, "weather_cache").select(*WEATHER_CACHE_COLUMNS), WEATHER_KEY, "date_pulled"))


# --------------------------------------------------------------- reference SQL
def _weather_member_sql(column: str, member: str, numeric: bool) -> str:
    text = f"NULLIF(json_extract_string(data, '$.days[0].{member}'), 'null')"
    return f"CAST({text} AS FLOAT) AS {column}" if numeric else f"{text} AS {column}"


# The weather table: first day's members of each stored payload, typed.
WEATHER_SQL = (
    'SELECT hexid, "timestamp", '
    + ", ".join(_weather_member_sql(c, m, n) for c, m, n in WEATHER_MEMBERS)
    + " FROM weather_cache WHERE data IS NOT NULL"
)

# Keys used by locations that the cache lacks, with how many locations use them.
MISSING_WEATHER_KEYS_SQL = """
SELECT g.hexid, g."timestamp", CAST(count(*) AS BIGINT) AS reports
FROM geocoded g
WHERE g.hexid IS NOT NULL AND g."timestamp" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_cache c WHERE c.hexid = g.hexid AND c."timestamp" = g."timestamp")
GROUP BY g.hexid, g."timestamp"
"""

# The first 900 missing keys in key order, with rank and the leftover flag.
TAKE_FETCH_BUDGET_SQL = """
WITH missing AS (
  SELECT DISTINCT g.hexid, g."timestamp" FROM geocoded g
  WHERE g.hexid IS NOT NULL AND g."timestamp" IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM weather_cache c WHERE c.hexid = g.hexid AND c."timestamp" = g."timestamp")
), ranked AS (
  SELECT hexid, "timestamp", CAST(row_number() OVER (ORDER BY hexid, "timestamp") AS INTEGER) AS rank,
         count(*) OVER () > 900 AS limit_reached
  FROM missing
)
SELECT * FROM ranked WHERE rank <= 900
"""

# Keys whose earliest cached reply is a failure, with the locations needing them.
FAILED_WEATHER_KEYS_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY hexid, "timestamp"
                               ORDER BY date_pulled ASC NULLS LAST, data ASC NULLS FIRST) AS rn
  FROM weather_cache
), uses AS (
  SELECT hexid, "timestamp", count(*) AS n FROM geocoded
  WHERE hexid IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT k.hexid, k."timestamp", k.date_pulled, CAST(coalesce(u.n, 0) AS BIGINT) AS reports
FROM kept k LEFT JOIN uses u ON k.hexid = u.hexid AND k."timestamp" = u."timestamp"
WHERE k.rn = 1 AND k.data IS NULL
"""

# The cache with repeated keys collapsed to the earliest pull.
REPAIR_WEATHER_CACHE_SQL = """
SELECT hexid, "timestamp", date_pulled, data FROM (
  SELECT *, row_number() OVER (PARTITION BY hexid, "timestamp"
                               ORDER BY date_pulled ASC NULLS LAST, data ASC NULLS FIRST) AS rn
  FROM weather_cache) WHERE rn = 1
"""
