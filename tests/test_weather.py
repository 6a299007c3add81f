"""Weather replies: unpacking, strictness, quarantine, budgets and the cache merge.

The payloads and replies below are made up for these tests; some are deliberately
malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.plans.weather import (
    build_weather, merge_cache, refresh_weather_cache, weather_fetch_budget, weather_payload_quarantine,
)
from sightline.schemas import WEATHER_CACHE
from sightline.sources.store import TableStore

CACHE = "hexid string, timestamp timestamp_ntz, date_pulled date, data string"
NOON = dt.datetime(2001, 5, 4, 12)
DAY = dt.date(2024, 1, 1)


def cache_of(spark, payloads):
    return spark.createDataFrame([("c", NOON, DAY, p) for p in payloads], CACHE)


def test_quarantine_lists_exactly_what_the_strict_build_rejects(spark):
    payloads = ['{"days": [{"tempmax": "n/a"}]}', "not json", '{"days": 5}', "", '{"days": [5]}', '[1, 2]',
                '{"days": []} more', "{'days': []}", '{"days": [{"tempmax": "12f"}]}', '{"days": []}}', '{"days": [{"tempmax": "NaN"}]}',
                '{"days": [{"tempmax": "1e2", "preciptype": {"a": 1}}]}', '{"days": []}', '{"x": 1}']
    for p in payloads:
        one = cache_of(spark, [p])
        quarantined = weather_payload_quarantine(one).count() == 1
        try:
            build_weather(one).collect()
            rejected = False
        except Exception:
            rejected = True
        assert quarantined == rejected, p


def test_members_null_text_null_absent_and_later_days(spark):
    payloads = [
        '{"days": [{"tempmax": 61.5, "tempmin": "40", "temp": null, "dew": "null", "preciptype": ["rain","snow"],'
        ' "description": "Showers."}, {"tempmax": 99}]}',
        '{"days": []}',
        '{"other": 1}',
        None,
    ]
    got = build_weather(cache_of(spark, payloads)).collect()
    assert len(got) == 3  # a NULL payload is a failed call and gives no row
    first = [r for r in got if r.temperature_high is not None][0]
    assert (first.temperature_high, first.temperature_low, first.temperature_mid, first.dew_point) == (61.5, 40.0, None, None)
    assert first.precip_type == '["rain","snow"]' and first.summary == "Showers."
    assert sum(1 for r in got if all(r[c] is None for c in r.__fields__[2:])) == 2


@pytest.mark.parametrize("payload", ['{"days": [{"tempmax": "n/a"}]}', "not json", '{"days": 5}', "", "[1, 2]",
                                     '{"days": [5]}', '{"days": [{"tempmax": {"v": 1}}]}'])
def test_strict_build_fails_on_untypeable_payloads(spark, payload):
    with pytest.raises(Exception):
        build_weather(cache_of(spark, [payload])).collect()


def test_quarantine_names_the_first_reason(spark):
    payloads = ['{"days": [{"tempmax": "n/a"}]}', "not json", '{"days": 5}', '{"days": [{"tempmax": true}]}',
                '{"days": [{"tempmax": "12.5", "windspeed": "null"}]}', '[1, 2]', "", '{"days": [5]}',
                '{"days": null}', '{"days": []} more', "{'days': []}", '{"days": [{"tempmax": "12f"}]}']
    got = sorted(r.reason for r in weather_payload_quarantine(cache_of(spark, payloads)).collect())
    assert got == ["bad_days"] * 2 + ["bad_number"] * 3 + ["not_json"] * 5


def test_earliest_pull_wins_even_a_failure(spark):
    old = spark.createDataFrame([("c", NOON, dt.date(2024, 1, 1), None)], CACHE)
    new = spark.createDataFrame([("c", NOON, dt.date(2024, 2, 1), '{"days": []}'),
                                 ("d", NOON, dt.date(2024, 2, 1), "{}")], CACHE)
    got = sorted(tuple(r) for r in merge_cache(old, new).collect())
    assert got == [("c", NOON, dt.date(2024, 1, 1), None), ("d", NOON, dt.date(2024, 2, 1), "{}")]


def _locations(spark, keys):
    rows = [(i, h, NOON) for i, h in enumerate(keys)]
    return spark.createDataFrame(rows, "number long, hexid string, timestamp timestamp_ntz")


def test_budget_takes_keys_in_order_and_flags_leftovers(spark):
    geo = _locations(spark, ["e", "a", "d", "b", "c", "a", None])
    got = weather_fetch_budget(geo, None, 3).orderBy("rank").collect()
    assert [(r.hexid, r.rank, r.limit_reached) for r in got] == [("a", 1, True), ("b", 2, True), ("c", 3, True)]
    assert weather_fetch_budget(geo, None, 5).where(~F.col("limit_reached")).count() == 5
    assert weather_fetch_budget(geo, None, 0).count() == 0


def test_repeated_budgeted_runs_call_each_key_once(spark, tmp_path):
    # Made-up service replies: 'a'..'c' answer, 'd' fails with 500, 'e' times out.
    geo = _locations(spark, ["a", "b", "c", "d", "e", "a"])
    replies = spark.createDataFrame(
        [("a", NOON, 200, "{}", 1), ("b", NOON, 200, "{}", 1), ("c", NOON, 200, "{}", 1), ("d", NOON, 500, "err", 1)],
        "hexid string, timestamp timestamp_ntz, status int, body string, latency_ms int")
    store = TableStore(spark, str(tmp_path / "store"))
    calls, flags = [], []
    for _ in range(3):
        result = refresh_weather_cache(store, geo, replies, limit=3, as_of=DAY)
        calls.append(result.calls)
        flags.append(result.limit_reached)
    assert calls[:2] == [3, 2] and flags[:2] == [True, False]
    cache = {r.hexid: r.data for r in store.read("weather_cache", WEATHER_CACHE).collect()}
    assert cache == {"a": "{}", "b": "{}", "c": "{}", "d": None}  # 'e' timed out: still missing


def test_refresh_with_a_live_client_stores_each_reply_once(spark, tmp_path):
    # Made-up locations in this library's grid, and a made-up service that echoes the URL.
    geo = spark.createDataFrame([(1, 46.5, -121.25, NOON), (2, 46.5, -121.25, NOON), (3, 40.0, -100.0, NOON)],
                                "number long, latitude double, longitude double, timestamp timestamp_ntz")
    from sightline.functions import cells

    geo = geo.withColumn("hexid", cells.cell_id(F.col("latitude"), F.col("longitude")))

    def client(row):
        return 200, '{"url": "%s", "days": []}' % row["request"]

    store = TableStore(spark, str(tmp_path / "live"))
    result = refresh_weather_cache(store, geo, client, limit=10, as_of=DAY, base_url="https://service.test/timeline/")
    assert (result.calls, result.timeouts, result.limit_reached) == (2, 0, False)
    rows = store.read("weather_cache", WEATHER_CACHE).collect()
    assert len(rows) == 2 and all("/timeline/" in r.data and "T12:00:00" in r.data for r in rows)


# Made-up service replies: 'd' has none, so its call times out.
REPLIES = [("a", 200, "{}"), ("b", 500, "err"), ("c", 200, "{}"), ("e", 200, "{}")]


def _replies(spark):
    return spark.createDataFrame(
        [(h, NOON, status, body, 7) for h, status, body in REPLIES],
        "hexid string, timestamp timestamp_ntz, status int, body string, latency_ms int")


def test_stop_between_storing_and_caching_repeats_no_call(spark, tmp_path, monkeypatch):
    from sightline.plans import weather

    geo, store = _locations(spark, "abcde"), TableStore(spark, str(tmp_path / "stop"))
    original = weather.cache_replies

    def stops(store):
        if store.has("weather_calls"):
            raise KeyboardInterrupt
        original(store)

    monkeypatch.setattr(weather, "cache_replies", stops)
    with pytest.raises(KeyboardInterrupt):
        weather.backfill_weather_cache(store, geo, _replies(spark), limit=2, as_of=DAY)
    monkeypatch.setattr(weather, "cache_replies", original)
    final = weather.backfill_weather_cache(store, geo, _replies(spark), limit=2, as_of=DAY)
    assert {r.hexid: r.data for r in final.collect()} == {"a": "{}", "b": None, "c": "{}", "e": "{}"}
    log = sorted((r.run, r.hexid, r.status, r.latency_ms, r.stored) for r in weather.weather_fetch_log(store).collect())
    assert log == [(1, "a", 200, 7, True), (1, "b", 500, 7, True), (2, "c", 200, 7, True), (2, "d", None, None, False), (3, "e", 200, 7, True)]


def test_a_run_adds_its_rows_without_rewriting_the_cache(spark, tmp_path):
    geo, store = _locations(spark, "abcde"), TableStore(spark, str(tmp_path / "grow"))
    refresh_weather_cache(store, geo, _replies(spark), limit=1, as_of=DAY)
    versions = store.version_count("weather_cache")
    files = set(store.data_files(store.current_path("weather_cache")))
    refresh_weather_cache(store, geo, _replies(spark), limit=2, as_of=DAY)
    after = set(store.data_files(store.current_path("weather_cache")))
    assert store.version_count("weather_cache") == versions and files < after and len(after - files) == 1


def test_limit_zero_reports_leftovers_and_a_failing_client_counts_as_unanswered(spark, tmp_path):
    geo, store = _locations(spark, "a"), TableStore(spark, str(tmp_path / "zero"))
    result = refresh_weather_cache(store, geo, _replies(spark), limit=0, as_of=DAY)
    assert (result.calls, result.limit_reached, result.published) == (0, True, False)
    from sightline.operators.fetch import fetch_with_client

    def client(row):
        if row["hexid"] == "b":
            raise TimeoutError
        return 200, "{}"

    keys = spark.createDataFrame([("a", 1), ("b", 2)], "hexid string, timestamp int")
    got = fetch_with_client(keys, client, 1, ["hexid"]).collect()
    assert {r.hexid: r.status for r in got} == {"a": 200, "b": None}


def test_requests_for_cells_of_another_grid_use_one_of_their_locations(spark):
    from sightline.functions.cells import distance_m
    from sightline.plans.weather import weather_requests

    rows = [("foreign", NOON, 46.5, -121.25), ("foreign", NOON, 40.0, -100.0), ("foreign", NOON, None, None)]
    geo = spark.createDataFrame(rows, "hexid string, timestamp timestamp_ntz, latitude double, longitude double")
    budget = spark.createDataFrame(
        [("foreign", NOON), ("foreign", NOON + dt.timedelta(days=1))], "hexid string, timestamp timestamp_ntz")
    got = weather_requests(budget, geo, "https://service.test/")
    assert len({(r.latitude, r.longitude) for r in got.collect()}) == 1
    near = got.crossJoin(geo.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).dropna())
    away = near.select(F.min(distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))).first()[0]
    assert away < 160
    first = got.orderBy("timestamp").first()
    assert first.request == f"https://service.test/{first.latitude:.6f},{first.longitude:.6f}/2001-05-04T12:00:00"


def test_retries_heal_failures_that_locations_use(spark, tmp_path):
    from sightline.plans.weather import WEATHER_CALLS, retry_failed_weather

    store, later = TableStore(spark, str(tmp_path / "retry")), dt.date(2024, 2, 1)
    rows = [("a", DAY, None), ("b", DAY, None), ("c", DAY, None), ("c", later, "{}"), ("d", DAY, None), ("z", later, None), ("z", DAY, None)]
    store.publish("weather_cache", spark.createDataFrame([(h, NOON, day, data) for h, day, data in rows], CACHE))
    got = {r.hexid: (r.date_pulled, r.data) for r in retry_failed_weather(
        store, _locations(spark, "abcd"), _replies(spark), limit=2, as_of=dt.date(2024, 3, 1)).collect()}
    assert got == {"a": (dt.date(2024, 3, 1), "{}"), "b": (DAY, None), "c": (later, "{}"), "d": (DAY, None), "z": (DAY, None)}
    calls = store.read_all("weather_calls", WEATHER_CALLS)
    assert sorted((r.run, r.hexid) for r in calls.collect()) == [(1, "a"), (1, "b"), (2, "d")]
    retry_failed_weather(store, _locations(spark, "abcd"), _replies(spark), limit=2, as_of=dt.date(2024, 3, 1))
    assert store.version_count("weather_calls") == 2


def test_later_runs_of_a_backfill_read_neither_the_cache_nor_other_runs_replies(spark, tmp_path, monkeypatch):
    from sightline.plans import weather

    keys = [f"k{i:02}" for i in range(25)]
    replies = spark.createDataFrame([(k, NOON, 200, "{}", 7) for k in keys], _replies(spark).schema)
    store, asked, reads = TableStore(spark, str(tmp_path / "many")), [], []
    fetch, read = weather.fetch_from_replies, TableStore.read

    def fetches(budget, answers, key):
        asked.append((budget.count(), answers.count()))
        return fetch(budget, answers, key)

    monkeypatch.setattr(weather, "fetch_from_replies", fetches)
    monkeypatch.setattr(TableStore, "read", lambda self, name, schema=None: reads.append(name) or read(self, name, schema))
    final = weather.backfill_weather_cache(store, _locations(spark, keys), replies, limit=4, as_of=DAY)
    assert asked == [(4, 4)] * 6 + [(1, 1)] and len(reads) == 2  # before the first run and after the last
    assert sorted(r.hexid for r in final.collect()) == keys
    log = weather.weather_fetch_log(store).collect()
    assert sorted((r.run, r.hexid) for r in log) == [(i // 4 + 1, k) for i, k in enumerate(keys)]


def test_dealt_budgets_are_those_of_one_run_after_the_other(spark):
    from sightline.operators.budget import deal_budgets, take_budget

    pending = spark.range(37).selectExpr("cast(id * 7 % 37 as string) as k").repartition(5)
    dealt = deal_budgets(pending, ["k"], 10, first_run=3).collect()
    for run in range(3, 7):
        budget = take_budget(pending, ["k"], 10).collect()
        assert sorted((r.k, r.rank, r.limit_reached) for r in dealt if r.run == run) == sorted((r.k, r.rank, r.limit_reached) for r in budget)
        pending = pending.where(~pending.k.isin([r.k for r in budget]))
