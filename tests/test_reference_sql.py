"""Each query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from sightline.plans import locations, reports, search, sightings, unmapped, warehouse, weather
from tests.reference import assert_same_rows, duck

CASES = {
    "build_weather": (weather.build_weather_job, weather.WEATHER_SQL),
    "missing_weather_keys": (weather.missing_weather_keys_job, weather.MISSING_WEATHER_KEYS_SQL),
    "take_fetch_budget": (weather.take_fetch_budget_job, weather.TAKE_FETCH_BUDGET_SQL),
    "call_quota_by_day": (weather.call_quota_by_day_job, weather.CALL_QUOTA_BY_DAY_SQL),
    "failed_weather_keys": (weather.failed_weather_keys_job, weather.FAILED_WEATHER_KEYS_SQL),
    "repair_weather_cache": (weather.repair_weather_cache_job, weather.REPAIR_WEATHER_CACHE_SQL),
    "build_sightings": (sightings.build_sightings_job, sightings.SIGHTINGS_SQL),
    "locations_with_weather": (sightings.locations_with_weather_job, sightings.LOCATIONS_WITH_WEATHER_SQL),
    "sightings_by_state_season": (sightings.sightings_by_state_season_job, sightings.SIGHTINGS_BY_STATE_SEASON_SQL),
    "weather_coverage_by_state": (sightings.weather_coverage_by_state_job, sightings.WEATHER_COVERAGE_BY_STATE_SQL),
    "sightings_per_cell": (sightings.sightings_per_cell_job, sightings.SIGHTINGS_PER_CELL_SQL),
    "top_cells_by_reports": (sightings.top_cells_by_reports_job, sightings.TOP_CELLS_BY_REPORTS_SQL),
    "class_disagreements": (sightings.class_disagreements_job, sightings.CLASS_DISAGREEMENTS_SQL),
    "reconcile_reports_locations": (sightings.reconcile_reports_locations_job, sightings.RECONCILE_REPORTS_LOCATIONS_SQL),
    "check_not_null": (warehouse.check_not_null_job, warehouse.CHECK_NOT_NULL_SQL),
    "check_unique": (warehouse.check_unique_job, warehouse.CHECK_UNIQUE_SQL),
    "check_unique_combination": (warehouse.check_unique_combination_job, warehouse.CHECK_UNIQUE_COMBINATION_SQL),
    "check_accepted_values": (warehouse.check_accepted_values_job, warehouse.CHECK_ACCEPTED_VALUES_SQL),
    "check_accepted_range": (warehouse.check_accepted_range_job, warehouse.CHECK_ACCEPTED_RANGE_SQL),
    "check_not_null_proportion": (warehouse.check_not_null_proportion_job, warehouse.CHECK_NOT_NULL_PROPORTION_SQL),
    "check_source_tables": (warehouse.check_source_tables_job, warehouse.CHECK_SOURCE_TABLES_SQL),
    "check_weather_model": (warehouse.check_weather_model_job, warehouse.CHECK_WEATHER_MODEL_SQL),
    "check_sightings_model": (warehouse.check_sightings_model_job, warehouse.CHECK_SIGHTINGS_MODEL_SQL),
    "check_failing_values": (warehouse.check_failing_values_job, warehouse.CHECK_FAILING_VALUES_SQL),
    "scan_report_ndjson": (reports.scan_report_ndjson_job, reports.SCAN_REPORT_NDJSON_SQL),
    "merge_report_batch": (reports.merge_report_batch_job, reports.MERGE_REPORT_BATCH_SQL),
    "replace_table_in_place": (reports.replace_table_in_place_job, reports.MERGE_REPORT_BATCH_SQL),
    "repair_report_state": (reports.repair_report_state_job, reports.REPAIR_REPORT_STATE_SQL),
    "stale_batch_lines": (reports.stale_batch_lines_job, reports.STALE_BATCH_LINES_SQL),
    "report_merge_changes": (reports.report_merge_changes_job, reports.REPORT_MERGE_CHANGES_SQL),
    "report_line_quarantine": (reports.report_line_quarantine_job, reports.REPORT_LINE_QUARANTINE_SQL),
    "reports_csv_round_trip": (reports.reports_csv_round_trip_job, reports.REPORTS_ROUND_TRIP_SQL),
    "documents_csv_round_trip": (reports.documents_csv_round_trip_job, reports.DOCUMENTS_ROUND_TRIP_SQL),
    "documents_ndjson_round_trip": (reports.documents_ndjson_round_trip_job, reports.DOCUMENTS_ROUND_TRIP_SQL),
    "repair_geocoded_state": (locations.repair_geocoded_state_job, locations.REPAIR_GEOCODED_STATE_SQL),
    "search_reports": (search.search_reports_job, search.SEARCH_REPORTS_SQL),
    "place_unmapped_reports": (unmapped.place_unmapped_reports_job, unmapped.PLACE_UNMAPPED_REPORTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
