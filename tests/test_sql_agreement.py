"""Each job agrees with its DuckDB statement of the same rules.

Runs on the smallest scale and on the odd-rows copy (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck_for
from dailywx.plans import duckdb_sql as sql
from dailywx.plans import jobs

CASES = {
    "stage_observations": (jobs.stage_observations, sql.STAGED_OBSERVATIONS_SQL),
    "stage_stations": (jobs.stage_stations, sql.STAGED_STATIONS_SQL),
    "stage_inventory": (jobs.stage_inventory, sql.STAGED_INVENTORY_SQL),
    "stage_countries": (jobs.stage_countries, sql.STAGED_COUNTRIES_SQL),
    "staging_rejects": (jobs.staging_rejects, sql.STAGING_REJECTS_SQL),
    "scan_target_observations": (jobs.scan_target_observations, sql.TARGET_OBSERVATIONS_SQL),
    "seed_key_check": (jobs.seed_key_check, sql.SEED_REPEATED_KEYS_SQL),
    "observations_converted": (jobs.observations_converted, sql.CONVERTED_OBSERVATIONS_SQL),
    "station_elements": (jobs.station_elements, sql.STATION_ELEMENTS_SQL),
    "pivot_columns": (jobs.pivot_columns, sql.PIVOT_COLUMNS_SQL),
    "daily_pivot": (jobs.daily_pivot, sql.DAILY_PIVOT_SQL),
    "daily_weather": (jobs.daily_weather, sql.DAILY_WEATHER_SQL),
    "check_not_null": (jobs.check_not_null, sql.TMAX_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, sql.REPEATED_CITIES_SQL),
    "check_unique_combination": (jobs.check_unique_combination, sql.REPEATED_STAGED_KEYS_SQL),
    "check_accepted_range": (jobs.check_accepted_range, sql.TMAX_OUT_OF_RANGE_SQL),
    "check_tmax_gte_tmin": (jobs.check_tmax_gte_tmin, sql.TMAX_BELOW_TMIN_SQL),
    "check_suite": (jobs.check_suite, sql.CHECK_RESULTS_SQL),
    "quality_summary": (jobs.quality_summary, sql.QUALITY_SUMMARY_SQL),
    "city_coverage": (jobs.city_coverage, sql.CITY_COVERAGE_SQL),
    "narrative_parity": (jobs.narrative_parity, sql.NARRATIVE_PARITY_SQL),
    "verify_report": (jobs.verify_report, sql.VERIFY_REPORT_SQL),
    "missing_days": (jobs.missing_days, sql.MISSING_DAYS_SQL),
    "station_freshness": (jobs.station_freshness, sql.STATION_FRESHNESS_SQL),
    "snow_ratio": (jobs.snow_ratio, sql.SNOW_RATIO_SQL),
    "element_profile": (jobs.element_profile, sql.ELEMENT_PROFILE_SQL),
    "quality_by_country": (jobs.quality_by_country, sql.QUALITY_BY_COUNTRY_SQL),
    "monthly_station_summary": (jobs.monthly_station_summary, sql.MONTHLY_STATION_SUMMARY_SQL),
    "conflicting_duplicates": (jobs.conflicting_duplicates, sql.CONFLICTING_DUPLICATES_SQL),
    "inventory_vs_observed": (jobs.inventory_vs_observed, sql.INVENTORY_VS_OBSERVED_SQL),
    "excluded_elements_report": (jobs.excluded_elements_report, sql.EXCLUDED_ELEMENTS_SQL),
    "target_metadata_gaps": (jobs.target_metadata_gaps, sql.TARGET_METADATA_GAPS_SQL),
    "station_month_completeness": (jobs.station_month_completeness, sql.STATION_MONTH_COMPLETENESS_SQL),
    "trace_flag_audit": (jobs.trace_flag_audit, sql.TRACE_FLAG_AUDIT_SQL),
    "element_month_completeness": (jobs.element_month_completeness, sql.ELEMENT_MONTH_COMPLETENESS_SQL),
    "replacement_stations": (jobs.replacement_stations, sql.REPLACEMENT_STATIONS_SQL),
    "window_search": (jobs.window_search, sql.WINDOW_SEARCH_SQL),
    "raw_row_balance": (jobs.raw_row_balance, sql.RAW_ROW_BALANCE_SQL),
}

ORDERED = {"quality_summary", "city_coverage", "verify_report"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, duck_small, name):
    job, statement = CASES[name]
    assert_same(job(spark, small_dir), duck_small, statement, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, statement = CASES[name]
    assert_same(job(spark, odd_dir), duck_for(odd_dir), statement, ordered=name in ORDERED)


NARRATIVE_CASES = {
    "pending_rows": (jobs.pending_rows, sql.PENDING_ROWS_SQL),
    "next_pending": (jobs.next_pending, sql.NEXT_PENDING_SQL),
    "stale_narratives": (jobs.stale_narratives, sql.STALE_NARRATIVES_SQL),
    "narrative_backlog_by_city": (jobs.narrative_backlog_by_city, sql.NARRATIVE_BACKLOG_SQL),
    "expected_element_sets": (jobs.expected_element_sets, sql.EXPECTED_ELEMENT_SETS_SQL),
    "units_legend": (jobs.units_legend, sql.UNITS_LEGEND_SQL),
    "assign_batches": (jobs.assign_batches, sql.ASSIGN_BATCHES_SQL),
    "parse_replies": (jobs.parse_replies, sql.PARSED_REPLIES_SQL),
    "unparseable_replies": (jobs.unparseable_replies, sql.UNPARSEABLE_REPLIES_SQL),
    "validate_echoed_keys": (jobs.validate_echoed_keys, sql.VALIDATED_ITEMS_SQL),
    "batch_stats": (jobs.batch_stats, sql.BATCH_STATS_SQL),
    "narrative_fact_check": (jobs.narrative_fact_check, sql.UNSUPPORTED_CLAIMS_SQL),
    "narrative_accuracy_by_model": (jobs.narrative_accuracy_by_model, sql.NARRATIVE_ACCURACY_BY_MODEL_SQL),
}


@pytest.mark.parametrize("name", sorted(NARRATIVE_CASES))
def test_narratives_small_scale(spark, small_dir, duck_small, name):
    job, statement = NARRATIVE_CASES[name]
    assert_same(job(spark, small_dir), duck_small, statement, ordered=name == "next_pending")


@pytest.mark.parametrize("name", sorted(NARRATIVE_CASES))
def test_narratives_odd_rows(spark, odd_dir, name):
    job, statement = NARRATIVE_CASES[name]
    assert_same(job(spark, odd_dir), duck_for(odd_dir), statement, ordered=name == "next_pending")
