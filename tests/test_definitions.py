"""Check every query expressible in plain SQL against its reference SQL in DuckDB."""

import pytest

from clicklens.catalog import all_queries
from clicklens.ingest import definitions as ingest
from clicklens.quality import definitions as quality
from clicklens.runs import definitions as runs
from clicklens.skew import definitions as skew
from clicklens.taxi import definitions as taxi
from clicklens.traffic import definitions as traffic
from clicklens.visitors import definitions as visitors
from tests.support import assert_matches_sql, shared_data_dir

DEFINITIONS = {
    "traffic_totals": traffic.TRAFFIC_TOTALS,
    "top_regions": traffic.TOP_REGIONS,
    "visit_stats": traffic.VISIT_STATS,
    "visits_by_os": traffic.VISITS_BY_OS,
    "sql_over_views": traffic.HITS_PER_VISIT,
    "daily_counter_report": traffic.DAILY_COUNTER_REPORT,
    "traffic_spikes": traffic.TRAFFIC_SPIKES,
    "traffic_rollup": traffic.TRAFFIC_ROLLUP,
    "explain_traffic_change": traffic.SEGMENT_CHANGES,
    "top_pages_per_counter": traffic.TOP_PAGES_PER_COUNTER,
    "traffic_sources": traffic.TRAFFIC_SOURCES,
    "search_phrases": traffic.SEARCH_PHRASES,
    "page_views": traffic.PAGE_VIEWS,
    "hits_with_valid_regions": traffic.HITS_WITH_VALID_REGIONS,
    "hit_count": traffic.HIT_COUNT,
    "visit_count": traffic.VISIT_COUNT,
    "visit_means": traffic.VISIT_MEANS,
    "visit_maxima": traffic.VISIT_MAXIMA,
    "hits_per_site": traffic.HITS_PER_SITE,
    "busiest_sites": traffic.BUSIEST_SITES,
    "users_per_os": traffic.USERS_PER_OS,
    "hits_per_os_and_site": traffic.HITS_PER_OS_AND_SITE,
    "os_and_site_combinations": traffic.OS_AND_SITE_COMBINATIONS,
    "sessionize_hits": visitors.SESSIONS,
    "attribute_hits_to_visits": visitors.ATTRIBUTED_HITS,
    "burst_users": visitors.BURST_USERS,
    "page_transitions": visitors.PAGE_TRANSITIONS,
    "checkout_funnel": visitors.CHECKOUT_FUNNEL,
    "landing_pages": visitors.LANDING_PAGES,
    "conversion_sources": visitors.CONVERSION_SOURCES,
    "user_profiles": visitors.USER_PROFILES,
    "visitor_history": visitors.VISITOR_HISTORY,
    "weekly_retention": visitors.WEEKLY_RETENTION,
    "rolling_active_users": visitors.ROLLING_ACTIVE_USERS,
    "audience_overlap": visitors.AUDIENCE_OVERLAP,
    "dedupe_hits": quality.DEDUPED_HITS,
    "collapse_visits": quality.COLLAPSED_VISITS,
    "reconcile_hits_and_visits": quality.RECONCILIATION,
    "profile_columns": quality.COLUMN_PROFILE,
    "sample_visits": skew.SAMPLED_VISITS,
    "sample_users_consistently": skew.SAMPLED_USERS,
    "hits_above_threshold": skew.HITS_ABOVE_THRESHOLD,
    "matching_keys": skew.MATCHING_KEYS,
    "same_day_matches": skew.SAME_DAY_MATCHES,
    "skewed_matches": skew.SKEWED_MATCHES,
    "skewed_join_agg": skew.SKEWED_JOIN_GROUPS,
    "skewed_join_at_thresholds": skew.SKEWED_JOIN_AT_THRESHOLDS,
    "threshold_sweep": skew.THRESHOLD_SWEEP,
    "key_skew_profile": skew.KEY_SKEW_PROFILE,
    "inflate_trips": taxi.INFLATED_TRIPS,
    "widen_trips": taxi.WIDE_TRIPS,
    "wide_trip_totals": taxi.WIDE_TRIP_TOTALS,
    "zone_day_self_join": taxi.ZONE_DAY_PAIRS,
    "shared_ride_pairs": taxi.SHARED_RIDE_PAIRS,
    "peak_trips_in_progress": taxi.PEAK_TRIPS_IN_PROGRESS,
    "trips_parquet_roundtrip": taxi.TRIPS_BY_DAY,
    "trip_multi_dim_summary": taxi.ZONE_PAYMENT_SUMMARY,
    "zone_lookup_join": taxi.NAMED_TRIPS,
    "borough_flows": taxi.BOROUGH_FLOWS,
    "validate_trips": taxi.TRIP_STATUSES,
    "taxi_wide_etl_job": taxi.WIDE_RUN_SUMMARY,
    "event_log_summary": runs.EVENT_LOG_SUMMARY,
    "stage_task_skew": runs.STAGE_TASK_SKEW,
    "executor_load": runs.EXECUTOR_LOAD,
    "task_concurrency": runs.TASK_CONCURRENCY,
    "compare_run_settings": runs.RUN_SETTINGS_COMPARISON,
    "job_timeline": runs.JOB_TIMELINE,
    "job_critical_path": runs.JOB_CRITICAL_PATH,
    "cached_storage_usage": runs.CACHED_STORAGE_USAGE,
    "idle_between_jobs": runs.IDLE_BETWEEN_JOBS,
    "loop_trends": runs.LOOP_TRENDS,
    "run_regression_job": runs.RUN_COMPARISON,
    "task_failure_causes": runs.TASK_FAILURE_CAUSES,
    "stage_lineage": runs.STAGE_LINEAGE,
    "slow_executors": runs.SLOW_EXECUTORS,
    "delivery_lateness": ingest.DELIVERY_LATENESS,
    "delivery_drift": ingest.DELIVERY_DRIFT,
    "quarantine_tsv_lines": ingest.QUARANTINED_LINES,
    "resume_file_ingest": ingest.FILE_LEDGER,
    "merge_hit_delivery": ingest.MERGED_HITS,
    "upsert_visit_delivery": ingest.UPSERTED_VISITS,
    "refresh_daily_traffic": ingest.REFRESHED_DAILY_TRAFFIC,
    "colocated_logs_job": ingest.JOIN_REPORT_AFTER_DELIVERY,
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, data_dir), data_dir, DEFINITIONS[name]
    )


@pytest.mark.parametrize(
    "wrong_sql",
    [
        "SELECT count(*) + 1 AS hits FROM web_hits",
        "SELECT count(*) AS other_name FROM web_hits",
        "SELECT CAST(count(*) AS INTEGER) AS hits FROM web_hits",
        "SELECT count(*) AS hits FROM web_hits HAVING false",
    ],
)
def test_assert_matches_sql_detects_mismatch(spark, wrong_sql):
    data_dir = shared_data_dir("sf0.001")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            all_queries()["hit_count"](spark, data_dir), data_dir, wrong_sql
        )
