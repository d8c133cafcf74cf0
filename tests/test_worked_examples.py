"""Tests that check reports against hand-computed results on a small synthetic dataset."""

import pytest

from clicklens.catalog import all_queries
from tests.awkward_tables import write_data_folder
from tests.support import assert_same_rows, at, day
from tests.test_event_logs import event

SHOP = "http://shop.example"
NEWS = "https://WWW.News.example:443/story"


def hit(watch_id, user_id, seconds, path, referer=None, days=0, **overrides):
    times = {"event_time": at(seconds, days), "event_date": day(days)}
    page = {"url": SHOP + path, "referer": referer, "title": path[:2]}
    return {
        "watch_id": watch_id,
        "user_id": user_id,
        "counter_id": 1,
        "region_id": 5,
        "os": 2,
        **times,
        **page,
        **overrides,
    }


def visit(visit_id, user_id, sign, hits, duration, **overrides):
    metrics = {"sign": sign, "hits": hits, "page_views": hits, "duration": duration}
    return {
        "visit_id": visit_id,
        "user_id": user_id,
        "counter_id": 1,
        "start_date": day(),
        **metrics,
        **overrides,
    }


def trip(trip_id, pickup_zone, dropoff_zone, fare_cents, duration_seconds, days=0):
    times = {"pickup_time": at(0, days), "dropoff_time": at(duration_seconds, days)}
    amounts = {"fare_cents": fare_cents, "total_cents": fare_cents}
    return {
        "trip_id": trip_id,
        "pu_location_id": pickup_zone,
        "do_location_id": dropoff_zone,
        **times,
        **amounts,
    }


def task_log_row(
    task_id, executor_id, launch_ms, finish_ms, reason="Success", spilled=0
):
    info = {
        "Task ID": task_id,
        "Executor ID": executor_id,
        "Launch Time": launch_ms,
        "Finish Time": finish_ms,
    }
    metrics = {
        "Executor Run Time": finish_ms - launch_ms,
        "JVM GC Time": 1,
        "Disk Bytes Spilled": spilled,
    }
    outcome = {
        "Stage ID": 3,
        "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": reason},
    }
    line = event("TaskEnd", {**outcome, "Task Info": info, "Task Metrics": metrics})
    return {
        "line_id": task_id,
        "file_path": "eventlog_v2_app/events_1_app",
        "line": line,
    }


TABLES = {
    "web_hits": [
        hit(1, 7, 0, "/a?x=1", NEWS),
        hit(1, 7, 10, "/a#top", NEWS),
        hit(2, 7, 40, "/thanks", SHOP + "/a"),
        hit(3, 8, 100, "/a", "", region_id=None),
        hit(4, 7, 0, "/b", "junk", days=8, os=1),
    ],
    "web_visits": [
        visit(1, 7, 1, 2, 30, is_new=1),
        visit(1, 7, -1, 2, 30, is_new=1),
        visit(1, 7, 1, 3, 40, is_new=1),
        visit(2, 9, 1, 1, None, is_bounce=1),
    ],
    "taxi_trips": [
        trip(1, 1, 2, 500, 60),
        trip(2, 1, 2, 800, 180),
        trip(3, 1, 3, None, 0),
        trip(4, 1, 9, 100, 50, 1),
    ],
    "taxi_zones": [
        {"location_id": zone, "borough": name}
        for zone, name in ((1, "North"), (2, "South"), (3, "South"))
    ],
    "app_log_lines": [
        task_log_row(1, "a", 0, 100),
        task_log_row(2, "b", 0, 400, spilled=9),
        task_log_row(3, "a", 100, 300),
        task_log_row(4, "b", 50, 150, "ExceptionFailure"),
    ],
}

EXPECTED_RESULTS = {
    "daily_counter_report": [
        (1, day(), 4, 2, 2, 1, 1, 4, 40.0),
        (1, day(8), 1, 1, 0, 0, 0, 0, None),
    ],
    "traffic_rollup": [
        (0, None, None, None, 5, 2),
        (1, 1, None, None, 5, 2),
        (2, 1, 5, None, 4, 1),
        (2, 1, None, None, 1, 1),
        (3, 1, 5, 2, 3, 1),
        (3, 1, 5, 1, 1, 1),
        (3, 1, None, 2, 1, 1),
    ],
    "top_pages_per_counter": [
        (1, SHOP + "/a", 1, 3, 2, "/a"),
        (1, SHOP + "/b", 2, 1, 1, "/b"),
        (1, SHOP + "/thanks", 3, 1, 1, "/t"),
    ],
    "traffic_sources": [
        (1, "external", "news.example", 2, 1, 0.4),
        (1, "internal", None, 1, 1, 0.2),
        (1, "direct", None, 1, 1, 0.2),
        (1, "unknown", None, 1, 1, 0.2),
    ],
    "user_profiles": [
        (7, 4, 1, 2, at(0), at(0, 8), 5, 2, 1, 40),
        (8, 1, 1, 1, at(100), at(100), None, 2, 0, 0),
        (9, 0, 0, 0, None, None, None, None, 1, 0),
    ],
    "weekly_retention": [(1, day(), 0, 2, 2, 1.0), (1, day(), 1, 1, 2, 0.5)],
    "rolling_active_users": [(1, day(), 2, 2, 2), (1, day(8), 1, 1, 2)],
    "reconcile_hits_and_visits": [
        (1, day(), 1, 0, 1, 1, 4, 4),
        (1, day(8), 0, 0, 1, 0, 1, 0),
    ],
    "key_skew_profile": [(7, 1, 4, 3, 12, 1.0, 1)],
    "landing_pages": [
        (1, SHOP + "/a", 2, 0.5, 2.0, 20.0),
        (1, SHOP + "/b", 1, 1.0, 1.0, 0.0),
    ],
    "conversion_sources": [(1, "news.example", 1, 1, 1.0), (1, None, 1, 0, 0.0)],
    "page_transitions": [
        (1, SHOP + "/a", SHOP + "/a", 1, 0.5, 10.0),
        (1, SHOP + "/a", SHOP + "/thanks", 1, 0.5, 30.0),
    ],
    "zone_day_self_join": [(1, 4, 10, 1, 300)],
    "borough_flows": [
        ("North", "South", 3, 1300, 120.0, 1, 2, 2),
        ("North", None, 1, 100, 50.0, 1, 9, 1),
    ],
    "executor_load": [
        ("app", "a", 2, 0, None, 300, 2, 0, 0.375),
        ("app", "b", 2, 1, "ExceptionFailure", 500, 2, 9, 0.625),
    ],
    "stage_task_skew": [("app", 3, 0, 3, 200.0, 400, 2.0, 2, 0, 9)],
}


@pytest.fixture(scope="module")
def answer_of(spark, tmp_path_factory):
    data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda name: all_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_result(answer_of, name):
    assert_same_rows(answer_of(name), EXPECTED_RESULTS[name])


def test_retried_hits_are_deduplicated_to_earliest_record(answer_of):
    deduplicated_df = answer_of("dedupe_hits").select(
        "watch_id", "event_time", "copies"
    )
    assert_same_rows(
        deduplicated_df,
        [(1, at(0), 2), (2, at(40), 1), (3, at(100), 1), (4, at(0, 8), 1)],
    )


def test_column_profile_distinguishes_null_from_empty(answer_of):
    profile_df = answer_of("profile_columns").filter(
        "column_name IN ('referer', 'duration')"
    )
    assert_same_rows(
        profile_df,
        [
            ("web_hits", "referer", 5, 0, 1, 4, 2),
            ("web_visits", "duration", 4, 1, 0, 2, 2),
        ],
    )


def test_back_to_back_tasks_do_not_increase_peak_concurrency(answer_of):
    concurrency_df = answer_of("task_concurrency").drop("peak_time")
    assert_same_rows(concurrency_df, [("app", 3, 800, 400, 800 / 400 / 3)])


def test_spike_requires_four_prior_days_and_more_than_three_times_their_median(
    spark, tmp_path
):
    daily_hits = {1: [4, 6, 8, 30, 22], 2: [4, 6, 8, 30, 21], 3: [0, 1, 1, 1, 50]}
    counts = (
        (site, offset, count)
        for site, days in daily_hits.items()
        for offset, count in enumerate(days)
    )
    hits = [
        {"counter_id": site, "event_date": day(offset)}
        for site, offset, count in counts
        for _ in range(count)
    ]
    spikes = all_queries()["traffic_spikes"](
        spark, write_data_folder(tmp_path, {"web_hits": hits})
    )
    assert_same_rows(spikes, [(1, day(4), 22, 7.0, 22 / 7)])
