"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from clicklens.catalog import all_queries
from clicklens.plans import taxi_wide_etl
from clicklens.runs import tasks
from clicklens.sources import tables
from tests.support import get_physical_plan, settings, shared_data_dir

NO_AUTO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan(spark):
    def get_query_plan(name):
        with settings(spark, NO_AUTO_BROADCAST_CONFIG):
            return get_physical_plan(
                all_queries()[name](spark, shared_data_dir("sf0.001"))
            )

    return get_query_plan


def scanned_columns(plan):
    return [
        {field.split(":")[0] for field in fields.split(",")}
        for fields in re.findall("struct<(.*)>$", plan, re.M)
    ]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("traffic_totals", ["user_id"]),
        ("top_regions", ["region_id"]),
        ("visit_stats", ["duration page_views"]),
        (
            "visits_by_os",
            [
                "user_id counter_id start_date visit_id",
                "user_id counter_id event_date os",
            ],
        ),
        ("threshold_sweep", ["user_id counter_id region_id os", "user_id counter_id"]),
        ("sessionize_hits", ["user_id counter_id event_time url"]),
        (
            "user_profiles",
            [
                "user_id counter_id event_time event_date region_id os",
                "user_id sign duration",
            ],
        ),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(plan, name, columns):
    assert scanned_columns(plan(name)) == [set(scan.split()) for scan in columns]


@pytest.mark.parametrize("name", ["top_regions", "visits_by_os", "key_skew_profile"])
def test_top_k_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name", ["top_pages_per_counter", "audience_overlap", "recommend_counters"]
)
def test_top_k_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_sketches_are_merged_with_two_level_aggregation(plan):
    two_level_pattern = (
        r"(?s)approx_top_k_combine.*hashpartitioning\(_group.*approx_top_k_accumulate"
    )
    assert re.search(two_level_pattern, plan("approx_hot_keys"))


def test_join_is_materialized_before_median(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONFIG):
        summary = tasks.event_log_summary(
            tables.log_lines(spark, shared_data_dir("sf0.001"))
        )
        assert "Join" not in get_physical_plan(summary)


def test_wide_table_is_scanned_once_for_both_join_sides(spark):
    wide_df = tables.trips(spark, shared_data_dir("sf0.001")).withColumn(
        "w_total", F.lit(1)
    )
    assert "taxi_trips" not in get_physical_plan(
        taxi_wide_etl.join_payment_groups(wide_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sample_hits",
        "inject_hot_key",
        "inflate_trips",
        "widen_trips",
        "zone_lookup_join",
    ],
)
def test_row_wise_queries_do_not_shuffle(plan, name):
    assert not re.search(r"\bExchange", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "visits_by_os",
        "skewed_join_agg",
        "threshold_sweep",
        "key_skew_profile",
        "attribute_hits_to_visits",
        "shared_ride_pairs",
        "zone_day_self_join",
        "forecast_counter_hits",
        "job_critical_path",
        "search_phrases",
        "page_transitions",
        "idle_between_jobs",
        "loop_trends",
        "task_failure_causes",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_unchecked_broadcasts(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Broadcast", plan(name))
