"""Visitor profiles, cohort retention and rolling active users.

Windows in this module run over dates or weeks, so their size is bounded by the date range regardless of site traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import most_frequent, row_count, total
from clicklens.functions.times import monday_of
from clicklens.sources.schemas import USER_SITE_KEYS


def filter_dated_hits(hits: DataFrame) -> DataFrame:
    return hits.dropna(subset=[*USER_SITE_KEYS, "event_date"])


def user_profiles(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Build a profile per visitor in either log: activity counts, first and last seen, most frequent region and OS.

    Sites, days, regions and operating systems are counted in a single scan using grouping sets. Visit
    metrics are unioned with those counts before the final aggregation, which avoids a join.
    """
    dimensions = ["counter_id", "event_date", "region_id", "os"]
    valid_hits = hits.filter(F.col("user_id").isNotNull())
    hit_metrics = valid_hits.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(
        row_count().alias("rows"),
        (F.grouping("os") == 0).alias("by_os"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    sign = F.col("sign").cast("long")
    visit_metrics = visits.filter(F.col("user_id").isNotNull()).select(
        "user_id", sign.alias("visits"), (sign * F.col("duration")).alias("seconds")
    )
    return (
        hit_metrics.unionByName(visit_metrics, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            total(F.when(F.col("by_os"), F.col("rows"))).alias("hits"),
            F.count("counter_id").alias("counters"),
            F.count("event_date").alias("active_days"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            most_frequent(F.col("region_id"), F.col("rows")).alias("main_region_id"),
            most_frequent(F.col("os"), F.col("rows")).alias("main_os"),
            total("visits").alias("visits"),
            total("seconds").alias("total_duration"),
        )
    )


def weekly_retention(hits: DataFrame) -> DataFrame:
    """Compute the share of each cohort active in each week, with cohorts defined by site and week of first visit."""
    user_weeks = (
        filter_dated_hits(hits)
        .groupBy(*USER_SITE_KEYS)
        .agg(F.collect_set(monday_of("event_date")).alias("weeks"))
    )
    activity = user_weeks.select(
        "counter_id",
        F.array_min("weeks").alias("cohort_week"),
        F.explode("weeks").alias("week"),
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = activity.groupBy(
        "counter_id", "cohort_week", week_offset.alias("week_offset")
    ).agg(row_count().alias("active_users"))
    # Every visitor is active in their first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("counter_id", "cohort_week")
    )
    return cohorts.withColumn("cohort_users", cohort_size).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def rolling_active_users(
    hits: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct visitors per site over trailing windows of ``window_sizes`` days, for each day with hits.

    Each visitor is counted once per window, on their last active day in it. This only requires visitor
    counts by site, day and gap to the next active day, which avoids exploding individual visitors across
    the following days.
    """
    max_window_size = max(window_sizes)
    user_days = (
        filter_dated_hits(hits)
        .groupBy(*USER_SITE_KEYS)
        .agg(F.sort_array(F.collect_set("event_date")).alias("days"))
    )
    activity = user_days.select(
        "counter_id",
        F.inline(
            F.arrays_zip("days", F.slice("days", 2, F.size("days")).alias("next"))
        ),
    )
    gap_days = F.least(F.datediff("next", "days"), F.lit(max_window_size))
    cohorts = activity.groupBy("counter_id", "days", gap_days.alias("absence")).agg(
        row_count().alias("users")
    )

    def count_active_users(window_size: int) -> Column:
        return total(F.when(F.col("age") < window_size, F.col("users")))

    exploded = cohorts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("absence") - 1))
    )
    totals = exploded.groupBy(
        "counter_id", F.date_add("days", F.col("age")).alias("event_date")
    ).agg(
        *(count_active_users(size).alias(f"users_{size}d") for size in window_sizes),
        F.min("age").alias("idle_days"),
    )
    return totals.filter(F.col("idle_days") == 0).drop("idle_days")
