"""Approximate reports for inputs where exact computation is too expensive.

Unique visitors are counted with theta sketches, which retain the smallest hashes seen. They are
exact for small groups, mergeable, and unaffected by duplicate rows or row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import monday_of
from clicklens.operators.shaping import sample_rows

# 8,192 hashes: at most 64 KB per sketch and a standard error of 1.1%.
SKETCH_BITS = 13
# Maximum rank error of a quantile, as a fraction of its group's row count.
QUANTILE_ERROR = 0.001


def _build_user_sketch() -> Column:
    return F.theta_sketch_agg("user_id", SKETCH_BITS)


def _estimate_distinct_users(sketch_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_BITS))


def approx_unique_users(hits: DataFrame) -> DataFrame:
    """Count hits and estimate unique visitors per site (scope ``counter``) and overall (scope ``all``)."""
    site_sketches = hits.groupBy("counter_id").agg(
        row_count().alias("hits"), _build_user_sketch().alias("users")
    )
    per_site = site_sketches.select(
        F.lit("counter").alias("scope"),
        "counter_id",
        "hits",
        F.theta_sketch_estimate("users").alias("approx_users"),
    )
    overall = site_sketches.agg(
        total("hits").alias("hits"),
        _estimate_distinct_users("users").alias("approx_users"),
    )
    return per_site.unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )


def daily_user_summaries(hits: DataFrame) -> DataFrame:
    """Build one visitor sketch per site and day. The sketches can be merged to cover any date range."""
    group_keys = ["counter_id", "event_date"]
    return (
        hits.dropna(subset=[*group_keys, "user_id"])
        .groupBy(*group_keys)
        .agg(_build_user_sketch().alias("users"))
    )


def weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate unique visitors per site and week (starting Monday) by merging the daily sketches."""
    return daily_sketches.groupBy(
        "counter_id", monday_of("event_date").alias("week_start")
    ).agg(
        row_count().alias("days"),
        _estimate_distinct_users("users").alias("approx_users"),
    )


def approx_duration_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 visit duration per site, ignoring the ``sign`` column."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "duration", list(quantiles.values()), int(1 / QUANTILE_ERROR)
    )
    per_site = (
        visits.dropna(subset=["duration"])
        .groupBy("counter_id")
        .agg(row_count().alias("n"), estimates.alias("found"))
    )
    return per_site.select(
        "counter_id",
        "n",
        *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles))
    )


def estimate_regions(
    hits: DataFrame, rand_col: Column, scale_factor: int = 100
) -> DataFrame:
    """Estimate hits per region from a ``1 / scale_factor`` sample, with binomial standard errors."""
    sampled = (
        sample_rows(hits, 1 / scale_factor, rand_col)
        .groupBy("region_id")
        .agg(row_count().alias("sampled_hits"))
    )
    return sampled.withColumns(
        {
            "approx_hits": F.col("sampled_hits") * scale_factor,
            "std_error": F.sqrt(
                F.col("sampled_hits") * (scale_factor * (scale_factor - 1))
            ),
        }
    )
