"""Entry points that run the traffic reports against a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from clicklens.functions.draws import random_by_row_position
from clicklens.sources import tables
from clicklens.sources.outputs import write_output
from clicklens.sources.scratch import new_scratch_path
from clicklens.traffic import (
    changes,
    content,
    definitions,
    estimates,
    reports,
    sites,
    views,
)

SPLIT_DAY = datetime.date(2025, 3, 31)


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total hits and unique visitors."""
    return reports.traffic_totals(tables.hits(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by hit count."""
    return reports.top_regions(tables.hits(spark, data_dir))


def visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration, mean page views and maximum visit duration."""
    return reports.visit_stats(tables.visits(spark, data_dir))


def visits_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operating systems by distinct visit count."""
    return reports.visits_by_os(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir)
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, text: str = definitions.HITS_PER_VISIT
) -> DataFrame:
    """Run a SQL query against the log views. The default query returns hits per recorded visit for each site."""
    return views.run_sql(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir), text
    )


def daily_counter_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily metrics per site from hits and visits, and write them partitioned by day."""
    report = sites.daily_counter_report(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir)
    )
    return write_output(
        report, output or new_scratch_path(spark, "daily-report"), partition_by="day"
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a site's hit count far exceeded its baseline from the preceding week."""
    return sites.traffic_spikes(tables.hits(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and visitors by site, region and operating system, with subtotals."""
    return sites.traffic_rollup(tables.hits(spark, data_dir))


def top_pages_per_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages for each site."""
    return content.top_pages_per_counter(tables.hits(spark, data_dir))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's hits by traffic source."""
    return content.traffic_sources(tables.hits(spark, data_dir))


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search phrases that led to each site."""
    return content.search_phrases(tables.hits(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per site and overall."""
    return estimates.approx_unique_users(tables.hits(spark, data_dir))


def weekly_users_from_daily_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily visitor sketches per site and estimate weekly visitors from the stored sketches."""
    summaries = estimates.daily_user_summaries(tables.hits(spark, data_dir))
    stored = write_output(
        summaries,
        output or new_scratch_path(spark, "daily-users"),
        partition_by="event_date",
    )
    return estimates.weekly_users(stored)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of visit duration per site."""
    return estimates.approx_duration_quantiles(tables.visits(spark, data_dir))


def estimate_regions_from_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate hits per region from a 1% sample, with standard errors."""
    return estimates.estimate_regions(
        tables.hits(spark, data_dir), random_by_row_position(seed, "web_hits")
    )


def explain_traffic_change(
    spark: SparkSession,
    data_dir: str,
    split_day: datetime.date = SPLIT_DAY,
    min_share: float = changes.MIN_SHARE,
) -> DataFrame:
    """Find the site, region and OS combinations whose share of hits changed most at ``split_day``."""
    return changes.explain_change(tables.hits(spark, data_dir), split_day, min_share)
