"""Visitor report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.sources import tables
from clicklens.visitors import audience, history, journeys, overlap, sessions


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize raw hits with a 30-minute inactivity timeout."""
    return sessions.sessionize(tables.hits(spark, data_dir))


def attribute_hits_to_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hit to the recorded visit that covers its event time."""
    return sessions.attribute_hits_to_visits(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir)
    )


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with at least 20 hits on a site within one minute."""
    return sessions.burst_users(tables.hits(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions for each site."""
    return journeys.page_transitions(tables.hits(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered visitor funnel: item page, cart, checkout, confirmation."""
    return journeys.funnel(tables.hits(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate and session length for each landing page."""
    return journeys.landing_pages(tables.hits(spark, data_dir))


def conversion_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each site's visitors to their first-touch referrer host and count those who completed an order."""
    return journeys.conversion_sources(tables.hits(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hit and visit logs into one summary row per visitor."""
    return audience.user_profiles(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate for each weekly cohort of new visitors."""
    return audience.weekly_retention(tables.hits(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active visitor counts for each site."""
    return audience.rolling_active_users(tables.hits(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, return the top five other sites by audience similarity."""
    return overlap.audience_overlap(tables.hits(spark, data_dir))


def visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each visitor's region, operating system and browser as validity intervals."""
    return history.visitor_history(tables.hits(spark, data_dir))
