"""Cleaning and data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.quality import checks, cleaning, deliveries, dependencies
from clicklens.sources import tables, tsv


def dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits with duplicates and retries removed."""
    return cleaning.dedupe_hits(tables.hits(spark, data_dir))


def collapse_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each visit after applying cancellations."""
    return cleaning.collapse_visits(tables.visits(spark, data_dir))


def reconcile_hits_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the hit and visit logs per site and day."""
    return checks.reconcile_hits_and_visits(
        tables.hits(spark, data_dir), tables.visits(spark, data_dir)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every hit and visit column."""
    hit_profile_df = checks.profile_columns(tables.hits(spark, data_dir), "web_hits")
    return hit_profile_df.unionByName(
        checks.profile_columns(tables.visits(spark, data_dir), "web_visits")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days after their event date hits and visits are delivered."""
    return deliveries.measure_lateness(
        tables.hit_lines(spark, data_dir), tables.visit_lines(spark, data_dir)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the delivery and the stored table for each categorical column."""
    hit_inputs = tables.hits(spark, data_dir), tables.hit_lines(spark, data_dir)
    visit_inputs = tables.visits(spark, data_dir), tables.visit_lines(spark, data_dir)
    hit_drift_df = deliveries.measure_drift(
        *hit_inputs, tsv.HIT_LAYOUT, deliveries.CODED_HIT_COLUMNS
    )
    return hit_drift_df.unionByName(
        deliveries.measure_drift(
            *visit_inputs, tsv.VISIT_LAYOUT, deliveries.CODED_VISIT_COLUMNS
        )
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the minimal keys and functional dependencies of the hit and visit tables."""
    hit_keys_df = dependencies.discover_keys(tables.hits(spark, data_dir), "web_hits")
    return hit_keys_df.unionByName(
        dependencies.discover_keys(tables.visits(spark, data_dir), "web_visits")
    )
