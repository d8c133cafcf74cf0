"""Simple exploratory queries for newly loaded logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.addresses import host_of, page_of
from clicklens.functions.aggregates import row_count
from clicklens.operators.ranking import descending_order, top_k
from clicklens.operators.shaping import overwrite_where
from clicklens.sources import tables

UNKNOWN_REGION = 0


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each hit's id, visitor, timestamp, host and page, with readable column aliases."""
    hits = tables.hits(spark, data_dir).alias("hit")
    return hits.select(
        F.col("hit.watch_id").alias("hit_id"),
        F.col("hit.user_id").alias("visitor"),
        F.col("event_time").alias("seen_at"),
        host_of("url").alias("host"),
        page_of("url").alias("page"),
    )


def hits_with_valid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits, replacing negative region ids with ``UNKNOWN_REGION``."""
    return overwrite_where(
        tables.hits(spark, data_dir),
        "region_id",
        F.col("region_id") < 0,
        UNKNOWN_REGION,
    )


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hit rows."""
    return tables.hits(spark, data_dir).agg(row_count().alias("hits"))


def visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct visit ids."""
    return tables.visits(spark, data_dir).agg(
        F.count_distinct("visit_id").alias("visits")
    )


def visit_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric visit measure, ignoring nulls per column."""
    measures = ("duration", "page_views", "hits", "is_new", "is_bounce")
    return tables.visits(spark, data_dir).agg(
        *(F.avg(name).alias(f"avg_{name}") for name in measures)
    )


def visit_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum duration, page views, hits and start time across all visits."""
    measures = ("duration", "page_views", "hits", "start_time")
    return tables.visits(spark, data_dir).agg(
        *(F.max(name).alias(f"max_{name}") for name in measures)
    )


def hits_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per site."""
    return (
        tables.hits(spark, data_dir)
        .groupBy("counter_id")
        .agg(row_count().alias("hits"))
    )


def busiest_sites(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sites by hit count."""
    return top_k(
        hits_per_site(spark, data_dir), descending_order("hits", "counter_id"), k
    )


def users_per_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of unique visitors per operating system."""
    return (
        tables.hits(spark, data_dir)
        .groupBy("os")
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )


def hits_per_os_and_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per operating system and site."""
    return (
        tables.hits(spark, data_dir)
        .groupBy("os", "counter_id")
        .agg(row_count().alias("cnt"))
    )


def os_and_site_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct combinations of operating system and site."""
    return hits_per_os_and_site(spark, data_dir).agg(row_count().alias("group_count"))
