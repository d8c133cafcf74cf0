"""The four core traffic reports. Duplicate rows are counted, and null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.joins import skew_join
from clicklens.operators.ranking import descending_order, top_k
from clicklens.sources.schemas import USER_SITE_KEYS

DEFAULT_TOP_K = 10


def traffic_totals(hits: DataFrame) -> DataFrame:
    """Return one row with the total hit count and the exact distinct visitor count."""
    return hits.agg(
        row_count().alias("total_hits"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def hits_per_region(hits: DataFrame) -> DataFrame:
    return hits.groupBy("region_id").agg(row_count().alias("hits_count"))


def rank_regions(region_hits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_k(region_hits, descending_order("hits_count", "region_id"), k)


def top_regions(hits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` regions by hit count, breaking ties by lowest region ID."""
    return rank_regions(hits_per_region(hits), k)


def visit_stats(visits: DataFrame) -> DataFrame:
    """Return one row with mean duration, mean page views and maximum duration over all rows, regardless of sign."""
    return visits.agg(
        F.avg("duration").alias("avg_duration"),
        F.avg("page_views").alias("avg_pageviews"),
        F.max("duration").alias("max_duration"),
    )


def visits_per_os(
    hits: DataFrame, visits: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count distinct visits per ``os``, attributing a visit to every OS its user had on that site and day.

    Include ``day`` in ``group_cols`` for a daily breakdown. Joining hits directly to visits is quadratic
    for heavy users, so the OS codes for each user, site and day are first packed into 64-bit bitmap words.
    Each visit then joins to a row or two, and the bitmaps are decoded only after the visits are counted.
    """
    join_keys = [*USER_SITE_KEYS, "day"]
    os_code = F.coalesce(F.col("os").cast("int"), F.lit(0))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), os_code.bitwiseAND(63)
    )
    os_bitmaps = (
        hits.withColumn("day", F.col("event_date"))
        .groupBy(*join_keys, F.shiftright(F.col("os").cast("int"), 6).alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
    )
    valid_visits = visits.select(
        *USER_SITE_KEYS, F.col("start_date").alias("day"), "visit_id"
    ).dropna(subset=join_keys)
    per_visit = (
        skew_join(valid_visits, os_bitmaps, join_keys)
        .groupBy(*group_cols, "visit_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    per_word = per_visit.groupBy(*group_cols, "word", "bits").agg(
        F.count("visit_id").alias("visits")
    )

    exploded = per_word.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    set_bits = exploded.filter(F.getbit("bits", "bit") == 1)
    return set_bits.groupBy(
        *group_cols, (F.col("word") * 64 + F.col("bit")).cast("short").alias("os")
    ).agg(F.sum("visits").alias("visit_count"))


def visits_by_os(
    hits: DataFrame, visits: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` operating systems by distinct visit count, breaking ties by lowest OS code."""
    return top_k(visits_per_os(hits, visits), descending_order("visit_count", "os"), k)
