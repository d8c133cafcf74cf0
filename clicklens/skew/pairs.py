"""Count hit-visit pairs that share a visitor and site, without materializing the pairs.

A key's join cardinality is the product of its row counts on the two sides, which is quadratic for a hot
key. Each side is therefore pre-aggregated, and the join multiplies the counts. A key then has one
row on the visit side and at most one per operating system and region remainder on the hit side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import total
from clicklens.operators.joins import count_join_rows
from clicklens.sources.schemas import USER_SITE_KEYS

# Hits pass a threshold from 0 to 99 if their region id modulo 100 is strictly above it.
REGION_MODULUS = 100


def region_remainder() -> Column:
    """Return ``region_id`` modulo 100. The sign is preserved, so negative ids pass no threshold."""
    return F.col("region_id") % REGION_MODULUS


def filter_above_threshold(hits: DataFrame, threshold: int) -> DataFrame:
    return hits.filter(region_remainder() > threshold)


def count_pairs_per_os_and_site(
    hits: DataFrame, visits: DataFrame, threshold: int
) -> DataFrame:
    """Count join rows as ``cnt`` per operating system and site, for the hits above ``threshold``."""
    joined = count_join_rows(
        filter_above_threshold(hits, threshold), visits, USER_SITE_KEYS, by=["os"]
    )
    return joined.groupBy("os", "counter_id").agg(F.sum("join_rows").alias("cnt"))


def threshold_sweep(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Count join rows and distinct (os, site) groups for every threshold, using a single join.

    A row passes the thresholds below its remainder, and a group those below its maximum
    remainder. Both are counted per remainder, then summed cumulatively in descending threshold order.
    """
    filtered_hits = filter_above_threshold(hits, 0).withColumn(
        "remainder", region_remainder().cast("int")
    )
    joined = count_join_rows(
        filtered_hits, visits, USER_SITE_KEYS, by=["os", "remainder"]
    )
    pair_counts = joined.groupBy("os", "counter_id", "remainder").agg(
        F.sum("join_rows").alias("pairs")
    )
    is_max_remainder = F.col("remainder") == F.max("remainder").over(
        Window.partitionBy("os", "counter_id")
    )
    increments = pair_counts.select(
        (F.col("remainder") - 1).alias("threshold"),
        is_max_remainder.cast("long").alias("groups"),
        "pairs",
    )

    threshold_range = hits.sparkSession.range(REGION_MODULUS, numPartitions=1)
    thresholds = threshold_range.select(F.col("id").cast("int").alias("threshold"))
    counts_by_max_threshold = (
        increments.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(total("groups").alias("groups"), total("pairs").alias("pairs"))
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    return counts_by_max_threshold.select(
        "threshold",
        F.sum("groups").over(cumulative_window).alias("group_count"),
        F.sum("pairs").over(cumulative_window).alias("joined_rows"),
    ).orderBy("threshold")
