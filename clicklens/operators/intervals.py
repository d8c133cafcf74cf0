"""Point-in-interval joins that avoid enumerating point-interval pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.joins import skew_join

# Offset that makes timestamps positive, so that they can be grouped into blocks by their leading bits.
_ORIGIN = 2**61
# Long blocks are scanned in chunks of 2**32 microseconds, a little over an hour.
_CHUNK_BITS = 32


def _endpoints_by_level(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return both endpoints of every interval as ``_at``, with their highest differing bit as ``_level``."""
    start = F.col("start") + _ORIGIN
    end = F.col("end") + _ORIGIN
    valid_intervals = intervals.dropna(subset=[*keys, "start", "end", "interval_id"])
    endpoints = valid_intervals.select(
        *keys,
        (F.length(F.bin(start.bitwiseXOR(end))) - 1).alias("_level"),
        F.explode(F.array(start, end)).alias("_at"),
        "start",
        "interval_id",
    )
    return endpoints.groupBy(*keys, "_level", "_at", "start").agg(
        F.max("interval_id").alias("interval_id")
    )


def _running_max(events: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return the point rows with the running maximum of ``_best``, ordered by ``_step`` within each block.

    Each chunk of a block is scanned independently. The maximum of earlier chunks is carried over as an extra row.
    """
    events = events.withColumn("_stretch", F.shiftright("_step", _CHUNK_BITS))
    chunk_keys = [*block_keys, "_stretch"]
    chunk_maxima = (
        events.filter(F.col("_level") > _CHUNK_BITS)
        .groupBy(*chunk_keys)
        .agg(F.max("_best").alias("_best"))
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = chunk_maxima.withColumn("_best", F.max("_best").over(preceding_window))
    running_window = Window.partitionBy(*chunk_keys).orderBy(F.asc_nulls_first("_step"))
    with_max = events.unionByName(carryover, allowMissingColumns=True).withColumn(
        "_best", F.max("_best").over(running_window)
    )
    return with_max.dropna(subset=["point", "_best"])


def join_latest_covering_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each point the ``start`` and ``interval_id`` of the covering interval with the latest start.

    Points have a ``point`` column; intervals have ``start``, ``end`` and ``interval_id``. Timestamps are
    epoch microseconds, both bounds are inclusive, and ties go to the greatest id. Nulls never match.

    This is a centred interval tree built with window functions. An interval whose endpoints first differ
    in bit L spans a suffix of one aligned block of 2**L timestamps and a prefix of the next. When a block
    is swept towards that boundary, the best covering interval is a running maximum. Each distinct point
    probes only the levels that its key uses, so the cost stays linear even when a key has millions of
    overlapping intervals or one that lasts for years.
    """
    endpoints = _endpoints_by_level(intervals, keys)
    level_bounds = endpoints.groupBy(*keys, "_level").agg(
        F.min("_at").alias("_from"), F.max("_at").alias("_to")
    )
    distinct_points = (
        points.dropna(subset=[*keys, "point"]).select(*keys, "point").distinct()
    )
    hot_keys = HotKeys.of(points, keys)
    probes = (
        skew_join(distinct_points, level_bounds, keys, hot=hot_keys)
        .withColumn("_at", F.col("point") + _ORIGIN)
        .filter(F.col("_at").between(F.col("_from"), F.col("_to")))
    )

    endpoint_events = endpoints.withColumn(
        "_best", F.struct("start", "interval_id")
    ).select(*keys, "_level", "_at", "_best")
    events = endpoint_events.unionByName(
        probes.select(*keys, "_level", "_at", "point"), allowMissingColumns=True
    )
    events = events.withColumn(
        "_block", F.call_function("shiftright", F.col("_at"), F.col("_level"))
    )
    sweep_order = F.when(F.col("_block").bitwiseAND(1) == 0, F.col("_at")).otherwise(
        -F.col("_at")
    )
    matches = _running_max(
        events.withColumn("_step", sweep_order), [*keys, "_level", "_block"]
    )

    latest_matches = (
        matches.groupBy(*keys, "point")
        .agg(F.max("_best").alias("_best"))
        .select(*keys, "point", "_best.*")
    )
    return skew_join(points, latest_matches, [*keys, "point"], "left")
