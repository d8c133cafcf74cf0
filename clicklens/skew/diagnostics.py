"""Profile key skew and estimate join cardinality before running a job."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.operators.ranking import descending_order, top_k

# A frequent-items sketch of this size has an error below 0.05% of the row count.
_TRACKED_VALUES = 8_192
_SKETCH_GROUPS = 512

_log = logging.getLogger(__name__)

JOIN_SKETCH_WIDTH = 2**16
_STANDARD_ERRORS = 5


def _union_sides(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Union the join keys of both sides, flagging each row's source with a 1 in ``left_rows`` or ``right_rows``."""
    one, zero = F.lit(1), F.lit(0)
    return left.select(
        *join_keys, one.alias("left_rows"), zero.alias("right_rows")
    ).unionByName(
        right.select(*join_keys, zero.alias("left_rows"), one.alias("right_rows"))
    )


def _count_sides(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    grouped = (
        _union_sides(left, right, join_keys)
        .dropna(subset=list(join_keys))
        .groupBy(*join_keys)
    )
    key_counts = grouped.agg(
        F.sum("left_rows").alias("left_rows"), F.sum("right_rows").alias("right_rows")
    )
    return key_counts.withColumn("join_rows", F.col("left_rows") * F.col("right_rows"))


def count_rows_per_key(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and ``join_rows`` for each key that an inner join would match."""
    return _count_sides(left, right, join_keys).filter(F.col("join_rows") > 0)


def key_skew_profile(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` join keys by output row count, with their share of the total join output."""
    key_counts = count_rows_per_key(left, right, join_keys)
    total_join_rows = key_counts.agg(F.sum(F.col("join_rows").cast("double"))).scalar()
    ranked = top_k(key_counts, descending_order("join_rows", *join_keys), k)
    return ranked.select(
        *key_counts.columns,
        (F.col("join_rows") / total_join_rows).alias("join_share"),
        "position",
    )


def shuffle_balance(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    partition_counts: Sequence[int],
) -> DataFrame:
    """Measure the partition skew of a plain join on ``join_keys`` for each shuffle partition count.

    Keys are assigned with Spark's shuffle hash, so the results are exact. A ratio of 1 means no
    skew. If the largest partition stops shrinking as partitions are added, a single hot key dominates
    it, and only pre-aggregating or salting helps.
    """
    key_counts = _count_sides(left, right, join_keys).withColumn(
        "partitions", F.explode(F.lit(list(partition_counts)))
    )
    partition_sizes = key_counts.groupBy(
        "partitions", F.pmod(F.hash(*join_keys), "partitions")
    ).agg(
        F.sum(F.col("left_rows") + F.col("right_rows")).alias("input"),
        F.sum("join_rows").alias("output"),
    )

    def build_skew_metrics(size_col: str) -> tuple[Column, Column]:
        ratio = F.try_divide(F.max(size_col), F.sum(size_col) / F.col("partitions"))
        return F.max(size_col).alias(f"max_{size_col}_rows"), ratio.alias(
            f"{size_col}_skew_ratio"
        )

    return partition_sizes.groupBy("partitions").agg(
        row_count().alias("used_partitions"),
        *build_skew_metrics("input"),
        *build_skew_metrics("output"),
    )


def approx_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values of the integer ``columns`` whose estimated share of the rows is at least ``min_share``.

    One scan builds a frequent-items sketch per column and task, and only the sketches are shuffled. They
    are merged in groups first, which bounds the final task's input regardless of the number of scan tasks.
    """
    max_hot_keys = math.ceil(1 / min_share) + 1
    max_items_tracked = F.lit(_TRACKED_VALUES)

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("long"), max_items_tracked
        ).alias(f"sketch_{name}")

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(f"sketch_{name}"), max_items_tracked
        )
        top_items = F.call_function(
            "approx_top_k_estimate", merged, F.lit(max_hot_keys)
        )
        return F.struct(F.lit(name).alias("column_name"), top_items.alias("values"))

    grouped = df.select(
        *columns, (F.spark_partition_id() % _SKETCH_GROUPS).alias("_group")
    ).groupBy("_group")
    partial_sketches = grouped.agg(
        row_count().alias("rows"), *map(build_sketch, columns)
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    global_group = partial_sketches.groupBy(F.lit("all"))
    estimates = global_group.agg(
        F.sum("rows").alias("rows"),
        F.array(*map(estimate_top_k, columns)).alias("columns"),
    )
    item_counts = estimates.select("rows", F.inline("columns")).select(
        "rows", "column_name", F.inline("values")
    )
    hot_keys = item_counts.filter(
        F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("rows"))
    )
    return hot_keys.select(
        "column_name",
        F.col("item").alias("key_value"),
        F.col("count").alias("approx_rows"),
    )


def estimate_join_size(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    relative_error: float = 0.2,
    absolute_error: int = 100,
    width: int = JOIN_SKETCH_WIDTH,
) -> DataFrame:
    """Estimate inner join cardinality, returning one row of ``left_rows``, ``right_rows`` and ``approx_pairs``.

    Each side goes into a count sketch, in which each key adds +1 or -1 to one of ``width`` buckets, so a
    task shuffles at most ``width`` rows. The inner product of the sketches estimates the cardinality, and
    their norms bound its standard error. If the join is too sparse to meet the error
    tolerance, this falls back to exact counts per key.
    """
    key_hash = F.xxhash64(*join_keys)
    keys_not_null = F.lit(True)
    for key in join_keys:
        keys_not_null = keys_not_null & F.isnotnull(key)
    sign = F.when(keys_not_null, F.when(key_hash < 0, -1).otherwise(1))
    buckets = (
        _union_sides(left, right, join_keys)
        .groupBy(F.pmod(key_hash, F.lit(width)))
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
            F.sum(sign * F.col("left_rows")).cast("double").alias("left"),
            F.sum(sign * F.col("right_rows")).cast("double").alias("right"),
        )
    )
    left_bucket = F.col("left")
    right_bucket = F.col("right")
    left_rows, right_rows, approx_pairs, left_norm_sq, right_norm_sq = buckets.agg(
        total("left_rows"),
        total("right_rows"),
        total(left_bucket * right_bucket),
        total(left_bucket * left_bucket),
        total(right_bucket * right_bucket),
    ).first()

    margin = _STANDARD_ERRORS * math.sqrt(
        (left_norm_sq * right_norm_sq + approx_pairs**2) / width
    )
    is_precise = margin <= max(relative_error * (approx_pairs - margin), absolute_error)
    _log.info(
        "join on %s: sketched %.0f +- %.0f pairs, %s",
        join_keys,
        approx_pairs,
        margin,
        "kept" if is_precise else "recounted",
    )
    if is_precise:
        estimate = left.sparkSession.range(1, numPartitions=1).select(
            F.lit(max(0, int(approx_pairs))).alias("pairs")
        )
    else:
        estimate = count_rows_per_key(left, right, join_keys).agg(
            total("join_rows").alias("pairs")
        )
    metrics = {
        "left_rows": F.lit(left_rows),
        "right_rows": F.lit(right_rows),
        "approx_pairs": F.col("pairs"),
    }
    return estimate.select(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
