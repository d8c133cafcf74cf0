"""Per-group aggregates that avoid shuffling a large group to a single task.

Both operators sample their input for hot keys before reading it in full, so materialize any
input that is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.joins import join_null_safe

# Log-scale histogram blocks are 0.2% wide, so fewer than 45,000 of them cover all 64-bit integers.
_BLOCKS_PER_LOG_UNIT = 512


def with_group_value(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    column: Column | str,
    output_col: str,
) -> DataFrame:
    """Add ``agg_func(column)`` over each row's group as ``output_col``. Null keys form groups too.

    Regular groups use a window function. Rows with hot keys are not shuffled at all: their
    aggregates, one per key in the bounded list of hot keys, are joined back by broadcast.
    """
    hot_keys = HotKeys.of(df, keys)
    regular_rows = df.filter(~hot_keys.contains(keys)).withColumn(
        output_col, agg_func(column).over(Window.partitionBy(*keys))
    )
    if not hot_keys:
        return regular_rows
    hot_rows = df.filter(hot_keys.contains(keys))
    hot_aggregates = hot_rows.groupBy(*keys).agg(agg_func(column).alias(output_col))
    return regular_rows.unionByName(
        join_null_safe(hot_rows, F.broadcast(hot_aggregates), keys)
    )


def _medians_by_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact medians from a coarse histogram, sorting only the blocks that contain the two middle ranks."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count().alias("_rows"))
    )
    magnitude = F.log1p(F.abs(F.col(value_col).cast("double")))
    counts = counts.withColumn(
        "_block", F.floor(F.signum(value_col) * magnitude * _BLOCKS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "_block").agg(F.sum("_rows").alias("_block_rows"))
    rows_before = F.sum("_block_rows").over(group_window.orderBy("_block")) - F.col(
        "_block_rows"
    )
    group_size = F.sum("_block_rows").over(group_window)
    ranks = histogram.withColumns(
        {
            "_low": F.shiftright(group_size + 1, 1) - rows_before,
            "_high": F.shiftright(group_size + 2, 1) - rows_before,
        }
    )
    median_blocks = ranks.filter(
        (F.col("_high") >= 1) & (F.col("_low") <= F.col("_block_rows"))
    )

    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    ranked = join_null_safe(counts, median_blocks, [*keys, "_block"]).withColumn(
        "_through", cumulative_count
    )
    is_middle_value = (F.col("_through") >= F.col("_low")) & (
        F.col("_through") - F.col("_rows") < F.col("_high")
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("_large_median"))
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute ``aggregates`` per group, plus the exact median of the numeric ``value_col`` as ``output_col``.

    Spark's median holds all of a group's values in one buffer, so it is used only for groups known
    to be small. Medians of hot groups are computed from histograms.
    """
    hot_keys = HotKeys.of(df, keys)
    is_hot = hot_keys.contains(keys)
    summary = df.groupBy(*keys).agg(
        *aggregates, F.median(F.when(~is_hot, F.col(value_col))).alias(output_col)
    )
    if not hot_keys:
        return summary
    joined = join_null_safe(
        summary, _medians_by_histogram(df.filter(is_hot), keys, value_col), keys, "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "_large_median")).drop(
        "_large_median"
    )
