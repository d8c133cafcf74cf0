"""Skew-tolerant operators for order-dependent computations within a key.

A window partitioned by key sorts all of a key's rows in one task. These operators split the ordering into
blocks, such as time slots, process each block independently and combine only one or two rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.times import MINUTE, SECOND, floor_div
from clicklens.operators.hot_keys import HotKeys, shuffle_partitions
from clicklens.sources.scratch import materialize

SLOT = 10 * MINUTE

_HOT_KEY_BLOCK_DURATION = SECOND // 10


def with_time_block(df: DataFrame, keys: Sequence[str], micros: Column) -> DataFrame:
    """Add ``block``, the row's time floored to ``SLOT``, or to 100 ms if its key is hot in that slot.

    A block therefore has either an unskewed share of the rows or at most 100,000 distinct timestamps, and a
    key's rows with the same timestamp always share a block. Eagerly samples the keys and times.
    """
    slotted = df.withColumn("_slot", floor_div(micros, SLOT))
    slot_keys = [*keys, "_slot"]
    duration = F.when(
        HotKeys.of(slotted, slot_keys).contains(slot_keys), _HOT_KEY_BLOCK_DURATION
    ).otherwise(SLOT)
    return slotted.withColumn("block", micros - F.pmod(micros, duration)).drop("_slot")


def split_hot_keys_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``stretch``, a range id that splits ``hot_keys`` evenly along ``order_by`` and is 0 for other keys.

    This creates blocks where time slots are too coarse, such as for a burst within one second. The ranges are
    materialized because their bounds are sampled.
    """
    cold_rows = df.filter(~hot_keys.contains(keys)).withColumn("stretch", F.lit(0))
    if not hot_keys:
        return cold_rows
    num_ranges = min(sum(hot_keys.pieces.values()), shuffle_partitions(df.sparkSession))
    hot_rows = df.filter(hot_keys.contains(keys)).repartitionByRange(
        num_ranges, *keys, *order_by
    )
    return cold_rows.unionByName(
        materialize(hot_rows.withColumn("stretch", F.spark_partition_id()), "stretches")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct with the ``columns`` of the key's preceding row, or null for its first row.

    ``order_by`` must be unique within a key and ``block`` must be non-decreasing in that order.
    """
    current = F.struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(current).over(block_window),
            "_is_last": F.lead(F.lit(False), default=True).over(block_window),
        }
    )
    # The first and last rows of a key's blocks share one window partition; the rest stay partitioned by block.
    is_boundary = F.col("previous").isNull() | F.col("_is_last")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("_block"))
    ).orderBy(*order_by)
    filled = lagged.withColumn(
        "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
    )
    return filled.drop("_block", "_is_last")


def running_peak(
    deltas: DataFrame,
    keys: Sequence[str],
    position_col: str,
    delta_col: str,
    block: Column,
    totals: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Return each key's ``peak`` running sum of ``delta_col`` and ``peak_at``, the first position to reach it.

    ``position_col`` must be unique within a key and ``block`` must be non-decreasing in that order. The columns in
    ``totals`` are also summed per key. If ``inclusive`` is false, a delta takes effect only after its position.
    """

    def aggregate_peak(
        df: DataFrame, group_keys: Sequence[str], level: Column
    ) -> DataFrame:
        peak = F.min(F.struct((-F.col("_level")).alias("depth"), F.col("peak_at")))
        sums = [F.sum(name).alias(name) for name in (delta_col, *totals)]
        levels = df.withColumn("_level", level)
        return levels.groupBy(*group_keys).agg(
            (-peak["depth"]).alias("peak"), peak["peak_at"].alias("peak_at"), *sums
        )

    with_blocks = deltas.withColumns({"_block": block, "peak_at": F.col(position_col)})
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.sum(delta_col).over(block_window)
    block_peaks = aggregate_peak(
        with_blocks,
        [*keys, "_block"],
        running_sum if inclusive else running_sum - F.col(delta_col),
    )

    key_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offset = F.sum(delta_col).over(key_window) - F.col(delta_col)
    return aggregate_peak(block_peaks, keys, block_offset + F.col("peak")).drop(
        delta_col
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``max_gap`` microseconds apart.

    A span runs from ``span_start`` to ``span_end``. The merged spans include ``aggregates`` and a
    1-based ``span_number``. Pre-aggregate events to one span per ``max_gap``-sized slot, so that a key
    has one row per non-empty slot regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    previous_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(
        F.unix_micros("span_start") - F.unix_micros(previous_max_end) > max_gap,
        F.lit(True),
    )
    numbered = spans.withColumn("_opens", is_new_span.cast("int")).withColumn(
        "span_number", F.sum("_opens").over(window).cast("int")
    )
    bounds = F.min("span_start").alias("span_start"), F.max("span_end").alias(
        "span_end"
    )
    return numbered.groupBy(*keys, "span_number").agg(*bounds, *aggregates)
