"""Ranking operators. ``order_by`` must be unique within a ranking, or tied rows get arbitrary positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.sources.scratch import materialize


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tie_breakers`` ascending with nulls last."""
    return [F.desc(measure), *(F.asc_nulls_last(name) for name in tie_breakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task keeps ``k`` rows, avoiding a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort all rows and add a 1-based ``position``, without a window over the whole table.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is materialized because
    the range bounds are sampled. Row numbers are then offset by the sizes of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_sizes = indexed.groupBy("_range").agg(
        row_count().alias("_rows"), F.min("_id").alias("_first_id")
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    offsets = partition_sizes.select(
        "_range", (preceding_rows - F.col("_first_id") + 1).alias("_shift")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    with_offsets = indexed.join(F.broadcast(offsets), "_range")
    position = (F.col("_id") + F.col("_shift")).cast("int")
    return with_offsets.select(*df.columns, position.alias("position")).orderBy(
        "position"
    )
