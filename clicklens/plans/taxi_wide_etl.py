"""Wide taxi ETL: replicate, derive columns, self-join on the skewed pickup zone, write, reread, aggregate and sort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.hot_keys import shuffle_partitions
from clicklens.operators.ranking import descending_order, with_position
from clicklens.operators.shaping import replicate_rows
from clicklens.plans.steps import step
from clicklens.sources.outputs import read_output, write_output
from clicklens.sources.schemas import TRIPS
from clicklens.sources.scratch import materialize
from clicklens.taxi import shapes

_GROUP_KEYS = ["pu_location_id", "left_payment", "right_payment"]


def _side_totals(side: str, measure: str) -> list[Column]:
    value_count = F.count(measure)
    value_sum = F.sum(F.col(measure).cast("double"))
    return [
        row_count().alias(f"{side}_rows"),
        value_count.alias(f"{side}_values"),
        value_sum.alias(f"{side}_sum"),
    ]


def join_payment_groups(wide_trips: DataFrame) -> DataFrame:
    """Self-join on the pickup zone after pre-aggregating each side by zone and payment type.

    The busiest zone alone would produce more row pairs than a cluster can write, but every summary
    metric can be derived from these totals. One scan of the wide table computes them for both sides.
    """
    groups = wide_trips.filter(F.isnotnull("pu_location_id")).groupBy(
        "pu_location_id", "payment_type"
    )
    totals = materialize(
        groups.agg(
            *_side_totals("left", "fare_cents"), *_side_totals("right", "w_total")
        ),
        "totals",
    )
    left, right = (
        totals.select(
            "pu_location_id",
            F.col("payment_type").alias(f"{side}_payment"),
            totals.colRegex(f"`{side}_.*`"),
        )
        for side in ("left", "right")
    )
    return left.join(right, "pu_location_id")


def summarise_pairs(joined: DataFrame) -> DataFrame:
    """Compute pair counts and means per zone and payment type pair. A side's mean over pairs equals its row mean."""
    return joined.groupBy(*_GROUP_KEYS).agg(
        F.sum(F.col("left_rows") * F.col("right_rows")).alias("pair_count"),
        F.try_divide(F.sum("left_sum"), F.sum("left_values")).alias("avg_left_fare"),
        F.try_divide(F.sum("right_sum"), F.sum("right_values")).alias("avg_right_w"),
    )


def run(
    spark: SparkSession,
    trips_path: str,
    output_path: str,
    num_copies: int = shapes.COPIES,
) -> DataFrame:
    """Write ``wide``, ``joined`` and ``summary`` under ``output_path`` and return the sorted summary.

    The wide table is written to Parquet rather than cached: it is many times larger than the input, it
    survives executor loss and the end of the run, and readers benefit from column pruning. It stores
    the sum of the derived columns as ``w_total``, so the self-join reads only four columns.
    """
    with step(
        spark, "inflate_and_widen", "Copy every trip and derive the wide columns"
    ):
        # Repartition before the data grows a hundredfold, while the shuffle is still cheap.
        trips = read_output(spark, trips_path, TRIPS).repartition(
            shuffle_partitions(spark), "trip_id"
        )
        enriched = shapes.with_derived_columns(trips).withColumn(
            "w_total", shapes.sum_derived_columns()
        )
        wide_trips = write_output(
            replicate_rows(enriched, num_copies), f"{output_path}/wide"
        )
    with step(
        spark,
        "self_join",
        "Join the wide table with itself on the pickup zone and write the result",
    ):
        joined = write_output(join_payment_groups(wide_trips), f"{output_path}/joined")
    with step(
        spark, "aggregate_and_sort", "Summarise the rows read back and sort them"
    ):
        ranked = with_position(
            summarise_pairs(joined), descending_order("pair_count", *_GROUP_KEYS)
        )
        return write_output(ranked, f"{output_path}/summary").orderBy("position")
