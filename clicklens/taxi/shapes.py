"""Helpers for replicating, widening, writing and aggregating the trip table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import utc_day
from clicklens.operators.ranking import descending_order, with_position
from clicklens.operators.shaping import add_derived_columns
from clicklens.sources.outputs import write_output

# Load profile of the wide ETL job: ten copies of every trip and 100 derived columns.
COPIES = 10
DERIVED_COLUMNS = 100

_DERIVED_MODULUS = 1_000


def with_derived_columns(
    trips: DataFrame, num_cols: int = DERIVED_COLUMNS
) -> DataFrame:
    """Add columns ``w_i = fare_cents * i % 1000``. The modulus is applied to the fare first to avoid overflow."""
    df = trips.withColumn("_fare", (F.col("fare_cents") % _DERIVED_MODULUS).cast("int"))
    return add_derived_columns(
        df, "w", num_cols, lambda i: f"smallint(_fare * {i} % {_DERIVED_MODULUS})"
    ).drop("_fare")


def sum_derived_columns(num_cols: int = DERIVED_COLUMNS) -> Column:
    return F.expr(" + ".join(f"int(w_{i})" for i in range(1, num_cols + 1)))


def write_partitioned_by_day(trips: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the trips, partitioned by UTC ``pickup_date``, and read it back."""
    return write_output(
        trips.withColumn("pickup_date", utc_day("pickup_time")),
        path,
        partition_by="pickup_date",
    )


def zone_payment_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trips by zone, payment type and day, then roll up across days and rank by total fare."""
    group_keys = ["pu_location_id", "payment_type"]
    daily_totals = trips.groupBy(*group_keys, utc_day("pickup_time")).agg(
        row_count().alias("trips"), total("fare_cents").alias("fare_cents")
    )
    summary = daily_totals.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        row_count().alias("days"),
        F.sum("fare_cents").alias("fare_cents"),
        (F.sum("fare_cents") / row_count()).alias("avg_daily_fare_cents"),
        F.max("trips").alias("max_daily_trips"),
    )
    return with_position(summary, descending_order("fare_cents", *group_keys))
