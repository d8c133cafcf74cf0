"""Entry points that run the taxi reports against a data directory."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count
from clicklens.operators.layout import ArrangedTable
from clicklens.operators.shaping import cached, replicate_rows
from clicklens.plans import taxi_wide_etl
from clicklens.sources import tables
from clicklens.sources.scratch import materialize, new_scratch_path
from clicklens.taxi import self_joins, shapes, validation, zones


def inflate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten copies of every trip."""
    return replicate_rows(tables.trips(spark, data_dir), shapes.COPIES)


def widen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 100 fare-derived columns to every trip."""
    return shapes.with_derived_columns(tables.trips(spark, data_dir))


def wide_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide table by pickup zone and by dropoff zone, reusing one serialised cache."""
    with cached(
        widen_trips(spark, data_dir), StorageLevel.MEMORY_AND_DISK
    ) as wide_trips:
        pickups, dropoffs = (
            wide_trips.groupBy(
                F.lit(trip_end).alias("trip_end"), F.col(column).alias("location_id")
            ).agg(
                row_count().alias("trips"),
                F.sum(shapes.sum_derived_columns()).alias("derived_total"),
            )
            for trip_end, column in (
                ("pickup", "pu_location_id"),
                ("dropoff", "do_location_id"),
            )
        )
        return materialize(pickups.unionByName(dropoffs), "wide-totals")


def zone_day_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone statistics for pairs of trips with the same pickup zone and day."""
    return self_joins.zone_day_pairs(tables.trips(spark, data_dir))


def shared_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips with the same pickup and dropoff zones that started at most two minutes apart."""
    return self_joins.shared_ride_pairs(tables.trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per pickup zone."""
    return self_joins.peak_trips_in_progress(tables.trips(spark, data_dir))


def trips_parquet_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trips as Parquet partitioned by pickup date and read them back."""
    return shapes.write_partitioned_by_day(
        tables.trips(spark, data_dir), output or new_scratch_path(spark, "trips-by-day")
    )


def trip_multi_dim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily trip and fare totals by zone and payment type, ranked by total fare."""
    return shapes.zone_payment_summary(tables.trips(spark, data_dir))


def zone_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with the names of its pickup and dropoff zones and boroughs."""
    return zones.named_trips(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue, median duration and busiest route for each pair of boroughs."""
    return zones.borough_flows(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    )


def validate_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the trips into a clean and a quarantine table and return each trip's status."""
    output = output or new_scratch_path(spark, "checked-trips")
    return validation.split_trips(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir), output
    )


def taxi_wide_etl_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the wide taxi ETL job: replicate, widen, self-join on pickup zone, write, read back, aggregate and sort."""
    return taxi_wide_etl.run(
        spark,
        tables.table_path(data_dir, "taxi_trips"),
        output or new_scratch_path(spark, "wide-run"),
    )


def arrange_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 64
) -> DataFrame:
    """Write the trips to files clustered by both pickup zone and time, and return each trip's file number."""
    cluster_cols = ["pu_location_id", "pickup_time"]
    output = output or new_scratch_path(spark, "arranged-trips")
    clustered_table = ArrangedTable.write(
        tables.trips(spark, data_dir), output, cluster_cols, files
    )
    return clustered_table.read().select("trip_id", *cluster_cols, "file_number")
