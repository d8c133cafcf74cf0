"""Basic validation rules for trip records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.times import HOUR, micros_between
from clicklens.operators.groups import with_group_value
from clicklens.operators.shaping import cached
from clicklens.sources.outputs import write_output
from clicklens.taxi.zones import with_zones, zone_lookup

MAX_TRIP_DURATION = 6 * HOUR
MAX_MILES = 200


def has_plausible_time() -> Column:
    return F.coalesce(
        micros_between("pickup_time", "dropoff_time").between(1, MAX_TRIP_DURATION),
        F.lit(False),
    )


def has_plausible_distance() -> Column:
    """Check that the distance is in range. Spark sorts NaN above every number, so NaN fails the upper bound."""
    distance = F.col("trip_distance")
    return F.coalesce((distance > 0) & (distance <= MAX_MILES), F.lit(False))


def with_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``status`` (the first failed validation rule, or ``ok``) and ``duplicate_of``.

    Trips that match on every column except ``trip_id`` are duplicates; the lowest id is the original.
    """
    dedup_keys = [name for name in trips.columns if name != "trip_id"]
    with_original_id = with_group_value(trips, dedup_keys, F.min, "trip_id", "original")
    is_duplicate = F.col("original") < F.col("trip_id")
    status = (
        F.when(is_duplicate, "duplicate")
        .when(~has_plausible_time(), "bad_time")
        .when(~has_plausible_distance(), "bad_distance")
        .when(F.isnull("fare_cents") | (F.col("fare_cents") < 0), "bad_fare")
        .when(~(F.col("pu_known") & F.col("do_known")), "unknown_zone")
        .otherwise("ok")
    )
    return with_zones(with_original_id, zone_lookup(zones)).select(
        *trips.columns,
        status.alias("status"),
        F.when(is_duplicate, F.col("original")).alias("duplicate_of"),
    )


def split_trips(trips: DataFrame, zones: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean`` and ``quarantine`` tables under ``output_dir`` and return each trip's status from them."""
    with cached(with_status(trips, zones)) as validated:
        is_valid = F.col("status") == "ok"
        valid_trips = write_output(
            validated.filter(is_valid).select(*trips.columns), f"{output_dir}/clean"
        )
        quarantined = write_output(
            validated.filter(~is_valid), f"{output_dir}/quarantine"
        )
    valid_statuses = valid_trips.select("trip_id", F.lit("ok").alias("status"))
    return quarantined.select("trip_id", "status", "duplicate_of").unionByName(
        valid_statuses, allowMissingColumns=True
    )
